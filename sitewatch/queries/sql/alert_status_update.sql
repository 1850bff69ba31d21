SELECT * EXCLUDE (attempts)
FROM delivered_alerts
