WITH days AS (SELECT DISTINCT country, event_day AS detection_date FROM ncr_detections)
SELECT country, detection_date, count(*) FILTER (event_day = detection_date) AS detections,
    count(*) AS detections_30d, count(*) >= 3 AS is_flagged
FROM days
JOIN ncr_detections USING (country)
WHERE detection_date - event_day BETWEEN 0 AND 29
GROUP BY ALL
