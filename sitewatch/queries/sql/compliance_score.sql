SELECT location_id, active_ncr_count, total_ncr_count, avg_resolution_days,
    CAST(today.day - last_ncr_date AS INT) AS days_since_last_ncr,
    greatest(0, 100 - (25 * active_ncr_count + 5 * total_ncr_count
        + 15 * coalesce(avg_resolution_days / 365, 0)
        + 15 * coalesce(pow(0.5, days_since_last_ncr / 365), 0))) AS score,
    CASE WHEN total_ncr_count = 0 THEN 'none'
         WHEN score >= 75 THEN 'low'
         WHEN score >= 45 THEN 'medium'
         ELSE 'high' END AS severity_proxy
FROM ncr_current_status
JOIN today ON true
