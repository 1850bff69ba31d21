SELECT s.location_id, s.registry_site_id,
    if(count(event_day) > count(absent_day), 'non_compliant', 'compliant') AS current_status,
    count(event_day) - count(absent_day) AS active_ncr_count, count(event_day) AS total_ncr_count,
    min(event_day) AS first_ncr_date, max(event_day) AS last_ncr_date,
    max(absent_day) AS last_resolved_date, avg(absent_day - event_day) AS avg_resolution_days
FROM match_exact s
LEFT JOIN ncr_detections d ON d.location_id = s.location_id
GROUP BY ALL
