WITH cutoffs AS (
    SELECT months_back, CAST(day - to_months(months_back) AS DATE) AS cutoff,
        lag(cutoff) OVER (ORDER BY months_back) AS next_cutoff
    FROM (SELECT day, unnest([0, 6, 12, 18, 24]) AS months_back FROM today)
), known AS (
    SELECT c.*, location_id, country,
        max(inspection_end_date) OVER (PARTITION BY months_back, location_id) AS inspected
    FROM cutoffs c
    JOIN bronze_load ON ingested_at AT TIME ZONE 'UTC' < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY months_back, location_id
        ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC,
            source_file, row_ord) = 1
)
SELECT months_back, cutoff, k.location_id, k.country,
    count(*) FILTER (event_day < cutoff) AS total_ncr_count,
    total_ncr_count - count(*) FILTER (absent_day < cutoff) AS active_ncr_count,
    avg(absent_day - event_day) FILTER (absent_day < cutoff) AS avg_resolution_days,
    CAST(cutoff - inspected AS INT) AS days_since_inspection,
    (SELECT count(*) >= 3 FROM ncr_detections g
     WHERE g.country = k.country AND g.event_day >= k.cutoff - 30 AND g.event_day < k.cutoff)
        AS in_geo_risk,
    if(months_back = 0, NULL,
       CAST(count(*) FILTER (event_day >= cutoff AND event_day < next_cutoff) > 0 AS INT)) AS label
FROM known k
LEFT JOIN ncr_detections d ON d.location_id = k.location_id
GROUP BY months_back, cutoff, k.location_id, k.country, inspected
