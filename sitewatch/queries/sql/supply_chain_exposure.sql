WITH RECURSIVE reached (location_id, hops, origin_location_id) USING KEY (location_id) AS (
    SELECT location_id, 0, location_id FROM ncr_current_status WHERE active_ncr_count > 0
    UNION ALL
    SELECT downstream_location_id, min(hops) + 1, min(origin_location_id)
    FROM reached
    JOIN supply_links ON upstream_location_id = location_id
    WHERE downstream_location_id NOT IN (SELECT location_id FROM recurring.reached)
    GROUP BY downstream_location_id
)
SELECT * FROM reached
