SELECT s.location_id, min(r.registry_site_id) AS registry_site_id,
    count(r.registry_site_id) AS registry_rows
FROM silver_sites s
LEFT JOIN site_registry r ON r.location_id = s.location_id
GROUP BY ALL
