WITH facilities AS (
    SELECT location_id, facility_name, facility_country, count(DISTINCT record_id) AS records
    FROM audit_records
    WHERE facility_name IS NOT NULL AND facility_country IS NOT NULL
    GROUP BY ALL
)
SELECT s.*,
    coalesce(by_id.id, by_name.id) AS registry_site_id,
    CASE WHEN by_id.id IS NOT NULL THEN 'exact'
         WHEN by_name.id IS NOT NULL THEN 'fuzzy'
         ELSE 'unmatched' END AS match_confidence,
    if(by_id.id IS NULL, by_name.score, NULL) AS match_score
FROM facilities s
LEFT JOIN (
    SELECT location_id, min(registry_site_id) AS id FROM site_registry GROUP BY location_id
) by_id ON by_id.location_id = s.location_id
LEFT JOIN best_names by_name
    ON by_name.name = s.facility_name AND by_name.country = s.facility_country
