SELECT *
FROM match_reviews
WHERE decision IN ('merge', 'link', 'separate', 'defer')
    AND registry_site_id IN (SELECT registry_site_id FROM site_registry)
QUALIFY row_number() OVER (
    PARTITION BY location_id, registry_site_id ORDER BY decided_at DESC, review_id DESC) = 1
