WITH judged AS (
    SELECT m.*,
        (SELECT v.registry_site_id FROM verdicts v
         WHERE v.location_id = m.location_id AND decision = 'merge'
         ORDER BY decided_at DESC, review_id DESC LIMIT 1) AS merged,
        (SELECT v.registry_site_id FROM verdicts v
         WHERE v.location_id = m.location_id AND decision = 'link'
         ORDER BY decided_at DESC, review_id DESC LIMIT 1) AS related_site_id,
        EXISTS (SELECT 1 FROM verdicts v
                WHERE v.location_id = m.location_id AND v.registry_site_id = m.registry_site_id
                    AND decision IN ('link', 'separate')) AS refused
    FROM site_matching m
)
SELECT location_id,
    CASE WHEN merged IS NOT NULL THEN merged
         WHEN NOT refused THEN registry_site_id END AS registry_site_id,
    CASE WHEN merged IS NOT NULL THEN 'confirmed'
         WHEN refused THEN 'rejected'
         ELSE match_confidence END AS match_confidence,
    related_site_id
FROM judged
