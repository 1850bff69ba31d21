SELECT DISTINCT review_id, site_name, canonical_name, coalesce(score, 0) AS score
FROM match_reviews
JOIN site_registry USING (registry_site_id)
LEFT JOIN name_scores ON a = site_name AND b = canonical_name
