SELECT n.a AS name, r.country, r.registry_site_id AS id, n.score
FROM name_scores n
JOIN site_registry r ON r.canonical_name = n.b
WHERE n.score >= 85 AND r.country <> ''
QUALIFY row_number() OVER (PARTITION BY n.a, r.country ORDER BY n.score DESC, id) = 1
