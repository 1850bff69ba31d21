-- Every pair of names that some statement needs a score for.
SELECT s.site_name AS a, r.canonical_name AS b
FROM silver_sites s
JOIN site_registry r USING (country)
WHERE NOT EXISTS (SELECT 1 FROM site_registry x WHERE x.location_id = s.location_id)
UNION
SELECT s.facility_name, r.canonical_name
FROM audit_records s
JOIN site_registry r ON r.country = s.facility_country
WHERE NOT EXISTS (SELECT 1 FROM site_registry x WHERE x.location_id = s.location_id)
UNION
SELECT m.site_name, r.canonical_name
FROM match_reviews m
JOIN site_registry r USING (registry_site_id)
UNION
SELECT a, b
FROM registry_pairs
