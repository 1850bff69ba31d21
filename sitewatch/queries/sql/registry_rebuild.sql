SELECT registry_site_id, location_id, canonical_name, canonical_address, city, country,
    'registry' AS origin
FROM site_registry
UNION ALL
SELECT 'NEW-' || location_id, location_id, site_name, address_1, city, country, 'review'
FROM silver_sites s
WHERE NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.location_id = s.location_id)
    AND location_id IN (SELECT location_id FROM verdicts WHERE decision IN ('link', 'separate'))
    AND location_id NOT IN (SELECT location_id FROM verdicts WHERE decision IN ('merge', 'defer'))
