SELECT x.registry_site_id AS first_id, y.registry_site_id AS second_id,
    coalesce(x.location_id = y.location_id, false) AS same_location_id,
    x.canonical_name AS a, y.canonical_name AS b
FROM site_registry x
JOIN site_registry y ON x.registry_site_id < y.registry_site_id
WHERE x.location_id = y.location_id
    OR (x.country = y.country AND x.city = y.city AND x.country <> '' AND x.city <> '')
