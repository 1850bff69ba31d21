WITH waiting AS (
    SELECT * FROM silver_sites ANTI JOIN site_registry USING (location_id)
), pairs AS (
    SELECT s.location_id, r.registry_site_id, n.score AS name_score,
        regexp_extract_all(s.address_1, '(?s).') AS own,
        regexp_extract_all(r.canonical_address, '(?s).') AS other,
        list_distinct(own || other) AS letters
    FROM waiting s
    JOIN site_registry r ON r.country = s.country AND r.country <> ''
    JOIN name_scores n ON n.a = s.site_name AND n.b = r.canonical_name AND n.score >= 70
), measured AS (
    -- levenshtein counts bytes, so each letter of a pair is first mapped to one byte.
    SELECT location_id, registry_site_id, name_score,
        if(own IS NULL OR other IS NULL, NULL, levenshtein(
            concat(array_to_string([chr(list_position(letters, c)) FOR c IN own], '')),
            concat(array_to_string([chr(list_position(letters, c)) FOR c IN other], ''))
        )) AS distance
    FROM pairs
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY location_id
        ORDER BY name_score DESC, distance NULLS LAST, registry_site_id) AS place
    FROM measured
)
SELECT s.location_id, CAST(coalesce(place, 0) AS INT) AS candidate_rank, c.registry_site_id,
    name_score, CAST(distance AS INT) AS address_distance
FROM waiting s
LEFT JOIN ranked c ON c.location_id = s.location_id AND place <= 3
