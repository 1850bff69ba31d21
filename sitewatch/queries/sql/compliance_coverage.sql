WITH entries AS (
    SELECT r.country, r.registry_site_id,
        count(*) FILTER (m.match_confidence = 'exact') > 0 AS exact,
        count(*) FILTER (m.match_confidence = 'fuzzy') > 0 AS fuzzy,
        bool_or(d.document_type = 'GMPC') AS certified,
        bool_or(d.document_type = 'GMPNC') AS reported
    FROM site_registry r
    LEFT JOIN site_matching m ON m.registry_site_id = r.registry_site_id
    LEFT JOIN silver_documents d ON d.location_id = m.location_id
    GROUP BY ALL
)
SELECT country, count(*) AS registry_sites, count(*) FILTER (exact OR fuzzy) AS matched_sites,
    count(*) FILTER (fuzzy AND NOT exact) AS fuzzy_only_sites,
    count(*) FILTER (certified) AS certified_sites, count(*) FILTER (reported) AS reported_sites,
    matched_sites / registry_sites AS coverage
FROM entries
GROUP BY country
