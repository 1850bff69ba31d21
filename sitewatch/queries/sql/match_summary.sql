SELECT count(*) FILTER (match_confidence = 'exact') AS exact_sites,
    count(*) FILTER (match_confidence = 'fuzzy') AS fuzzy_sites,
    count(*) FILTER (match_confidence = 'unmatched') AS unmatched_sites
FROM site_matching
