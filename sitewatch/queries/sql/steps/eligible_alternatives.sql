-- Every candidate of every client and blocked supplier.
WITH profiles AS (
    SELECT s.*, r.region, [scope FOR scope IN r.scopes IF scope IS NOT NULL] AS scopes
    FROM ncr_current_status s
    JOIN site_registry r USING (registry_site_id)
), certified AS (
    SELECT d.location_id
    FROM silver_documents d
    JOIN bronze_load b ON b.doc_ref = d.source_document_id
    WHERE d.document_type = 'GMPC'
        AND b.ingested_at >= ALL (SELECT run_ts FROM ingest_runs WHERE is_full_snapshot)
)
SELECT g.client_id, g.location_id, other.location_id AS alternative_location_id,
    CAST(len(list_intersect(own.scopes, other.scopes)) AS INT) AS shared_scopes,
    other.total_ncr_count
FROM grace_eligibility g
JOIN client_accounts a USING (client_id)
JOIN profiles own ON own.location_id = g.location_id
JOIN profiles other ON list_contains(a.regions, other.region)
JOIN today ON true
WHERE g.eligibility = 'blocked' AND shared_scopes > 0 AND other.active_ncr_count = 0
    AND coalesce(other.last_resolved_date + to_months(g.grace_months) <= today.day, true)
    AND other.location_id IN (SELECT location_id FROM certified)
