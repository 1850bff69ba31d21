WITH relations AS (
    SELECT DISTINCT client_id, location_id FROM client_sites WHERE location_id IS NOT NULL
)
SELECT client_id, count(location_id) AS suppliers,
    count(*) FILTER (eligibility = 'blocked') AS blocked_suppliers,
    count(*) FILTER (eligibility = 'in_grace') AS in_grace_suppliers,
    count(*) FILTER (eligibility = 'eligible') AS eligible_suppliers,
    count(location_id) - count(eligibility) AS unknown_suppliers,
    CAST(coalesce(sum(active_ncr_count), 0) AS BIGINT) AS active_reports,
    max(last_ncr_date) AS last_ncr_date
FROM client_accounts
LEFT JOIN relations USING (client_id)
LEFT JOIN grace_eligibility USING (client_id, location_id)
LEFT JOIN ncr_current_status USING (location_id)
GROUP BY client_id
