WITH terms AS (
    SELECT client_id, if(grace_months IS NULL OR grace_months < 0, 12, grace_months) AS grace_months
    FROM client_accounts
)
SELECT DISTINCT client_id, location_id, grace_months,
    if(active_ncr_count > 0, NULL, CAST(last_resolved_date + to_months(grace_months) AS DATE))
        AS eligible_from,
    CASE WHEN active_ncr_count > 0 THEN 'blocked'
         WHEN eligible_from > today.day THEN 'in_grace'
         ELSE 'eligible' END AS eligibility
FROM client_sites
JOIN terms USING (client_id)
JOIN ncr_current_status USING (location_id)
JOIN today ON true
