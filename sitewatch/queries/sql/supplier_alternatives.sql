SELECT client_id, location_id,
    CAST(row_number() OVER (
        PARTITION BY client_id, location_id
        ORDER BY shared_scopes DESC, total_ncr_count, alternative_location_id) AS INT)
        AS alternative_rank,
    alternative_location_id, shared_scopes, total_ncr_count
FROM eligible_alternatives
QUALIFY alternative_rank <= 5
