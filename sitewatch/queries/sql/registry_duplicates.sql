SELECT first_id, second_id, same_location_id, coalesce(score, 0) AS name_score
FROM registry_pairs
LEFT JOIN name_scores USING (a, b)
WHERE same_location_id OR score >= 90
