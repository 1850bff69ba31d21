SELECT c.*
FROM replay_from_raw c
LEFT JOIN accepted_types t ON t.document_type = c.document_type
