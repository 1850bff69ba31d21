SELECT document_type, count(*) AS occurrences
FROM silver_documents
ANTI JOIN accepted_types USING (document_type)
GROUP BY ALL
