SELECT n.source_document_id, n.location_id, n.issue_date, c.source_document_id AS certificate_id,
    c.issue_date AS resolved_date, CAST(c.issue_date - n.issue_date AS INT) AS days_to_resolve
FROM silver_documents n
LEFT JOIN silver_documents c ON c.location_id = n.location_id
    AND c.document_type = 'GMPC' AND c.issue_date > n.issue_date
WHERE n.document_type = 'GMPNC'
QUALIFY row_number() OVER (
    PARTITION BY n.source_document_id ORDER BY c.issue_date, c.source_document_id) = 1
