WITH entries (location_id, entry_date, entry_type, source_document_id, document_type) AS (
    SELECT location_id, inspection_date, 'inspected', source_document_id, document_type
    FROM silver_documents
    UNION ALL
    SELECT location_id, issue_date, 'issued', source_document_id, document_type
    FROM silver_documents
    UNION ALL
    SELECT location_id, event_day, event_type, source_document_id, 'GMPNC'
    FROM ncr_events
)
SELECT location_id, row_number() OVER history AS entry_number, entry_date, entry_type,
    source_document_id, document_type,
    CAST(entry_date - lag(entry_date) OVER history AS INT) AS days_since_previous
FROM entries
WINDOW history AS (PARTITION BY location_id ORDER BY entry_date, entry_type, source_document_id)
