WITH cells (table_name, column_name, found_value) AS (
    SELECT 'raw_exports', 'document_type', document_type FROM raw_exports
    WHERE source IS NOT NULL AND document_type NOT IN ('GMPC', 'GMPNC')
    UNION ALL
    SELECT 'delivery_receipts', 'status', status FROM delivery_receipts
    WHERE status NOT IN ('pending', 'sent', 'failed')
    UNION ALL
    SELECT 'match_reviews', 'decision', decision FROM match_reviews
    WHERE decision NOT IN ('merge', 'link', 'separate', 'defer')
)
SELECT table_name, column_name, found_value, count(*) AS occurrences
FROM cells
GROUP BY ALL
