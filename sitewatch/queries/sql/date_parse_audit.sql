SELECT ingestion_batch_id, column_name, count(*) - count(cell) AS null_rows,
    count(day) AS readable_rows, count(cell) - count(day) AS unreadable_rows,
    min(day) AS earliest, max(day) AS latest
FROM raw_exports UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (inspection_end_date, issue_date, last_updated_date))
LEFT JOIN readable_dates ON text = cell
GROUP BY ALL
