-- Each date text of the exports with its UTC day, which is null if the text is not readable.
WITH texts AS (
    SELECT DISTINCT unnest([inspection_end_date, issue_date, last_updated_date]) AS text
    FROM raw_exports
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?::[0-5]\d(?:\.\d+)?)?'
            || '(?:Z|([+-])((?:[01]\d|2[0-3]):[0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'zone']) AS part
    FROM texts
)
SELECT text, CAST(
    TRY_CAST(part.day AS DATE)
    + coalesce(TRY_CAST(nullif(part.clock, '') || ':00' AS INTERVAL), INTERVAL 0 DAY)
    + coalesce(TRY_CAST(nullif(part.zone, '') || ':00' AS INTERVAL), INTERVAL 0 DAY)
        * if(part.sign = '-', 1, -1) AS DATE) AS day
FROM parts
WHERE text NOT LIKE '0000%'
