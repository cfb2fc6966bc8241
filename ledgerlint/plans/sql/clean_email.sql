-- Whitespace-cleaned contact email, lower-cased when well formed, else flagged.
WITH src AS (
    SELECT DISTINCT ON (run_id, record_pos) run_id, record_pos, MainContactEmail AS raw FROM vendor_records
),
ws AS (
    SELECT run_id, record_pos,
           trim(regexp_replace(regexp_replace(coalesce(raw, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                               '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS before
    FROM src
)
SELECT run_id, record_pos, before,
       CASE WHEN regexp_full_match(before, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(before) ELSE before END AS value,
       CASE WHEN before <> '' AND NOT regexp_full_match(before, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'invalid-email' END AS error
FROM ws
