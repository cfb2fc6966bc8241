-- Registry numbers with one leading capital letter and dot removed when text follows.
WITH src AS (
    SELECT DISTINCT ON (run_id, record_pos) run_id, record_pos, License_Number AS raw FROM license_records
),
ws AS (
    SELECT run_id, record_pos,
           trim(regexp_replace(regexp_replace(coalesce(raw, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                               '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS before
    FROM src
)
SELECT run_id, record_pos, before,
       CASE WHEN regexp_full_match(before, '[A-Z]\..+') THEN substring(before, 3) ELSE before END AS value,
       regexp_full_match(before, '[A-Z]\..+') AS changed
FROM ws
