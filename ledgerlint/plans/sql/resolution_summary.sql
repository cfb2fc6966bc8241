-- Per vendor run: cascade resolution counts against the registry current at the run.
WITH clean AS (
    SELECT DISTINCT ON (run_id, record_pos) run_id, record_pos,
           trim(regexp_replace(regexp_replace(coalesce(Name, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(regexp_replace(coalesce(GeneralContractorLicenseNumber, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS lic
    FROM vendor_records
),
lruns AS (SELECT DISTINCT run_id FROM license_records),
vruns AS (SELECT DISTINCT run_id FROM vendor_records),
registry_of_run AS (
    SELECT v.run_id,
           coalesce((SELECT max(l.run_id) FROM lruns l WHERE substr(l.run_id, 1, 15) <= substr(v.run_id, 1, 15)),
                    (SELECT min(run_id) FROM lruns)) AS registry_run
    FROM vruns v
),
reg AS (
    SELECT DISTINCT ON (run_id, record_pos) run_id AS registry_run, record_pos,
           coalesce(License_Number, '') AS stored,
           trim(regexp_replace(regexp_replace(coalesce(License_Number, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS ws_number,
           trim(regexp_replace(regexp_replace(coalesce(Company_Name, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS company
    FROM license_records
),
reg2 AS (
    SELECT registry_run, record_pos, stored, company,
           CASE WHEN regexp_full_match(ws_number, '[A-Z]\..+') THEN substring(ws_number, 3) ELSE ws_number END AS number
    FROM reg
),
by_number AS (
    SELECT registry_run, number, arg_min(stored, record_pos) AS stored FROM reg2 WHERE number <> '' GROUP BY ALL
),
by_name AS (
    SELECT registry_run, lower(company) AS name_key, arg_min(stored, record_pos) AS stored FROM reg2 WHERE company <> '' GROUP BY ALL
),
resolved AS (
    SELECT c.run_id,
           CASE WHEN n.stored IS NOT NULL THEN 'matched-by-license'
                WHEN m.stored IS NOT NULL THEN 'matched-by-name' ELSE 'unresolved' END AS status,
           coalesce(n.stored, m.stored, '') AS discovered
    FROM clean c
    JOIN registry_of_run a ON a.run_id = c.run_id
    LEFT JOIN by_number n ON n.registry_run = a.registry_run AND regexp_full_match(c.lic, '[0-9]+') AND n.number = c.lic
    LEFT JOIN by_name m ON m.registry_run = a.registry_run AND n.stored IS NULL AND c.name <> '' AND m.name_key = lower(c.name)
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS vendors,
       CAST(count(*) FILTER (WHERE status <> 'unresolved') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'matched-by-license') AS BIGINT) AS by_license,
       CAST(count(*) FILTER (WHERE status = 'matched-by-name') AS BIGINT) AS by_name,
       CAST(count(*) FILTER (WHERE status = 'unresolved') AS BIGINT) AS unresolved,
       CAST(count(DISTINCT CASE WHEN discovered <> '' THEN discovered END) AS BIGINT) AS licenses_fetched
FROM resolved
GROUP BY run_id
