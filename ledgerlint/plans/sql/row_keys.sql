-- Dense per-run ordinal in record_pos order, zero-padded to the digits of n - 1.
WITH distinct_rows AS (
    SELECT DISTINCT run_id, record_pos FROM vendor_records
),
numbered AS (
    SELECT run_id, record_pos,
           row_number() OVER (PARTITION BY run_id ORDER BY record_pos) - 1 AS ordinal,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM distinct_rows
)
SELECT run_id, record_pos, CAST(ordinal AS BIGINT) AS ordinal,
       lpad(CAST(ordinal AS VARCHAR), CAST(greatest(length(CAST(n - 1 AS VARCHAR)), 1) AS INTEGER), '0') AS row_key
FROM numbered
