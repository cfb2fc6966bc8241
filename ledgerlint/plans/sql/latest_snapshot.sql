-- Name and general license of every record of the newest vendor run.
SELECT DISTINCT ON (record_pos) run_id, record_pos, coalesce(Name, '') AS name,
       coalesce(GeneralContractorLicenseNumber, '') AS license_number
FROM vendor_records
WHERE run_id = (SELECT max(run_id) FROM vendor_records)
