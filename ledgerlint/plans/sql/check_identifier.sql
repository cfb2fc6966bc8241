-- Vendor license cells that are non-blank and not plain ASCII digits.
WITH src AS (
    SELECT DISTINCT ON (run_id, record_pos) * FROM vendor_records
),
long AS (
    UNPIVOT (SELECT run_id, record_pos, GeneralContractorLicenseNumber, ElectricalLicenseNumber,
                    PlumbingFireSprinklerLicenseNumber, MechanicalHeatingLicenseNumber, TradesSubContractorLicenseNumber FROM src)
    ON GeneralContractorLicenseNumber, ElectricalLicenseNumber, PlumbingFireSprinklerLicenseNumber,
       MechanicalHeatingLicenseNumber, TradesSubContractorLicenseNumber
    INTO NAME "column" VALUE raw
),
ws AS (
    SELECT run_id, record_pos, "column",
           trim(regexp_replace(regexp_replace(coalesce(raw, ''), '[\x{200B}\x{200C}\x{200D}\x{FEFF}\x{00AD}]', '', 'g'),
                               '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS value
    FROM long
)
SELECT run_id, record_pos, "column", value, 'non-standard-license' AS rule
FROM ws
WHERE value <> '' AND NOT regexp_full_match(value, '[0-9]+')
