-- One row per review-board case with hearing times and the final value once decided.
WITH c AS (
    SELECT DISTINCT * FROM arb_protest WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
), d AS (
    SELECT *, CASE WHEN regexp_full_match(trim(ScheduledDate), '[0-9]{8}') THEN CAST(try_strptime(trim(ScheduledDate), '%Y%m%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(ArbDispositionDate), '[0-9]{8}') THEN try_strptime(trim(ArbDispositionDate), '%Y%m%d') END IS NOT NULL AS fin
    FROM c
)
SELECT ARB_CaseKey AS case_key, TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey AS property_key, day AS scheduled_date,
       CASE WHEN day IS NOT NULL AND HearingStartTime IS NOT NULL AND HearingStartTime <> 0
            THEN try_strptime(strftime(day, '%Y%m%d') || lpad(CAST(HearingStartTime AS VARCHAR), 4, '0'), '%Y%m%d%H%M') END AS hearing_start,
       CASE WHEN day IS NOT NULL AND HearingEndTime IS NOT NULL AND HearingEndTime <> 0
            THEN try_strptime(strftime(day, '%Y%m%d') || lpad(CAST(HearingEndTime AS VARCHAR), 4, '0'), '%Y%m%d%H%M') END AS hearing_end,
       fin AS finalised, CAST(CASE WHEN fin THEN coalesce(SelectedValue, 0) END AS DECIMAL(18,2)) AS final_value,
       CAST(DWNOTCVAL AS DECIMAL(18,2)) AS notice_value, CAST(DWOWNVAL AS DECIMAL(18,2)) AS owner_value,
       nullif(trim(DWDISCODE), '') AS disposition
FROM d
