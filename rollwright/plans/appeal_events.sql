-- Non-blank case comments as dated events with a JSON payload of kind and text.
WITH c AS (
    SELECT DISTINCT * FROM arb_protest
), k AS (
    SELECT ARB_CaseKey, ArbDispositionDate, DWAPRID, 'disposition' AS kind,
           nullif(concat_ws(' ', nullif(trim(DWDISRSN1), ''), nullif(trim(DWDISRSN2), ''), nullif(trim(DWDISRSN3), '')), '') AS t FROM c
    UNION ALL SELECT ARB_CaseKey, ArbDispositionDate, DWAPRID, 'protest', nullif(trim(DWPROTEST), '') FROM c
    UNION ALL SELECT ARB_CaseKey, ArbDispositionDate, DWAPRID, 'not_injured', nullif(trim(DWNOTINJD), '') FROM c
    UNION ALL SELECT ARB_CaseKey, ArbDispositionDate, DWAPRID, 'no_notice', nullif(trim(DWNONOTCD), '') FROM c
    UNION ALL SELECT ARB_CaseKey, ArbDispositionDate, DWAPRID, 'other', nullif(trim(DWOTHERRD), '') FROM c
), t AS (
    SELECT *, left(t, 500) AS text FROM k WHERE t IS NOT NULL
)
SELECT ARB_CaseKey AS case_key, kind, text,
       CASE WHEN regexp_full_match(trim(ArbDispositionDate), '[0-9]{8}') THEN CAST(try_strptime(trim(ArbDispositionDate), '%Y%m%d') AS DATE) END AS event_date,
       nullif(trim(DWAPRID), '') AS appraiser, CAST(json_object('kind', kind, 'text', text) AS VARCHAR) AS payload
FROM t
