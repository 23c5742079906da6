-- One row per case and reason flag set to Y.
WITH r AS (
    SELECT ARB_CaseKey, '01' AS code, DWOVERMKT AS f FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '02', DWUNEQUAL FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '03', DWNOTINJ FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '04', DWNONOTC FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '05', DWOTHERR FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '06', DWEXMDEN FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '07', DWUSECHG FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '08', DWUSEDEN FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '09', DWINCOWN FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '10', DWNOTINC FROM arb_protest
    UNION ALL SELECT ARB_CaseKey, '11', DWINCDESC FROM arb_protest
)
SELECT DISTINCT ARB_CaseKey AS case_key, code AS reason_code FROM r WHERE upper(trim(f)) = 'Y'
