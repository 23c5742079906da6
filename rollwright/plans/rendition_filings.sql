-- Business rendition filings per property-year with a received date.
WITH acct AS (
    SELECT DISTINCT * FROM appraisal_account
), cad AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM acct
    WHERE trim(JurisdictionCd) = 'CAD' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), f AS (
    SELECT yr, PropertyKey,
           CASE WHEN regexp_full_match(trim(RenditionRcvdDt), '[0-9]{8}') THEN CAST(try_strptime(trim(RenditionRcvdDt), '%Y%m%d') AS DATE) END AS received_date,
           CASE upper(trim(LateRendition)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS late,
           CASE WHEN upper(trim(Renditiont2)) = 'Y'
                THEN CASE WHEN regexp_full_match(trim(Renditiont2Dt), '[0-9]{8}') THEN CAST(try_strptime(trim(Renditiont2Dt), '%Y%m%d') AS DATE) END
                WHEN upper(trim(Renditiont1)) = 'Y' AND upper(trim(Renditiont2)) = 'N'
                THEN CASE WHEN regexp_full_match(trim(Renditiont1Dt), '[0-9]{8}') THEN CAST(try_strptime(trim(Renditiont1Dt), '%Y%m%d') AS DATE) END
           END AS extension_date
    FROM cad WHERE left(trim(PropType), 1) IN ('P', 'I')
)
SELECT yr AS year, PropertyKey AS property_key, received_date, late, extension_date FROM f WHERE received_date IS NOT NULL
