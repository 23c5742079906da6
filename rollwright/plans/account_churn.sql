-- Accounts present in only one of two consecutive years, 2020 to 2025.
WITH a AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, OwnerKey FROM appraisal_account
    WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
), y AS (
    SELECT range AS yr FROM range(2020, 2026)
), dropped AS (
    SELECT y.yr, a.PropertyKey, a.OwnerKey FROM y JOIN a ON a.yr = y.yr - 1
    EXCEPT SELECT yr, PropertyKey, OwnerKey FROM a
), added AS (
    SELECT y.yr, a.PropertyKey, a.OwnerKey FROM y JOIN a ON a.yr = y.yr
    EXCEPT SELECT yr + 1, PropertyKey, OwnerKey FROM a
)
SELECT CAST(yr AS INTEGER) AS year, PropertyKey AS property_key, OwnerKey AS owner_key, 'dropped' AS status FROM dropped
UNION ALL
SELECT CAST(yr AS INTEGER), PropertyKey, OwnerKey, 'added' FROM added
