-- Tax years of the account data: 2025 and later open, earlier years certified on 1 January.
SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year,
       CASE WHEN TRY_CAST(trim(TaxYear) AS INTEGER) < 2025 THEN 'Certified' ELSE 'Open' END AS status,
       CASE WHEN TRY_CAST(trim(TaxYear) AS INTEGER) < 2025 THEN make_date(TRY_CAST(trim(TaxYear) AS INTEGER), 1, 1) END AS certified_date,
       TRY_CAST(trim(TaxYear) AS INTEGER) = 2025 AS is_current
FROM appraisal_account WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
