-- builds on: account_dates
-- Account events, sales, hearings and decisions of each property, numbered by date and kind.
SELECT property_key, row_number() OVER (PARTITION BY property_key ORDER BY event_date, kind) AS event_number, event_date, kind
FROM (
    SELECT property_key, event_date, kind FROM account_dates
    UNION
    SELECT PropertyKey, CAST(try_strptime(trim(packed), '%Y%m%d') AS DATE), kind
    FROM (SELECT PropertyKey, SaleDate AS packed, 'sale' AS kind FROM appraisal_sale
          UNION ALL SELECT PropertyKey, ScheduledDate, 'hearing' FROM arb_protest
          UNION ALL SELECT PropertyKey, ArbDispositionDate, 'decision' FROM arb_protest)
    WHERE regexp_full_match(trim(packed), '[0-9]{8}') AND try_strptime(trim(packed), '%Y%m%d') IS NOT NULL
)
