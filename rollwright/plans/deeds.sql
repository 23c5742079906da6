-- One deed per recorded instrument, null-safe over volume, page, instrument, parties and date.
WITH s AS (
    SELECT DISTINCT * FROM appraisal_sale
), r AS (
    SELECT PropertyKey, nullif(trim(regexp_replace(upper(DWVOLUME), '\s+', ' ', 'g')), '') AS volume, nullif(trim(regexp_replace(upper(RecordingPage), '\s+', ' ', 'g')), '') AS page,
           CASE WHEN NOT regexp_full_match(nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), ''), '0+') THEN nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), '') END AS instrument_number,
           nullif(trim(regexp_replace(upper(DWSELLER1), '\s+', ' ', 'g')), '') AS seller, nullif(trim(regexp_replace(upper(DWBUYER1), '\s+', ' ', 'g')), '') AS buyer,
           coalesce(CASE WHEN regexp_full_match(trim(DeedDate), '[0-9]{8}') THEN CAST(try_strptime(trim(DeedDate), '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END) AS deed_date, CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END AS sale_date,
           nullif(trim(regexp_replace(upper(DWINSTYPE), '\s+', ' ', 'g')), '') AS instrument_type, DWPRICE, DWCONFSAL
    FROM s
)
SELECT volume, page, instrument_number, seller, buyer, deed_date, max(instrument_type) AS instrument_type,
       count(DISTINCT PropertyKey) AS property_count
FROM r GROUP BY volume, page, instrument_number, seller, buyer, deed_date
