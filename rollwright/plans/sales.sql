-- One sale per deed and sale date at the highest price.
WITH s AS (
    SELECT DISTINCT * FROM appraisal_sale
), r AS (
    SELECT PropertyKey, nullif(trim(regexp_replace(upper(DWVOLUME), '\s+', ' ', 'g')), '') AS volume, nullif(trim(regexp_replace(upper(RecordingPage), '\s+', ' ', 'g')), '') AS page,
           CASE WHEN NOT regexp_full_match(nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), ''), '0+') THEN nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), '') END AS instrument_number,
           nullif(trim(regexp_replace(upper(DWSELLER1), '\s+', ' ', 'g')), '') AS seller, nullif(trim(regexp_replace(upper(DWBUYER1), '\s+', ' ', 'g')), '') AS buyer,
           coalesce(CASE WHEN regexp_full_match(trim(DeedDate), '[0-9]{8}') THEN CAST(try_strptime(trim(DeedDate), '%Y%m%d') AS DATE) END, CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END) AS deed_date, CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END AS sale_date,
           nullif(trim(regexp_replace(upper(DWINSTYPE), '\s+', ' ', 'g')), '') AS instrument_type, DWPRICE, DWCONFSAL
    FROM s
), d AS (
    SELECT volume, page, instrument_number, seller, buyer, deed_date, count(DISTINCT PropertyKey) > 1 AS multi
    FROM r GROUP BY ALL
), p AS (
    SELECT volume, page, instrument_number, seller, buyer, deed_date, sale_date, max(DWPRICE) AS price,
           bool_or(coalesce(upper(trim(DWCONFSAL)) = 'Y', false)) AS confirmed
    FROM r WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT p.volume, p.page, p.instrument_number, p.seller, p.buyer, p.sale_date, CAST(p.price AS DECIMAL(18,2)) AS price,
       p.confirmed, d.multi AS multi_property
FROM p JOIN d ON p.volume IS NOT DISTINCT FROM d.volume AND p.page IS NOT DISTINCT FROM d.page
    AND p.instrument_number IS NOT DISTINCT FROM d.instrument_number AND p.seller IS NOT DISTINCT FROM d.seller
    AND p.buyer IS NOT DISTINCT FROM d.buyer AND p.deed_date IS NOT DISTINCT FROM d.deed_date
