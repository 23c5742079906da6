-- Each sold property linked to its deed (hash of the normalised deed key) and sale date, numbered with the latest sale first.
WITH s AS (
    SELECT DISTINCT * FROM appraisal_sale
), r AS (
    SELECT PropertyKey,
           nullif(trim(regexp_replace(upper(DWVOLUME), '\s+', ' ', 'g')), '') AS volume,
           nullif(trim(regexp_replace(upper(RecordingPage), '\s+', ' ', 'g')), '') AS page,
           CASE WHEN NOT regexp_full_match(nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), ''), '0+')
                THEN nullif(trim(regexp_replace(upper(DWINSTNUM), '\s+', ' ', 'g')), '') END AS inst,
           nullif(trim(regexp_replace(upper(DWSELLER1), '\s+', ' ', 'g')), '') AS seller,
           nullif(trim(regexp_replace(upper(DWBUYER1), '\s+', ' ', 'g')), '') AS buyer,
           coalesce(CASE WHEN regexp_full_match(trim(DeedDate), '[0-9]{8}') THEN CAST(try_strptime(trim(DeedDate), '%Y%m%d') AS DATE) END,
                    CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END) AS deed_date,
           CASE WHEN regexp_full_match(trim(SaleDate), '[0-9]{8}') THEN CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) END AS sale_date
    FROM s
), link AS (
SELECT DISTINCT md5(concat(coalesce(length(volume) || ':' || volume, '-'), coalesce(length(page) || ':' || page, '-'), coalesce(length(inst) || ':' || inst, '-'),
                           coalesce(length(seller) || ':' || seller, '-'), coalesce(length(buyer) || ':' || buyer, '-'), coalesce(length(CAST(deed_date AS VARCHAR)) || ':' || CAST(deed_date AS VARCHAR), '-'))) AS deed_id,
       PropertyKey AS property_key, sale_date
FROM r
)
SELECT *, row_number() OVER (ORDER BY sale_date DESC NULLS LAST, deed_id, property_key) AS deed_order FROM link
