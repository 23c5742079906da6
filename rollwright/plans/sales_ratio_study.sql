-- Ratio of market value to price for sales of one property, per sale year and property class.
WITH d AS (
    SELECT PropertyKey, CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) AS day, coalesce(upper(trim(DWSELLER1)), '') AS seller,
           coalesce(upper(trim(DWBUYER1)), '') AS buyer, DWPRICE
    FROM appraisal_sale WHERE regexp_full_match(trim(SaleDate), '[0-9]{8}') AND try_strptime(trim(SaleDate), '%Y%m%d') IS NOT NULL
), s AS (
    SELECT PropertyKey, day, max(DWPRICE) AS price FROM d
    WHERE DWPRICE > 0 AND NOT EXISTS (SELECT 1 FROM d o WHERE o.day = d.day AND o.seller = d.seller AND o.buyer = d.buyer
                                      AND o.PropertyKey <> d.PropertyKey)
    GROUP BY ALL
), v AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, TotalMarketVal AS val FROM appraisal_account
    WHERE trim(JurisdictionCd) = 'CAD'
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey ORDER BY cID DESC) = 1
), c AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, substr(max(nullif(upper(trim(StateCd)), '')), 1, 1) AS class
    FROM property_year GROUP BY ALL
), r AS (
    SELECT CAST(year(s.day) AS INTEGER) AS year, c.class AS property_class, CAST(v.val AS DOUBLE) AS val, CAST(s.price AS DOUBLE) AS price,
           CAST(v.val AS DOUBLE) / CAST(s.price AS DOUBLE) AS ratio
    FROM s JOIN v ON v.PropertyKey = s.PropertyKey AND v.yr = year(s.day) AND v.val > 0
    LEFT JOIN c ON c.PropertyKey = s.PropertyKey AND c.yr = year(s.day)
), m AS (
    SELECT year, property_class, median(ratio) AS mid FROM r GROUP BY ALL
)
SELECT r.year, r.property_class, count(*) AS sale_count, max(mid) AS median_ratio, 100 * avg(abs(ratio - mid)) / max(mid) AS dispersion,
       avg(ratio) / (sum(val) / sum(price)) AS price_differential
FROM r JOIN m ON m.year = r.year AND m.property_class IS NOT DISTINCT FROM r.property_class
GROUP BY r.year, r.property_class
