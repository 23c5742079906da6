-- For each protested property-year, the five sold properties of the same building class nearest in size.
WITH version AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, * FROM appraisal_improvement WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, PropertyKey ORDER BY ImprovementSeq, cID DESC) = 1
), building AS (
    SELECT year, PropertyKey, upper(trim(Class)) AS class, SquareFootage AS size FROM version WHERE SquareFootage > 0 AND trim(Class) <> ''
), sale AS (
    SELECT PropertyKey, CAST(try_strptime(trim(SaleDate), '%Y%m%d') AS DATE) AS sold, DWPRICE AS price FROM appraisal_sale
    WHERE regexp_full_match(trim(SaleDate), '[0-9]{8}') AND DWPRICE > 0 AND DWMULTACC IS DISTINCT FROM 'Y'
), subject AS (
    SELECT DISTINCT b.* FROM arb_protest p JOIN building b ON b.year = TRY_CAST(trim(p.TaxYear) AS INTEGER) AND b.PropertyKey = p.PropertyKey
), candidate AS (
    SELECT b.*, sold, price FROM building b JOIN sale s ON s.PropertyKey = b.PropertyKey AND b.year - year(sold) IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY b.year, b.PropertyKey ORDER BY sold DESC, price DESC) = 1
)
SELECT s.year, s.PropertyKey AS property_key,
       row_number() OVER (PARTITION BY s.year, s.PropertyKey ORDER BY abs(c.size - s.size), c.sold DESC, c.PropertyKey) AS rank,
       c.PropertyKey AS comparable_key, c.sold AS sale_date, c.price, abs(c.size - s.size) AS size_difference,
       CAST(c.price AS DOUBLE) / CAST(c.size AS DOUBLE) AS unit_price
FROM subject s JOIN candidate c ON c.year = s.year AND c.class = s.class AND c.PropertyKey <> s.PropertyKey
QUALIFY rank <= 5
