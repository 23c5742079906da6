-- Notices of the latest tax year: owner, address, values of two years and every taxing unit's share.
WITH a AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, trim(JurisdictionCd) AS unit, * FROM appraisal_account
), current AS (
    SELECT max(year) AS year FROM a
), district AS (
    SELECT year, PropertyKey, TotalMarketVal AS market, TotalAppraisedVal AS appraised FROM a WHERE unit = 'CAD'
    QUALIFY row_number() OVER (PARTITION BY year, PropertyKey ORDER BY cID DESC) = 1
), owned AS (
    SELECT a.* FROM a JOIN current USING (year) WHERE OwnerKey <> 0
    QUALIFY row_number() OVER (PARTITION BY PropertyKey, OwnerKey, unit ORDER BY cID DESC) = 1
), notice AS (
    SELECT year, PropertyKey, OwnerKey,
           coalesce(list({'unit_code': unit, 'taxable_value': TotalTaxableVal, 'levy': TotalTaxLevy} ORDER BY unit) FILTER (unit <> 'CAD'), []) AS units
    FROM owned GROUP BY ALL
), owner AS (
    SELECT * FROM owner_version QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
)
SELECT n.year, n.PropertyKey AS property_key, n.OwnerKey AS owner_key, nullif(trim(OwnerNameOne), '') AS owner_name,
       list_filter([trim(Attention), trim(Address1), trim(Address2), trim(Address3)], lambda line: line <> '') AS address_lines,
       nullif(trim(City), '') AS city, nullif(trim(State), '') AS state, nullif(trim(PostalCode), '') AS postal_code,
       nullif(trim(Country), '') AS country, t.market AS market_value, t.appraised AS appraised_value,
       p.market AS prior_market_value, p.appraised AS prior_appraised_value, units
FROM notice n
LEFT JOIN district t ON t.year = n.year AND t.PropertyKey = n.PropertyKey
LEFT JOIN district p ON p.year = n.year - 1 AND p.PropertyKey = n.PropertyKey
LEFT JOIN owner o ON o.OwnerKey = n.OwnerKey
