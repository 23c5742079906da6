-- builds on: valuations
-- Per valuation (keyed by the hash of year, property and value type): a property link, a cost record for
-- cost-local rows and a business record, carrying the market value three times, for bpp rows.
WITH v AS (
    SELECT md5(concat(coalesce(length(CAST(year AS VARCHAR)) || ':' || CAST(year AS VARCHAR), '-'), coalesce(length(CAST(property_key AS VARCHAR)) || ':' || CAST(property_key AS VARCHAR), '-'),
                      coalesce(length(value_type) || ':' || value_type, '-'))) AS valuation_id, *
    FROM valuations
), r AS (
    SELECT *, 'property' AS record FROM v
    UNION ALL SELECT *, 'cost' FROM v WHERE value_type = 'cost-local'
    UNION ALL SELECT *, 'business' FROM v WHERE value_type = 'bpp'
)
SELECT valuation_id, year, property_key, value_type, record,
       CASE WHEN record = 'business' THEN market_value END AS market_value,
       CASE WHEN record = 'business' THEN market_value END AS appraised_value,
       CASE WHEN record = 'business' THEN market_value END AS rendered_value
FROM r
