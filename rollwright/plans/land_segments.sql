-- builds on: land_models
-- Land rows at their latest version with both pricing models, size and the homesite split.
WITH l AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, * FROM appraisal_land
    WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, DWLNDSEQ ORDER BY cID DESC) = 1
), c AS (
    SELECT *, upper(nullif(trim(DWACLASS), '')) AS aclass, upper(trim(DWHOMSITE)) AS hs FROM l
), m AS (
    SELECT * FROM land_models
    QUALIFY row_number() OVER (PARTITION BY year, model_class ORDER BY list_position(['AC', 'LOT', 'AG', 'FF', 'TIM'], model_type), model_key) = 1
), s AS (
    SELECT * FROM land_models WHERE model_type IN ('AG', 'TIM')
    QUALIFY row_number() OVER (PARTITION BY year, model_class ORDER BY model_type, model_key) = 1
)
SELECT yr AS year, PropertyKey AS property_key, DWLNDSEQ AS land_seq,
       upper(nullif(trim(PropUse), '')) AS use_code, upper(nullif(trim(MarketClass), '')) AS market_model,
       aclass AS special_use_class,
       CASE WHEN starts_with(aclass, 'TIM') THEN 'TIM' WHEN starts_with(aclass, 'AG') THEN 'AG' END AS special_use_model,
       upper(trim(DWMSOURCE)) AS market_source,
       CAST(LandSize AS DECIMAL(18,3)) AS size,
       CAST(CASE WHEN coalesce(hs, '') <> 'N' THEN LandSize ELSE 0 END AS DECIMAL(18,3)) AS homesite_size,
       CAST(CASE WHEN coalesce(hs, '') <> 'Y' THEN LandSize ELSE 0 END AS DECIMAL(18,3)) AS non_homesite_size,
       CAST(coalesce(DWMFACTOR * 100, 100) AS DECIMAL(12,6)) AS market_factor_pct,
       CAST(DWMUNIT AS DECIMAL(18,2)) AS unit_price,
       CAST(CASE WHEN DWMOVER > 0 THEN DWMOVER WHEN MarketFlatValue > 0 THEN MarketFlatValue ELSE DWMCALC END AS DECIMAL(18,2)) AS market_value,
       CAST(CASE WHEN aclass IS NULL THEN NULL WHEN DWAFLAT > 0 THEN DWAFLAT ELSE DWACALC END AS DECIMAL(18,2)) AS special_use_value,
       coalesce(upper(trim(DWRTIMBER)) = 'Y', false) AS restricted_timber,
       m.model_type AS market_model_type, m.model_key AS market_model_key, s.model_key AS special_use_model_key
FROM c LEFT JOIN m ON m.year = c.yr AND m.model_class = upper(trim(c.MarketClass)) LEFT JOIN s ON s.year = c.yr AND s.model_class = c.aclass
