-- Business property segments at flat market value, latest version, categorised by the first keyword of their description.
SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey AS property_key, DWPERSEQ AS segment_seq,
       upper(nullif(trim(PersonalPropertyDescription), '')) AS description,
       CASE WHEN upper(PersonalPropertyDescription) LIKE '%INVENTORY%' OR upper(PersonalPropertyDescription) LIKE '%SUPPLIES%' THEN '303'
            WHEN upper(PersonalPropertyDescription) LIKE '%VEHICLE%' THEN '299' WHEN upper(PersonalPropertyDescription) LIKE '%ASSETS%' THEN '305' END AS category_code,
       upper(nullif(trim(ClientComptrollerCategoryCode), '')) AS state_code, upper(nullif(trim(DqBusinessType), '')) AS business_code,
       'F' AS value_source, MarketValue AS market_value, nullif(RenderedValue, 0) AS rendered_value
FROM property_record WHERE RecordKind = 'personal_segment' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, DWPERSEQ ORDER BY cID DESC) = 1
