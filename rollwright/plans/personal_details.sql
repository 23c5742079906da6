-- builds on: asset_depreciation
-- Business segments at the sum of their assets' depreciated values, with a category code from the first
-- keyword (INVENTORY, SUPPLIES, VEHICLE, ASSETS) found in the segment description.
WITH segs AS (
    SELECT year, property_key, segment_seq, count(*) AS asset_count, sum(total_value) AS market_value
    FROM asset_depreciation GROUP BY ALL
), cats AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS year, PropertyKey AS property_key, PerPropSeq AS segment_seq,
           max(upper(trim(SegmentCategory))) AS category
    FROM asset_attribute WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
    GROUP BY ALL
)
SELECT s.year, s.property_key, s.segment_seq, c.category,
       CASE WHEN contains(c.category, 'INVENTORY') THEN '303' WHEN contains(c.category, 'SUPPLIES') THEN '303'
            WHEN contains(c.category, 'VEHICLE') THEN '299' WHEN contains(c.category, 'ASSETS') THEN '305' END AS category_code,
       s.asset_count, CAST(s.market_value AS DECIMAL(18,0)) AS market_value
FROM segs s LEFT JOIN cats c ON c.year = s.year AND c.property_key = s.property_key AND c.segment_seq = s.segment_seq
