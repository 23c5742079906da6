-- builds on: improvement_details
-- Building features, each attached to its building's lowest-numbered living-area segment.
SELECT f.year, f.property_key, f.improvement_seq, f.feature_id, f.feature_type, f.feature_code, f.description, s.segment_seq
FROM (SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, PropertyKey AS property_key, ImprovementSeq AS improvement_seq, cID AS feature_id,
             upper(nullif(trim(ImprovementFeatureType), '')) AS feature_type, upper(nullif(trim(ImprovementFeatureCode), '')) AS feature_code,
             nullif(trim(ImprovementFeatureDesc), '') AS description
      FROM property_record WHERE RecordKind = 'improvement_feature') f
JOIN (SELECT year, property_key, improvement_seq, min(segment_seq) AS segment_seq FROM improvement_details WHERE segment_type = 'LA' GROUP BY ALL) s
  ON s.year = f.year AND s.property_key = f.property_key AND s.improvement_seq = f.improvement_seq
