-- Stitched drawing fragments per segment, rewritten to the target sketch notation after the rewritten origin.
WITH f AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, ImprovementSeq, SegSeq,
           string_agg(ImprovementDrawingString, '' ORDER BY DRWSEQ, ImprovementDrawingString) AS body, count(*) AS n
    FROM drawing_fragment WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL
    GROUP BY ALL
), o AS (
    SELECT TRY_CAST(trim(TaxYear) AS INTEGER) AS yr, PropertyKey, ImprovementSeq, DWSEGSEQ, DWORIGIN
    FROM improvement_segment WHERE TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(TaxYear) AS INTEGER), PropertyKey, ImprovementSeq, DWSEGSEQ ORDER BY cID DESC) = 1
), j AS (
    SELECT f.*, CASE WHEN trim(coalesce(o.DWORIGIN, '')) = '' THEN '' ELSE o.DWORIGIN END AS origin,
           regexp_replace(f.body, '([UDLRA]+)', ',\1', 'g') AS marked
    FROM f LEFT JOIN o ON o.yr = f.yr AND o.PropertyKey = f.PropertyKey AND o.ImprovementSeq = f.ImprovementSeq AND o.DWSEGSEQ = f.SegSeq
)
SELECT yr AS year, PropertyKey AS property_key, ImprovementSeq AS improvement_seq, SegSeq AS segment_seq,
       regexp_replace(origin, '([UDLR])([^UDLR]*)', 'M\1\2,', 'g')
       || regexp_replace(CASE WHEN regexp_matches(body, '^[UDLRA]') THEN substr(marked, 2) ELSE marked END, 'A([0-9]+),([0-9]+)', '\1X\2', 'g') AS sketch,
       n AS fragment_count
FROM j
