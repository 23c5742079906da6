-- Lot list, block and subdivision parsed from the legal description of each property and year.
WITH d AS (
    SELECT TRY_CAST(trim(AuditTaxYear) AS INTEGER) AS yr, PropertyKey, max(LegalDescription) AS LegalDescription
    FROM property_year WHERE TRY_CAST(trim(AuditTaxYear) AS INTEGER) IS NOT NULL GROUP BY ALL
), w AS (
    SELECT *, list_filter(regexp_split_to_array(trim(LegalDescription), '\s+'), lambda x: x <> '') AS ws FROM d
), picked AS (
    SELECT *,
           list_filter(list_transform(range(2, len(ws) + 1), lambda i: CASE WHEN upper(ws[i - 1]) IN ('LOT', 'LOTS') THEN ws[i] END), lambda x: x IS NOT NULL) AS after_lot,
           list_filter(list_transform(range(2, len(ws) + 1), lambda i: CASE WHEN upper(ws[i - 1]) = 'BLK' THEN ws[i] END), lambda x: x IS NOT NULL) AS after_blk
    FROM w
), lots AS (
    SELECT *, list_distinct(list_filter(flatten(list_transform(after_lot, lambda x: string_split(upper(x), ','))), lambda x: x <> '')) AS ls FROM picked
), sorted AS (
    SELECT *, list_transform(list_sort(list_transform(ls, lambda x: {'n': TRY_CAST(nullif(regexp_extract(x, '^([0-9]+)', 1), '') AS DECIMAL(38,0)), 't': x}), 'ASC', 'NULLS FIRST'), lambda s: s.t) AS ordered
    FROM lots
)
SELECT yr AS year, PropertyKey AS property_key,
       CASE WHEN len(ordered) > 0 THEN 'LOT ' || array_to_string(ordered, ', ') END AS lots,
       upper(after_blk[1]) AS block,
       nullif(trim(upper(CASE WHEN regexp_matches(LegalDescription, '(^|\s)(LOT|LOTS|PT)(\s|$)', 'is') THEN regexp_extract(LegalDescription, '^(.*?)(?:^|\s)(?:LOT|LOTS|PT)(?:\s|$)', 1, 'is') ELSE LegalDescription END)), '') AS subdivision
FROM sorted
