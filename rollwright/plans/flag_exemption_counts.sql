-- builds on: resolve_veteran_overlap
-- One entry per taxable row and exemption code counts: the largest amount, ties to the lowest calculation type.
SELECT *,
       row_number() OVER (
           PARTITION BY year, property_key, owner_key, unit_code, exemption_code
           ORDER BY amount DESC NULLS LAST, calc_type ASC NULLS FIRST, prorated ASC NULLS FIRST) = 1 AS counts
FROM resolve_veteran_overlap
