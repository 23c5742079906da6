-- builds on: exemption_ledger
-- Veteran entries ranked per taxable row (DV-UD, DVHS, DVHSS first, then by code descending); all but rank 1 zeroed.
WITH ranked AS (
    SELECT *,
           coalesce(starts_with(exemption_code, 'DV'), false) AS is_vet,
           rank() OVER (
               PARTITION BY year, property_key, owner_key, unit_code, coalesce(starts_with(exemption_code, 'DV'), false)
               ORDER BY CASE exemption_code WHEN 'DV-UD' THEN 0 WHEN 'DVHS' THEN 1 WHEN 'DVHSS' THEN 2 ELSE 3 END,
                        exemption_code DESC) AS r
    FROM exemption_ledger
)
SELECT year, property_key, owner_key, unit_code, exemption_code, calc_type,
       CASE WHEN is_vet AND r <> 1 THEN CAST(0 AS DECIMAL(18,2)) ELSE amount END AS amount,
       allocation_factor, prorated,
       CASE WHEN is_vet THEN r END AS veteran_rank
FROM ranked
