-- Land pricing models of all types as one table; a year from 2020 to 2025 without models of a type takes the next year's that has some.
WITH model AS (
    SELECT DISTINCT TRY_CAST(trim(TaxYear) AS INTEGER) AS year, upper(trim(ModelType)) AS model_type, upper(trim(ModelClass)) AS model_class,
           ModelKey AS model_key, UnitPrice AS unit_price
    FROM code_record WHERE RecordKind = 'land_model' AND TRY_CAST(trim(TaxYear) AS INTEGER) IS NOT NULL
), missing AS (
    SELECT t.model_type, y.year, (SELECT min(m.year) FROM model m WHERE m.model_type = t.model_type AND m.year > y.year) AS source_year
    FROM (SELECT DISTINCT model_type FROM model) t, (SELECT unnest(range(2020, 2026)) AS year) y
    WHERE NOT EXISTS (SELECT 1 FROM model m WHERE m.model_type = t.model_type AND m.year = y.year)
)
SELECT *, year AS source_year FROM model
UNION ALL
SELECT g.year, m.model_type, m.model_class, m.model_key, m.unit_price, g.source_year
FROM missing g JOIN model m ON m.model_type = g.model_type AND m.year = g.source_year
