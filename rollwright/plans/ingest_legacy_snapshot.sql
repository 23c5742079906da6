-- Rows landed per legacy table and the name of the added integer year column.
SELECT 'appraisal_account' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM appraisal_account
UNION ALL
SELECT 'property_year' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM property_year
UNION ALL
SELECT 'owner_version' AS table_name, count(*) AS rows_landed, NULL AS year_column FROM owner_version
UNION ALL
SELECT 'taxing_jurisdiction' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM taxing_jurisdiction
UNION ALL
SELECT 'exemption_qualify' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM exemption_qualify
UNION ALL
SELECT 'appraisal_improvement' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM appraisal_improvement
UNION ALL
SELECT 'improvement_segment' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM improvement_segment
UNION ALL
SELECT 'drawing_fragment' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM drawing_fragment
UNION ALL
SELECT 'appraisal_land' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM appraisal_land
UNION ALL
SELECT 'appraisal_sale' AS table_name, count(*) AS rows_landed, NULL AS year_column FROM appraisal_sale
UNION ALL
SELECT 'arb_protest' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM arb_protest
UNION ALL
SELECT 'asset_attribute' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM asset_attribute
UNION ALL
SELECT 'depreciation_step' AS table_name, count(*) AS rows_landed, 'tax_year' AS year_column FROM depreciation_step
