-- export_dataset: the expected result, as DuckDB SQL over the stored tables.
SELECT 'sku_groups' AS table_name, count(*) AS rows_written FROM sku_groups
UNION ALL
SELECT 'personal_information' AS table_name, count(*) AS rows_written FROM personal_information
UNION ALL
SELECT 'skus' AS table_name, count(*) AS rows_written FROM skus
UNION ALL
SELECT 'store_prices' AS table_name, count(*) AS rows_written FROM store_prices
UNION ALL
SELECT 'cards' AS table_name, count(*) AS rows_written FROM cards
UNION ALL
SELECT 'analysis_date' AS table_name, count(*) AS rows_written FROM analysis_date
UNION ALL
SELECT 'transactions' AS table_name, count(*) AS rows_written FROM transactions
UNION ALL
SELECT 'checks' AS table_name, count(*) AS rows_written FROM checks
