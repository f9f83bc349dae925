-- load_tables: the expected result, as DuckDB SQL over the stored tables.
SELECT 'personal_information' AS table_name, count(*) AS rows FROM personal_information
UNION ALL
SELECT 'cards' AS table_name, count(*) AS rows FROM cards
UNION ALL
SELECT 'sku_groups' AS table_name, count(*) AS rows FROM sku_groups
UNION ALL
SELECT 'skus' AS table_name, count(*) AS rows FROM skus
UNION ALL
SELECT 'store_prices' AS table_name, count(*) AS rows FROM store_prices
UNION ALL
SELECT 'transactions' AS table_name, count(*) AS rows FROM transactions
UNION ALL
SELECT 'checks' AS table_name, count(*) AS rows FROM checks
UNION ALL
SELECT 'analysis_date' AS table_name, count(*) AS rows FROM analysis_date
UNION ALL
SELECT 'segments' AS table_name, count(*) AS rows FROM segments
