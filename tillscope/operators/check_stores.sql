-- check_stores: the expected result, as DuckDB SQL over the stored tables.
SELECT DISTINCT 'transactions' AS table_name, 'store_without_prices' AS rule, CAST(transaction_id AS VARCHAR) AS row_key
FROM transactions t WHERE transaction_store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_prices p WHERE p.transaction_store_id = t.transaction_store_id)
