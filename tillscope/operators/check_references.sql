-- check_references: the expected result, as DuckDB SQL over the stored tables.
SELECT DISTINCT * FROM (
    SELECT 'skus' AS table_name, 'skus.group_id' AS rule, concat_ws(',', coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM skus c WHERE c.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sku_groups p WHERE p.group_id = c.group_id)
    UNION ALL
    SELECT 'store_prices' AS table_name, 'store_prices.sku_id' AS rule, concat_ws(',', coalesce(CAST(transaction_store_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM store_prices c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM skus p WHERE p.sku_id = c.sku_id)
    UNION ALL
    SELECT 'cards' AS table_name, 'cards.customer_id' AS rule, concat_ws(',', coalesce(CAST(customer_card_id AS VARCHAR), '')) AS row_key FROM cards c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM personal_information p WHERE p.customer_id = c.customer_id)
    UNION ALL
    SELECT 'transactions' AS table_name, 'transactions.customer_card_id' AS rule, concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), '')) AS row_key FROM transactions c WHERE c.customer_card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.customer_card_id = c.customer_card_id)
    UNION ALL
    SELECT 'checks' AS table_name, 'checks.transaction_id' AS rule, concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM checks c WHERE c.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transactions p WHERE p.transaction_id = c.transaction_id)
    UNION ALL
    SELECT 'checks' AS table_name, 'checks.sku_id' AS rule, concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM checks c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM skus p WHERE p.sku_id = c.sku_id)
)
