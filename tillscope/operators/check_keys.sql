-- check_keys: the expected result, as DuckDB SQL over the stored tables.
SELECT DISTINCT * FROM (
    SELECT 'personal_information' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(customer_id AS VARCHAR), '')) AS row_key FROM personal_information WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'personal_information', 'null_value', concat_ws(',', coalesce(CAST(customer_id AS VARCHAR), '')) FROM personal_information WHERE customer_id IS NULL
    UNION ALL
    SELECT 'cards' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(customer_card_id AS VARCHAR), '')) AS row_key FROM cards WHERE customer_card_id IS NOT NULL GROUP BY customer_card_id HAVING count(*) > 1
    UNION ALL
    SELECT 'cards', 'null_value', concat_ws(',', coalesce(CAST(customer_card_id AS VARCHAR), '')) FROM cards WHERE customer_card_id IS NULL OR customer_id IS NULL
    UNION ALL
    SELECT 'sku_groups' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(group_id AS VARCHAR), '')) AS row_key FROM sku_groups WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1
    UNION ALL
    SELECT 'sku_groups', 'null_value', concat_ws(',', coalesce(CAST(group_id AS VARCHAR), '')) FROM sku_groups WHERE group_id IS NULL OR group_name IS NULL
    UNION ALL
    SELECT 'skus' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM skus WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1
    UNION ALL
    SELECT 'skus', 'null_value', concat_ws(',', coalesce(CAST(sku_id AS VARCHAR), '')) FROM skus WHERE sku_id IS NULL OR sku_name IS NULL OR group_id IS NULL
    UNION ALL
    SELECT 'store_prices' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(transaction_store_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) AS row_key FROM store_prices WHERE transaction_store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY transaction_store_id, sku_id HAVING count(*) > 1
    UNION ALL
    SELECT 'store_prices', 'null_value', concat_ws(',', coalesce(CAST(transaction_store_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) FROM store_prices WHERE transaction_store_id IS NULL OR sku_id IS NULL OR sku_purchase_price IS NULL OR sku_retail_price IS NULL
    UNION ALL
    SELECT 'transactions' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), '')) AS row_key FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
    UNION ALL
    SELECT 'transactions', 'null_value', concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), '')) FROM transactions WHERE transaction_id IS NULL OR customer_card_id IS NULL OR transaction_summ IS NULL OR transaction_store_id IS NULL
    UNION ALL
    SELECT 'checks', 'null_value', concat_ws(',', coalesce(CAST(transaction_id AS VARCHAR), ''), coalesce(CAST(sku_id AS VARCHAR), '')) FROM checks WHERE transaction_id IS NULL OR sku_id IS NULL OR sku_amount IS NULL OR sku_summ IS NULL OR sku_summ_paid IS NULL OR sku_discount IS NULL
    UNION ALL
    SELECT 'analysis_date', 'null_value', '' FROM analysis_date WHERE analysis_formation IS NULL
    UNION ALL
    SELECT 'segments' AS table_name, 'duplicate_key' AS rule, concat_ws(',', coalesce(CAST(segments AS VARCHAR), '')) AS row_key FROM segments WHERE segments IS NOT NULL GROUP BY segments HAVING count(*) > 1
    UNION ALL
    SELECT 'segments', 'null_value', concat_ws(',', coalesce(CAST(segments AS VARCHAR), '')) FROM segments WHERE segments IS NULL OR average_check IS NULL OR frequency_of_purchases IS NULL OR churn_probability IS NULL
)
