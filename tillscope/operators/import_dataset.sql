-- import_dataset: the expected result, as DuckDB SQL over the stored tables.
WITH counts AS (SELECT 'sku_groups' AS table_name, count(*) AS rows FROM sku_groups
UNION ALL
SELECT 'personal_information' AS table_name, count(*) AS rows FROM personal_information
UNION ALL
SELECT 'skus' AS table_name, count(*) AS rows FROM skus
UNION ALL
SELECT 'store_prices' AS table_name, count(*) AS rows FROM store_prices
UNION ALL
SELECT 'cards' AS table_name, count(*) AS rows FROM cards
UNION ALL
SELECT 'analysis_date' AS table_name, count(*) AS rows FROM analysis_date
UNION ALL
SELECT 'transactions' AS table_name, count(*) AS rows FROM transactions
UNION ALL
SELECT 'checks' AS table_name, count(*) AS rows FROM checks),
viol AS (SELECT table_name, count(*) AS violations FROM (SELECT DISTINCT * FROM (
(SELECT DISTINCT 'personal_information' AS table_name, rule, CAST(customer_id AS VARCHAR) AS row_key FROM (
    SELECT customer_id, 'name_format' AS rule FROM personal_information WHERE customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*')
    UNION ALL
    SELECT customer_id, 'surname_format' AS rule FROM personal_information WHERE customer_surname IS NOT NULL AND NOT regexp_full_match(customer_surname, '[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*')
    UNION ALL
    SELECT customer_id, 'email_format' AS rule FROM personal_information WHERE customer_primary_email IS NOT NULL AND NOT regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}')
    UNION ALL
    SELECT customer_id, 'phone_format' AS rule FROM personal_information WHERE customer_primary_phone IS NOT NULL AND NOT regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')
))
UNION ALL
(SELECT DISTINCT * FROM (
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
))
UNION ALL
(SELECT DISTINCT * FROM (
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
))
UNION ALL
(SELECT DISTINCT 'transactions' AS table_name, 'store_without_prices' AS rule, CAST(transaction_id AS VARCHAR) AS row_key
FROM transactions t WHERE transaction_store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_prices p WHERE p.transaction_store_id = t.transaction_store_id))
)) WHERE table_name <> 'segments' GROUP BY table_name),
joined AS (SELECT c.table_name, c.rows AS rows_read, coalesce(v.violations, 0) AS violations FROM counts c LEFT JOIN viol v USING (table_name))
SELECT table_name, rows_read, violations, (SELECT sum(violations) FROM joined) = 0 AS loaded FROM joined
