-- group_sales_monthly: the expected result, as DuckDB SQL over the stored tables.
SELECT s.group_id, CAST(date_trunc('month', t.transaction_datetime) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT ch.transaction_id) AS receipts, count(DISTINCT c.customer_id) AS customers,
       CAST(sum(ch.sku_summ) AS DECIMAL(38,13)) AS gross, CAST(sum(ch.sku_summ_paid) AS DECIMAL(38,13)) AS paid,
       count(CASE WHEN ch.sku_discount <> 0 THEN 1 END) AS discounted_lines
FROM checks ch JOIN transactions t USING (transaction_id)
LEFT JOIN cards c ON c.customer_card_id = t.customer_card_id
LEFT JOIN skus s ON s.sku_id = ch.sku_id
WHERE t.transaction_datetime IS NOT NULL
GROUP BY ALL
