-- unpriced_lines_report: the expected result, as DuckDB SQL over the stored tables.
SELECT t.transaction_store_id, ch.sku_id, count(*) AS lines, count(DISTINCT ch.transaction_id) AS receipts,
       CAST(sum(ch.sku_summ) AS DECIMAL(38,13)) AS gross
FROM checks ch JOIN transactions t USING (transaction_id)
WHERE NOT EXISTS (SELECT 1 FROM store_prices p WHERE p.transaction_store_id = t.transaction_store_id AND p.sku_id = ch.sku_id)
GROUP BY ALL
