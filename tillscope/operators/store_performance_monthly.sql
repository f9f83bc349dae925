-- store_performance_monthly: the expected result, as DuckDB SQL over the stored tables.
WITH owned AS (
    SELECT customer_card_id, customer_id FROM cards
    WHERE customer_id IN (SELECT customer_id FROM personal_information)
),
prices AS (
    SELECT transaction_store_id, sku_id, sku_retail_price, sku_purchase_price FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_store_id, sku_id
                                     ORDER BY sku_retail_price, sku_purchase_price) AS rn
        FROM store_prices WHERE sku_id IN (SELECT sku_id FROM skus)) WHERE rn = 1
),
tx AS (SELECT *, CAST(date_trunc('month', transaction_datetime) AS DATE) AS month FROM transactions WHERE transaction_datetime IS NOT NULL),
r AS (
    SELECT transaction_store_id, month, count(*) AS receipts, count(DISTINCT c.customer_id) AS customers,
           CAST(sum(transaction_summ) AS DECIMAL(38,13)) AS receipts_gross
    FROM tx LEFT JOIN cards c USING (customer_card_id) GROUP BY ALL
),
l AS (
    SELECT tx.transaction_store_id, tx.month, CAST(sum(ch.sku_summ) AS DECIMAL(38,13)) AS lines_gross,
           CAST(sum(ch.sku_summ_paid) AS DECIMAL(38,13)) AS lines_paid, CAST(sum(ch.sku_discount) AS DECIMAL(38,13)) AS lines_discount,
           CAST(sum(CAST(pr.sku_purchase_price * ch.sku_amount AS DECIMAL(38,13))) AS DECIMAL(38,13)) AS cost
    FROM checks ch JOIN tx USING (transaction_id)
    LEFT JOIN prices pr ON pr.transaction_store_id = tx.transaction_store_id AND pr.sku_id = ch.sku_id
    GROUP BY ALL
)
SELECT r.*, l.lines_gross, l.lines_paid, l.lines_discount, l.cost FROM r LEFT JOIN l USING (transaction_store_id, month)
