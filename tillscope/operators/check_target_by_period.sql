-- check_target_by_period: the expected result, as DuckDB SQL over the stored tables.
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
lines AS (
    SELECT p.customer_id, t.transaction_id, t.transaction_datetime, t.transaction_store_id, s.group_id,
           ch.sku_amount, pr.sku_id, pr.sku_retail_price, pr.sku_purchase_price,
           ch.sku_summ_paid, ch.sku_summ, ch.sku_discount
    FROM personal_information p
    LEFT JOIN owned c ON c.customer_id = p.customer_id
    LEFT JOIN transactions t ON t.customer_card_id = c.customer_card_id
    LEFT JOIN checks ch ON ch.transaction_id = t.transaction_id
    LEFT JOIN skus s ON s.sku_id = ch.sku_id
    LEFT JOIN prices pr ON pr.transaction_store_id = t.transaction_store_id AND pr.sku_id = ch.sku_id
),
history AS (
    SELECT customer_id, transaction_id, transaction_datetime, group_id,
           CAST(sum(CAST(sku_purchase_price * sku_amount AS DECIMAL(38,13))) AS DECIMAL(38,13)) AS group_cost,
           CAST(sum(sku_summ) AS DECIMAL(38,13)) AS group_summ,
           CAST(sum(sku_summ_paid) AS DECIMAL(38,13)) AS summ_paid
    FROM lines GROUP BY customer_id, transaction_id, transaction_datetime, group_id
),
target AS (
    SELECT customer_id, avg(CAST(group_summ AS DOUBLE)) * 1.15 AS required_check_measure FROM history GROUP BY customer_id
)
SELECT * FROM target
