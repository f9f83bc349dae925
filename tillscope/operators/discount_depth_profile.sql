-- discount_depth_profile: the expected result, as DuckDB SQL over the stored tables.
SELECT s.group_id,
       CAST(ceil(round(CAST(ch.sku_discount AS DOUBLE) / CAST(ch.sku_summ AS DOUBLE) * 20, 9)) * 5 AS BIGINT) AS depth_step,
       count(*) AS lines, count(DISTINCT t.customer_card_id) AS cards
FROM checks ch JOIN transactions t USING (transaction_id) LEFT JOIN skus s ON s.sku_id = ch.sku_id
WHERE ch.sku_discount > 0 AND ch.sku_summ > 0
GROUP BY ALL
