-- check_offer_by_period: the expected result, as DuckDB SQL over the stored tables.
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
periods AS (
    SELECT customer_id, group_id,
           min(transaction_datetime) AS first_ts, max(transaction_datetime) AS last_ts,
           CASE WHEN group_id IS NOT NULL THEN count(*) END AS purchase_count,
           (date_diff('microsecond', min(transaction_datetime), max(transaction_datetime)) / 86400000000.0 + 1) / count(*) AS frequency,
           min(CASE WHEN (CAST(sku_discount AS DOUBLE) / nullif(CAST(sku_summ AS DOUBLE), 0)) <> 0 THEN CAST(sku_discount AS DOUBLE) / nullif(CAST(sku_summ AS DOUBLE), 0) END) AS min_nonzero,
           min(CASE WHEN (CAST(sku_discount AS DOUBLE) / nullif(CAST(sku_summ AS DOUBLE), 0)) > 0 THEN CAST(sku_discount AS DOUBLE) / nullif(CAST(sku_summ AS DOUBLE), 0) END) AS min_positive,
           count(CASE WHEN sku_discount <> 0 THEN 1 END) AS discounted,
           avg(CASE WHEN sku_discount <> 0 AND transaction_datetime IS NOT NULL AND sku_summ <> 0
                    THEN CAST(sku_summ_paid AS DOUBLE) / CAST(sku_summ AS DOUBLE) END) AS avg_paid,
           sum(CASE WHEN sku_discount <> 0 THEN sku_summ_paid END) AS disc_paid,
           sum(CASE WHEN sku_discount <> 0 THEN sku_summ END) AS disc_gross
    FROM lines GROUP BY customer_id, group_id
),
activity AS (
    SELECT p.customer_id, p.group_id,
           CASE WHEN p.group_id IS NULL THEN 0.0 ELSE (
               SELECT count(*) FROM history h
               WHERE h.customer_id = p.customer_id AND h.transaction_datetime BETWEEN p.first_ts AND p.last_ts
           ) END AS total
    FROM periods p
),
intervals AS (
    SELECT customer_id, group_id, transaction_datetime, transaction_id,
           date_diff('microsecond', transaction_datetime, lag(transaction_datetime) OVER (PARTITION BY customer_id, group_id ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC)) / 86400000000.0 AS date_difference
    FROM history
),
stability AS (
    SELECT p.customer_id, p.group_id,
           coalesce(avg(abs(i.date_difference - p.frequency) / p.frequency), 1.0) AS stability
    FROM periods p LEFT JOIN intervals i
      ON i.customer_id = p.customer_id AND i.group_id = p.group_id AND i.date_difference IS NOT NULL
    WHERE p.group_id IS NOT NULL
    GROUP BY p.customer_id, p.group_id
),
metrics AS (
    SELECT p.customer_id, p.group_id,
           p.purchase_count / nullif(a.total, 0) AS affinity,
           (date_diff('microsecond', p.last_ts, (SELECT max(analysis_formation) FROM analysis_date)) / 86400000000.0) / p.frequency AS churn,
           s.stability,
           p.discounted * 1.0 / p.purchase_count AS discount_share,
           CAST(p.min_positive AS DOUBLE) AS min_discount,
           p.avg_paid,
           p.min_positive,
           CAST(p.disc_paid AS DOUBLE) / nullif(CAST(p.disc_gross AS DOUBLE), 0) AS weighted_paid
    FROM periods p JOIN activity a USING (customer_id, group_id) JOIN stability s USING (customer_id, group_id)
    WHERE p.group_id IS NOT NULL
),
ranked AS (
    SELECT m.*, mg.average_margin, mg.profit_margin,
           row_number() OVER (PARTITION BY m.customer_id ORDER BY m.affinity DESC NULLS FIRST, m.group_id) AS rank
    FROM metrics m LEFT JOIN (
        SELECT customer_id, group_id, avg(CAST(summ_paid - group_summ AS DOUBLE)) AS average_margin,
               avg(CAST(summ_paid - group_cost AS DOUBLE)) AS profit_margin
        FROM history WHERE group_id IS NOT NULL GROUP BY ALL
    ) mg USING (customer_id, group_id)
),
reward AS (
    SELECT customer_id, arg_min(group_id, rank) AS group_id, arg_min(depth, rank) AS offer_discount_depth FROM (
        SELECT *, CAST(ceil(round(min_positive * 20, 9)) * 5 AS DOUBLE) AS depth FROM ranked) r
    WHERE churn <= 1 AND discount_share <= 50
      AND CASE WHEN average_margin > 0 THEN 20 >= depth
               WHEN average_margin < 0 THEN 20 <= depth
               WHEN average_margin = 0 THEN depth IS NOT NULL END
    GROUP BY customer_id
),
target AS (
    SELECT customer_id, avg(CAST(group_summ AS DOUBLE)) * 1.15 AS required_check_measure FROM history GROUP BY customer_id
)
SELECT t.customer_id, t.required_check_measure, g.group_name, r.offer_discount_depth
FROM target t JOIN reward r USING (customer_id) JOIN sku_groups g ON g.group_id = r.group_id
