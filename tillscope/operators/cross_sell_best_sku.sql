-- cross_sell_best_sku: the expected result, as DuckDB SQL over the stored tables.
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
ct AS (
    SELECT o.customer_id, t.*
    FROM transactions t JOIN owned o ON t.customer_card_id = o.customer_card_id
),
act AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS n, avg(transaction_summ) AS avg_check,
           sum(transaction_summ) AS total, count(*) AS rows,
           min(transaction_datetime) AS first_ts, max(transaction_datetime) AS last_ts
    FROM ct GROUP BY customer_id
),
base AS (
    SELECT p.customer_id, a.avg_check, a.total, a.rows,
           (date_diff('microsecond', a.first_ts, a.last_ts) / 86400000000.0) / a.n AS freq,
           abs(date_diff('microsecond', a.last_ts, (SELECT max(analysis_formation) FROM analysis_date)) / 86400000000.0) AS inactive
    FROM personal_information p LEFT JOIN act a USING (customer_id)
),
churn AS (
    SELECT *, CASE WHEN freq > 0 THEN inactive / freq ELSE inactive END AS churn_rate FROM base
),
avg_rank AS (
    SELECT customer_id,
           rank() OVER (ORDER BY total / rows DESC) AS r,
           count(*) OVER () AS n
    FROM base WHERE avg_check IS NOT NULL
),
avg_seg AS (
    SELECT customer_id,
           CASE WHEN r * 100 <= 10 * n THEN 'High' WHEN r * 100 <= 35 * n THEN 'Medium' ELSE 'Low' END AS avg_segment
    FROM avg_rank
),
freq_rank AS (
    SELECT customer_id, freq, rank() OVER (ORDER BY freq ASC NULLS LAST) AS r, count(*) OVER () AS n FROM base
),
freq_seg AS (
    SELECT customer_id,
           CASE WHEN freq IS NULL THEN NULL WHEN r * 100 <= 10 * n THEN 'Often'
                WHEN r * 100 <= 35 * n THEN 'Occasionally' ELSE 'Rarely' END AS freq_segment
    FROM freq_rank
),
churn_seg AS (
    SELECT customer_id, churn_rate,
           CASE WHEN churn_rate IS NULL THEN NULL WHEN churn_rate >= 0 AND churn_rate <= 2 THEN 'Low'
                WHEN churn_rate > 2 AND churn_rate <= 5 THEN 'Medium' ELSE 'High' END AS churn_segment
    FROM churn
),
seg_ids AS (
    SELECT average_check, frequency_of_purchases, churn_probability, min(segments) AS segment_id
    FROM segments GROUP BY ALL
),
labels AS (
    SELECT b.customer_id, a.avg_segment, f.freq_segment, c.churn_segment
    FROM base b LEFT JOIN avg_seg a USING (customer_id) LEFT JOIN freq_seg f USING (customer_id)
    LEFT JOIN churn_seg c USING (customer_id)
),
seg AS (
    SELECT l.customer_id, s.segment_id
    FROM labels l LEFT JOIN seg_ids s
      ON s.average_check = l.avg_segment AND s.frequency_of_purchases = l.freq_segment
     AND s.churn_probability = l.churn_segment
),
recent AS (
    SELECT customer_id, transaction_store_id,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS rn
    FROM ct
),
last3 AS (
    SELECT customer_id, min(transaction_store_id) AS store
    FROM recent WHERE rn <= 3 GROUP BY customer_id
    HAVING count(*) = 3 AND min(transaction_store_id) = max(transaction_store_id)
),
share AS (
    SELECT g.customer_id, g.transaction_store_id, g.transaction_datetime, g.k * 1.0 / t.k AS share
    FROM (SELECT customer_id, transaction_store_id, transaction_datetime, count(*) AS k FROM ct GROUP BY ALL) g
    JOIN (SELECT customer_id, count(*) AS k FROM ct GROUP BY ALL) t USING (customer_id)
),
top_share AS (
    SELECT customer_id, transaction_store_id AS store FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY share DESC, transaction_datetime DESC NULLS FIRST, transaction_store_id ASC) AS rn
        FROM share) WHERE rn = 1
),
pstore AS (
    SELECT p.customer_id, coalesce(l.store, s.store) AS primary_store
    FROM personal_information p LEFT JOIN last3 l USING (customer_id) LEFT JOIN top_share s USING (customer_id)
),
cand AS (
    SELECT customer_id, group_id FROM metrics WHERE churn <= 3 AND stability < 0.35
    ORDER BY group_id DESC, customer_id ASC LIMIT 5
),
store_skus AS (
    SELECT DISTINCT l.customer_id, l.transaction_store_id, l.sku_id, s.sku_name, s.group_id,
           l.sku_retail_price - l.sku_purchase_price AS margin, l.sku_retail_price, l.sku_purchase_price
    FROM lines l JOIN skus s ON s.sku_id = l.sku_id WHERE l.sku_id IS NOT NULL
),
skus_all AS (
    SELECT k.* FROM store_skus k JOIN cand c ON c.customer_id = k.customer_id AND c.group_id = k.group_id
    JOIN pstore p ON p.customer_id = k.customer_id AND p.primary_store = k.transaction_store_id
),
skus2 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, group_id ORDER BY margin DESC, sku_id) AS rn FROM skus_all)
    WHERE rn = 1
),
ratio AS (
    SELECT k.customer_id, k.group_id, k.sku_name,
           (SELECT count(DISTINCT l.transaction_id) FROM lines l WHERE l.sku_id = k.sku_id) AS num,
           (SELECT count(DISTINCT l.transaction_id) FROM lines l WHERE l.group_id = k.group_id) AS den
    FROM skus2 k
)
SELECT k.customer_id, k.sku_name,
       CAST(ceil(least(CAST(k.margin AS DOUBLE) * (r.num * 1.0 / r.den) / nullif(CAST(k.sku_retail_price AS DOUBLE), 0),
                       50 / 100.0 * 5)) * 5 AS DOUBLE) AS offer_discount_depth
FROM skus2 k JOIN ratio r USING (customer_id, group_id, sku_name)
WHERE r.num * 1.0 / r.den <= 100
