-- average_check: the expected result, as DuckDB SQL over the stored tables.
WITH owned AS (
    SELECT customer_card_id, customer_id FROM cards
    WHERE customer_id IN (SELECT customer_id FROM personal_information)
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
)
SELECT customer_id, CAST(avg_check AS DOUBLE) AS customer_average_check FROM base WHERE avg_check IS NOT NULL
