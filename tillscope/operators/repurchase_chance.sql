WITH owned AS (
    SELECT customer_card_id, customer_id FROM cards WHERE customer_id IN (SELECT customer_id FROM personal_information)
), today AS (
    SELECT analysis_formation AS a FROM analysis_date
), days AS (
    SELECT DISTINCT o.customer_id, s.group_id, t.transaction_datetime::DATE AS day
    FROM transactions t
    JOIN owned o USING (customer_card_id)
    JOIN checks c USING (transaction_id)
    JOIN skus s USING (sku_id)
    WHERE t.transaction_datetime <= (SELECT a FROM today)
), waits AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id, group_id ORDER BY day) AS next_day FROM days
), lengths AS (
    SELECT customer_id, group_id, day, next_day IS NULL AS open,
           coalesce(next_day, (SELECT a::DATE FROM today)) - day AS d
    FROM waits
), counts AS (
    SELECT group_id, d, count(*) AS ended, count(*) FILTER (NOT open) AS closed FROM lengths GROUP BY group_id, d
), hazards AS (
    SELECT group_id, d, closed::DOUBLE
        / sum(ended) OVER (PARTITION BY group_id ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS h
    FROM counts
), pairs AS (
    SELECT DISTINCT group_id, d AS e FROM lengths WHERE open
), chances AS (
    SELECT p.group_id, p.e, 1 - coalesce(product(1 - h.h), 1) AS chance
    FROM pairs p LEFT JOIN hazards h ON h.group_id = p.group_id AND h.d > p.e AND h.d <= p.e + 30
    GROUP BY p.group_id, p.e
)
SELECT l.customer_id, l.group_id, l.day AS last_purchase, l.d::BIGINT AS days_since, c.chance AS repurchase_chance
FROM lengths l JOIN chances c ON c.group_id = l.group_id AND c.e = l.d
WHERE l.open
