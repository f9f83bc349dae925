WITH receipts AS (
    SELECT c.customer_id, tr.transaction_summ, date_trunc('month', tr.transaction_datetime)::DATE AS month
    FROM transactions tr
    JOIN cards c USING (customer_card_id)
    WHERE tr.transaction_datetime IS NOT NULL
      AND c.customer_id IN (SELECT customer_id FROM personal_information)
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM receipts GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, month)::INTEGER AS months_since,
       cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention,
       count(*) AS receipts,
       sum(transaction_summ) AS spend
FROM receipts JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
