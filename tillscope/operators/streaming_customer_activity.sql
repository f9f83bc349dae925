-- streaming_customer_activity: the expected result, as DuckDB SQL over the stored tables.
SELECT c.customer_id, count(*) AS receipts, min(t.transaction_datetime) AS first_visit,
       max(t.transaction_datetime) AS last_visit, CAST(sum(t.transaction_summ) AS DECIMAL(38,13)) AS spend
FROM transactions t JOIN cards c USING (customer_card_id) GROUP BY c.customer_id
