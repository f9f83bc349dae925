-- streaming_store_daily_totals: the expected result, as DuckDB SQL over the stored tables.
SELECT transaction_store_id, CAST(transaction_datetime AS DATE) AS day, count(*) AS receipts,
       CAST(sum(transaction_summ) AS DECIMAL(38,13)) AS gross
FROM transactions WHERE transaction_datetime IS NOT NULL GROUP BY ALL
