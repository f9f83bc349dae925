-- receipt_reconciliation: the expected result, as DuckDB SQL over the stored tables.
SELECT t.transaction_id, t.transaction_summ, coalesce(l.lines, 0) AS lines, l.lines_gross,
       CAST(t.transaction_summ - l.lines_gross AS DECIMAL(38,13)) AS difference
FROM transactions t LEFT JOIN (
    SELECT transaction_id, count(*) AS lines, CAST(sum(sku_summ) AS DECIMAL(38,13)) AS lines_gross FROM checks GROUP BY ALL
) l USING (transaction_id)
WHERE l.lines_gross IS NULL OR t.transaction_summ <> l.lines_gross
