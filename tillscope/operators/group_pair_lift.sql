-- group_pair_lift: the expected result, as DuckDB SQL over the stored tables.
WITH rg AS (
    SELECT DISTINCT ch.transaction_id, s.group_id FROM checks ch JOIN skus s ON s.sku_id = ch.sku_id
    WHERE ch.transaction_id IN (SELECT transaction_id FROM transactions)
),
total AS (SELECT count(DISTINCT transaction_id) AS t FROM rg),
n AS (SELECT group_id, count(*) AS n FROM rg GROUP BY group_id),
pairs AS (
    SELECT a.group_id AS group_id_1, b.group_id AS group_id_2, count(*) AS together
    FROM rg a JOIN rg b ON a.transaction_id = b.transaction_id AND a.group_id < b.group_id GROUP BY ALL
)
SELECT p.group_id_1, p.group_id_2, p.together, p.together / total.t AS support,
       p.together / n1.n AS confidence_1_to_2, p.together / n2.n AS confidence_2_to_1,
       CAST(p.together * total.t AS DOUBLE) / CAST(n1.n * n2.n AS DOUBLE) AS lift
FROM pairs p, total JOIN n n1 ON n1.group_id = p.group_id_1 JOIN n n2 ON n2.group_id = p.group_id_2
