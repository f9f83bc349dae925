-- customer_cards: the expected result, as DuckDB SQL over the stored tables.
WITH owned AS (
    SELECT customer_card_id, customer_id FROM cards
    WHERE customer_id IN (SELECT customer_id FROM personal_information)
)
SELECT customer_id, list_sort(list(DISTINCT customer_card_id)) AS customer_cards FROM owned GROUP BY customer_id
