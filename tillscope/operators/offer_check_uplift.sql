WITH issued AS (
    SELECT offer_id, customer_id, offer_type, issued_datetime::TIMESTAMP AS i, redeemed_datetime IS NOT NULL AS redeemed
    FROM offer_redemptions WHERE issued_datetime IS NOT NULL
), receipts AS (
    SELECT c.customer_id, tr.transaction_summ::DOUBLE AS total, tr.transaction_datetime AS paid_at
    FROM transactions tr JOIN cards c USING (customer_card_id)
    WHERE c.customer_id IN (SELECT customer_id FROM personal_information)
), means AS (
    SELECT offer_id, avg(total) FILTER (WHERE paid_at < i) AS before, avg(total) FILTER (WHERE paid_at >= i) AS after
    FROM issued JOIN receipts USING (customer_id)
    WHERE paid_at >= i - INTERVAL 30 DAY AND paid_at < i + INTERVAL 30 DAY
    GROUP BY offer_id
    HAVING before IS NOT NULL AND after IS NOT NULL
)
SELECT offer_type, redeemed, count(*) AS offers, count(before) AS offers_compared,
       avg(before) AS check_before, avg(after) AS check_after
FROM issued LEFT JOIN means USING (offer_id)
GROUP BY offer_type, redeemed
