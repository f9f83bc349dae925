-- parse_incoming_transactions: the expected result, as DuckDB SQL over the stored tables.
WITH d AS (
    SELECT DISTINCT source_file, line_number, transaction_id, customer_card_id, transaction_summ,
           transaction_datetime, transaction_store_id
    FROM incoming_transactions
),
parts AS (
    SELECT *,
           regexp_full_match(transaction_datetime, '([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})') AS dt_shape,
           TRY_CAST(regexp_extract(transaction_datetime, '^([0-9]{1,2})\.', 1) AS INTEGER) AS dd,
           TRY_CAST(regexp_extract(transaction_datetime, '^[0-9]{1,2}\.([0-9]{1,2})\.', 1) AS INTEGER) AS mm,
           TRY_CAST(regexp_extract(transaction_datetime, '\.([0-9]{4}) ', 1) AS INTEGER) AS yy,
           TRY_CAST(regexp_extract(transaction_datetime, ' ([0-9]{1,2}):', 1) AS INTEGER) AS hh,
           TRY_CAST(regexp_extract(transaction_datetime, ':([0-9]{2}):', 1) AS INTEGER) AS mi,
           TRY_CAST(regexp_extract(transaction_datetime, ':([0-9]{2})$', 1) AS INTEGER) AS ss
    FROM d
),
typed AS (
    SELECT source_file, line_number,
           CASE WHEN regexp_full_match(trim(transaction_id), '[0-9]+') THEN TRY_CAST(trim(transaction_id) AS BIGINT) END AS v_id,
           CASE WHEN regexp_full_match(trim(customer_card_id), '[0-9]+') THEN TRY_CAST(trim(customer_card_id) AS BIGINT) END AS v_card,
           CASE WHEN regexp_full_match(transaction_summ, '[0-9]{1,5}(\.[0-9]{1,13})?') THEN CAST(transaction_summ AS DECIMAL(18,13)) END AS v_summ,
           CASE WHEN dt_shape AND mm BETWEEN 1 AND 12 AND dd >= 1 AND dd <= day(last_day(make_date(yy, mm, 1)))
                     AND hh < 24 AND mi < 60 AND ss < 60
                THEN make_timestamp(yy, mm, dd, hh, mi, ss) END AS v_dt,
           coalesce(transaction_datetime, '') = '' AS dt_empty,
           CASE WHEN regexp_full_match(trim(transaction_store_id), '[0-9]+') THEN TRY_CAST(trim(transaction_store_id) AS BIGINT) END AS v_store
    FROM parts
),
reasoned AS (
    SELECT *,
           CASE WHEN v_id IS NULL THEN 'transaction_id'
                WHEN v_card IS NULL THEN 'customer_card_id'
                WHEN v_summ IS NULL THEN 'transaction_summ'
                WHEN v_dt IS NULL AND NOT dt_empty THEN 'transaction_datetime'
                WHEN v_store IS NULL THEN 'transaction_store_id' END AS reason
    FROM typed
)
SELECT source_file, line_number, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL THEN v_id END AS transaction_id,
       CASE WHEN reason IS NULL THEN v_card END AS customer_card_id,
       CASE WHEN reason IS NULL THEN v_summ END AS transaction_summ,
       CASE WHEN reason IS NULL THEN v_dt END AS transaction_datetime,
       CASE WHEN reason IS NULL THEN v_store END AS transaction_store_id
FROM reasoned
