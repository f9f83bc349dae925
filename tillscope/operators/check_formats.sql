-- check_formats: the expected result, as DuckDB SQL over the stored tables.
SELECT DISTINCT 'personal_information' AS table_name, rule, CAST(customer_id AS VARCHAR) AS row_key FROM (
    SELECT customer_id, 'name_format' AS rule FROM personal_information WHERE customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*')
    UNION ALL
    SELECT customer_id, 'surname_format' AS rule FROM personal_information WHERE customer_surname IS NOT NULL AND NOT regexp_full_match(customer_surname, '[A-Za-zА-Яа-яЁё][- A-Za-zА-Яа-яЁё]*')
    UNION ALL
    SELECT customer_id, 'email_format' AS rule FROM personal_information WHERE customer_primary_email IS NOT NULL AND NOT regexp_full_match(customer_primary_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}')
    UNION ALL
    SELECT customer_id, 'phone_format' AS rule FROM personal_information WHERE customer_primary_phone IS NOT NULL AND NOT regexp_full_match(customer_primary_phone, '\+7[0-9]{10}')
)
