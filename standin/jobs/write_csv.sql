-- The arrangements as CSV records.
WITH texts AS (
    SELECT arrangement_id, [
        arrangement_id, customer_id::VARCHAR, account_id::VARCHAR, m::VARCHAR, s::VARCHAR,
        product_line, arrangement_status, principal_amount::VARCHAR, tenor::VARCHAR, start_date::VARCHAR,
        replace(strftime(signed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), left(is_secured::VARCHAR, 1),
        contract_uid, clauses, '\x' || lower(hex(signature)), origin_ip, grace, remarks
    ] AS fields
    FROM bank_arrangement
)
SELECT arrangement_id, array_to_string([
    CASE WHEN field IS NULL THEN ''
         WHEN field = '' OR regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE field END
    FOR field IN fields
], ',') AS csv_text
FROM texts
