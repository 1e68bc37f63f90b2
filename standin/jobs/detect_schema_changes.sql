-- Changes between two snapshots of the catalog, with the live rows they touch.
WITH counts(table_name, n) AS (
    SELECT 'bank_company', count(*) FROM bank_company
    UNION ALL SELECT 'bank_currency', count(*) FROM bank_currency
    UNION ALL SELECT 'bank_customer', count(*) FROM bank_customer
    UNION ALL SELECT 'bank_account', count(*) FROM bank_account
    UNION ALL SELECT 'bank_account_details', count(*) FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', count(*) FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', count(*) FROM bank_atm_transaction
), widths AS (
    SELECT table_name, nullif(count_if(table_schema = 'bank_prior'), 0)::INT AS old_count,
           nullif(count_if(table_schema = 'bank'), 0)::INT AS new_count
    FROM catalog_columns GROUP BY ALL
), keys AS (
    SELECT table_name, count(DISTINCT constraint_name) FILTER (table_schema = 'bank_prior')::INT AS old_count,
           count(DISTINCT constraint_name) FILTER (table_schema = 'bank')::INT AS new_count
    FROM catalog_foreign_keys SEMI JOIN (FROM widths WHERE old_count + new_count > 0) USING (table_name) GROUP BY ALL
), changes AS (
    SELECT *, CASE WHEN old_count IS NULL THEN 'new_table' WHEN new_count IS NULL THEN 'dropped_table'
                   ELSE 'column_count' END AS change_kind
    FROM widths
    UNION ALL SELECT *, 'fk_count' FROM keys
)
SELECT table_name, change_kind, old_count, new_count, coalesce(n, 0) AS live_rows
FROM changes LEFT JOIN counts USING (table_name) WHERE old_count IS DISTINCT FROM new_count
