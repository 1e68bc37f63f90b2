-- The outcome of each delivered customer. A refusal passes down to all whom that customer introduced, at any remove.
WITH RECURSIVE delivered AS (
    SELECT customer_id, rel_customer,
           CASE
               WHEN co_code IS NULL OR short_name IS NULL
                   OR length(co_code) > 12 OR length(short_name) > 35 OR length(gender) > 1
                   OR length(customer_status) > 10 OR length(sector_code) > 8 OR length(town) > 30
                   OR length(spare_field) > 20 THEN 'bad_value'
               WHEN co_code NOT IN (SELECT co_code FROM bank_company)
                   OR rel_customer NOT IN (SELECT customer_id FROM bank_customer) THEN 'orphan'
           END AS fault
    FROM bank_customer ANTI JOIN prior_account USING (customer_id)
), refused AS (
    SELECT customer_id FROM delivered WHERE fault IS NOT NULL
    UNION
    SELECT delivered.customer_id FROM delivered JOIN refused ON delivered.rel_customer = refused.customer_id
)
SELECT customer_id, rel_customer, coalesce(fault, if(customer_id IN (FROM refused), 'orphan', 'loaded')) AS outcome
FROM delivered
