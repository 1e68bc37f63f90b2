-- Load waves of the customers, found by walking their links one at a time.
WITH RECURSIVE ancestors(customer_id, ancestor) AS (
    SELECT customer_id, rel_customer FROM bank_customer
    UNION
    SELECT ancestors.customer_id, rel_customer FROM ancestors JOIN bank_customer ON bank_customer.customer_id = ancestor
), looping AS (
    SELECT customer_id FROM ancestors WHERE customer_id = ancestor
), waves(customer_id, is_deferred, load_wave, root_id) AS (
    SELECT customer_id, customer_id IN (FROM looping), 0, customer_id FROM bank_customer
    WHERE customer_id IN (FROM looping) OR rel_customer IS NULL
       OR rel_customer NOT IN (SELECT customer_id FROM bank_customer)
    UNION ALL
    SELECT child.customer_id, false, load_wave + 1, root_id
    FROM bank_customer child JOIN waves ON child.rel_customer = waves.customer_id
    WHERE child.customer_id NOT IN (FROM looping)
)
SELECT * FROM waves
