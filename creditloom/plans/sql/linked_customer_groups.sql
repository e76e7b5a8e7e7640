WITH RECURSIVE holders AS (
    SELECT DISTINCT trim(lower(customer_id), ' ') AS customer_id,
        if(regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AND ssn <> '000-00-0000', ssn, NULL) AS ssn
    FROM customer_attributes
    WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id, customer_id AS other FROM holders
    UNION
    SELECT r.customer_id, next.customer_id
    FROM reachable r JOIN holders h ON h.customer_id = r.other JOIN holders next ON next.ssn = h.ssn
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
