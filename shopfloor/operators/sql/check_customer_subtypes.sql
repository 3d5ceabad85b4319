WITH c AS (SELECT DISTINCT * FROM customer_feed)
SELECT customer_id, 'missing_subtype' AS rule FROM c
WHERE (customer_type = 'Company' AND company_name IS NULL)
   OR (customer_type = 'Private' AND (first_name IS NULL OR last_name IS NULL))
UNION
SELECT customer_id, 'both_subtypes' FROM c
WHERE company_name IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
UNION
SELECT customer_id, 'unknown_type' FROM c
WHERE customer_type IS NULL OR customer_type NOT IN ('Private', 'Company')
