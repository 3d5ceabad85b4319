WITH c AS (SELECT DISTINCT * FROM customer_feed)
SELECT customer_id, customer_type, address, city, post_code, email, phone,
       CASE WHEN customer_type = 'Company' THEN company_name END AS company_name,
       CASE WHEN customer_type = 'Company' THEN nip END AS nip,
       CASE WHEN customer_type = 'Private' THEN first_name END AS first_name,
       CASE WHEN customer_type = 'Private' THEN last_name END AS last_name
FROM c
