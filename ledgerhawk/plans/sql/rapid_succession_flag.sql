-- customers with more than ten rows in the batch
WITH s AS (SELECT customer_id, count(*) AS n FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT transaction_id, received_at, CASE WHEN n > 10 THEN 1 ELSE 0 END::INT AS rapid_succession FROM payments LEFT JOIN s USING (customer_id)
