-- distinct places per customer in the batch
WITH s AS (SELECT customer_id, count(DISTINCT location) AS n FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT transaction_id, received_at, n AS location_count FROM payments LEFT JOIN s USING (customer_id)
