-- rows per customer in the batch
SELECT transaction_id, received_at, customer_id,
       CASE WHEN customer_id IS NOT NULL THEN count(*) OVER (PARTITION BY customer_id) END AS transaction_frequency
FROM payments
