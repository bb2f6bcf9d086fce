-- sorted distinct places per customer, missing places as 'unknown'
SELECT customer_id, list_sort(list(DISTINCT coalesce(location, 'unknown'))) AS locations
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
