-- missing categoricals become 'unknown'
SELECT transaction_id, received_at, customer_id, coalesce(merchant_category, 'unknown') AS merchant_category,
       coalesce(transaction_type, 'unknown') AS transaction_type, coalesce(channel, 'unknown') AS channel,
       coalesce(location, 'unknown') AS location
FROM payments
