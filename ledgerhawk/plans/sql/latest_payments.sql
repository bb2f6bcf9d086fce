-- the latest delivery of each transaction
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS k,
                 count(*) OVER (PARTITION BY transaction_id) AS deliveries FROM t)
SELECT transaction_id, customer_id, amt AS amount, event_time, merchant_category, transaction_type, channel, location,
       received_at, is_fraud, deliveries
FROM r WHERE k = 1
