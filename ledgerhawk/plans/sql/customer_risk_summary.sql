-- per-customer payments (latest delivery of each), fraud rate, amounts, places and night share
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1)
SELECT customer_id, count(*) AS payments, count(is_fraud) AS labelled, avg(is_fraud::DOUBLE) AS fraud_rate,
       avg(amt) AS mean_amount, max(amt) AS max_amount, count(DISTINCT location) AS places,
       avg(CASE WHEN hour(event_time) >= 23 OR hour(event_time) <= 5 THEN 1.0 ELSE 0.0 END) AS night_share
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
