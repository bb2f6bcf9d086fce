-- trailing statistics of each customer's last 3, 5 and 10 amounts in time order
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments)
SELECT transaction_id, received_at , CASE WHEN customer_id IS NOT NULL THEN avg(amt) OVER w3 END AS velocity_3_mean,
       CASE WHEN customer_id IS NOT NULL THEN CASE WHEN count(amt) OVER w3 = 1 THEN 0.0 WHEN count(amt) OVER w3 > 1 THEN stddev_samp(amt) OVER w3 END END AS velocity_3_std,
       CASE WHEN customer_id IS NOT NULL THEN max(amt) OVER w3 END AS velocity_3_max, CASE WHEN customer_id IS NOT NULL THEN avg(amt) OVER w5 END AS velocity_5_mean,
       CASE WHEN customer_id IS NOT NULL THEN CASE WHEN count(amt) OVER w5 = 1 THEN 0.0 WHEN count(amt) OVER w5 > 1 THEN stddev_samp(amt) OVER w5 END END AS velocity_5_std,
       CASE WHEN customer_id IS NOT NULL THEN max(amt) OVER w5 END AS velocity_5_max, CASE WHEN customer_id IS NOT NULL THEN avg(amt) OVER w10 END AS velocity_10_mean,
       CASE WHEN customer_id IS NOT NULL THEN CASE WHEN count(amt) OVER w10 = 1 THEN 0.0 WHEN count(amt) OVER w10 > 1 THEN stddev_samp(amt) OVER w10 END END AS velocity_10_std,
       CASE WHEN customer_id IS NOT NULL THEN max(amt) OVER w10 END AS velocity_10_max
FROM t
WINDOW w3 AS (PARTITION BY customer_id ORDER BY event_time NULLS LAST, transaction_id NULLS LAST, received_at NULLS LAST, amt NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY customer_id ORDER BY event_time NULLS LAST, transaction_id NULLS LAST, received_at NULLS LAST, amt NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY customer_id ORDER BY event_time NULLS LAST, transaction_id NULLS LAST, received_at NULLS LAST, amt NULLS LAST ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
