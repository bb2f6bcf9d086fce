-- amount against the customer's mean in customer standard deviations
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), s AS (SELECT customer_id, avg(amt) AS mu, stddev_samp(amt) AS sd, count(amt) AS n FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT transaction_id, received_at,
       (amt - mu) / CASE WHEN n = 1 THEN 1.0 WHEN sd <> 0 THEN sd END AS amount_deviation
FROM t LEFT JOIN s USING (customer_id)
