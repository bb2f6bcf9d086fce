-- amount standardised by the batch mean and sample std
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), m AS (SELECT avg(amt) AS mu, stddev_samp(amt) AS sd, count(amt) AS n FROM t)
SELECT transaction_id, received_at,
       CASE WHEN n >= 2 THEN (amt - mu) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END END AS amount_zscore
FROM t, m
