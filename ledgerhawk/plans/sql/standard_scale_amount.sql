-- recent amounts scaled by history's mean and population std, each part median-filled
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'),
hf AS (SELECT coalesce(amt, (SELECT median(amt) FROM hist)) AS a FROM hist),
m AS (SELECT avg(a) AS mu, stddev_pop(a) AS sd FROM hf)
SELECT transaction_id, received_at,
       (coalesce(amt, (SELECT median(amt) FROM rec)) - mu) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS amount_normalized
FROM rec, m
