-- recent amounts strictly above history's 95th percentile
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'), p AS (SELECT quantile_cont(amt, 0.95) AS p95 FROM hist)
SELECT transaction_id, received_at, CASE WHEN amt > p95 THEN 1 ELSE 0 END::INT AS amount_above_p95 FROM rec, p
