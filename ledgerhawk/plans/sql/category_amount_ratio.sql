-- recent amount over the history mean of its category
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'), cm AS (SELECT merchant_category, avg(amt) AS mu FROM hist WHERE merchant_category IS NOT NULL GROUP BY merchant_category)
SELECT transaction_id, received_at,
       CASE WHEN amt IS NULL OR amt <= 0 THEN 0.0 WHEN cm.mu IS NULL THEN 1.0 ELSE amt / nullif(cm.mu, 0) END AS amount_ratio_to_category_mean
FROM rec LEFT JOIN cm USING (merchant_category)
