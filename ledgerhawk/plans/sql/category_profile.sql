-- rows, mean and sample std of amounts per category
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments)
SELECT merchant_category, count(*) AS rows, avg(amt) AS amount_mean,
       CASE WHEN count(*) = 1 THEN 1.0 ELSE stddev_samp(amt) END AS amount_std
FROM t WHERE merchant_category IS NOT NULL GROUP BY merchant_category
