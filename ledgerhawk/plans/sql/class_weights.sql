-- balanced class weights of the temporal training rows
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), l AS (SELECT * FROM t WHERE is_fraud IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY event_time NULLS LAST, transaction_id, received_at) - 1 AS k FROM l),
tr AS (SELECT * FROM r WHERE k < floor(0.8 * (SELECT count(*) FROM l)))
SELECT is_fraud, count(*) AS rows, (SELECT count(*) FROM tr) / (2.0 * count(*)) AS weight FROM tr GROUP BY is_fraud
