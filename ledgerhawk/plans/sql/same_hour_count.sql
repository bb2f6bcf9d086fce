-- rows per customer and hour of day, across dates
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), h AS (SELECT *, hour(event_time) AS hr FROM t),
s AS (SELECT customer_id, hr, count(*) AS n FROM h WHERE customer_id IS NOT NULL AND hr IS NOT NULL GROUP BY ALL)
SELECT transaction_id, received_at, n AS transactions_same_hour FROM h LEFT JOIN s USING (customer_id, hr)
