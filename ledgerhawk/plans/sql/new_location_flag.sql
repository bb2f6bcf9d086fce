-- recent places absent from the customer's history profile
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'), prof AS (SELECT DISTINCT customer_id, coalesce(location, 'unknown') AS location FROM hist WHERE customer_id IS NOT NULL)
SELECT transaction_id, received_at,
       CASE WHEN r.customer_id IN (SELECT customer_id FROM prof)
             AND NOT EXISTS (SELECT 1 FROM prof q WHERE q.customer_id = r.customer_id AND q.location = coalesce(r.location, 'unknown'))
            THEN 1 ELSE 0 END::INT AS is_new_location
FROM rec r
