-- fraud rate per weekday, Monday first
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), d AS (SELECT range::INT AS day_of_week FROM range(7))
SELECT d.day_of_week, count(t.is_fraud) AS rows, coalesce(avg(t.is_fraud::DOUBLE), 0.0) AS fraud_rate
FROM d LEFT JOIN t ON isodow(t.event_time) - 1 = d.day_of_week AND t.is_fraud IS NOT NULL
GROUP BY d.day_of_week
