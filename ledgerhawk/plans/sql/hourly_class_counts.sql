-- fraud and legitimate counts per hour of day
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments), h AS (SELECT range::INT AS hour_of_day FROM range(24))
SELECT h.hour_of_day, count(t.is_fraud) FILTER (WHERE t.is_fraud = 1) AS fraud, count(t.is_fraud) FILTER (WHERE t.is_fraud = 0) AS legitimate
FROM h LEFT JOIN t ON hour(t.event_time) = h.hour_of_day AND t.is_fraud IS NOT NULL
GROUP BY h.hour_of_day
