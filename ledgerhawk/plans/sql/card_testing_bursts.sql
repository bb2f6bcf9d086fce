-- small online purchases of one customer with at most 60 seconds between neighbours
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time,
                  row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS k FROM payments),
c AS (SELECT * FROM t WHERE k = 1 AND customer_id IS NOT NULL AND event_time IS NOT NULL AND transaction_type = 'purchase'
      AND channel = 'online' AND amount BETWEEN 0 AND 100 AND NOT isnan(amount)),
g AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) <= INTERVAL 60 SECONDS AS follows FROM c),
n AS (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS charges, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud, count(*) FILTER (WHERE is_fraud = 0) AS legitimate
FROM n GROUP BY customer_id, burst HAVING count(*) >= 3
