-- category codes fitted on history in code-point order, unseen values -1
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'),
c1 AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(merchant_category, 'unknown') COLLATE "C" AS v FROM hist)),
c2 AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(transaction_type, 'unknown') COLLATE "C" AS v FROM hist)),
c3 AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code FROM (SELECT DISTINCT coalesce(channel, 'unknown') COLLATE "C" AS v FROM hist))
SELECT transaction_id, received_at,
       coalesce(c1.code, -1)::INT AS merchant_category_encoded,
       coalesce(c2.code, -1)::INT AS transaction_type_encoded,
       coalesce(c3.code, -1)::INT AS channel_encoded
FROM rec
LEFT JOIN c1 ON coalesce(rec.merchant_category, 'unknown') = c1.v
LEFT JOIN c2 ON coalesce(rec.transaction_type, 'unknown') = c2.v
LEFT JOIN c3 ON coalesce(rec.channel, 'unknown') = c3.v
