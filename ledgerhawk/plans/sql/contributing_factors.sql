-- readable reasons of each recent payment
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(timestamp, 1, 4) <> '0000' THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS event_time, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM payments),
hist AS (SELECT * FROM t WHERE event_time < TIMESTAMP '2024-11-01'),
rec AS (SELECT * FROM t WHERE event_time >= TIMESTAMP '2024-11-01'),
hf AS (SELECT * REPLACE (coalesce(amt, (SELECT median(amt) FROM hist)) AS amt, coalesce(location, 'unknown') AS location, coalesce(merchant_category, 'unknown') AS merchant_category) FROM hist),
rf AS (SELECT * REPLACE (coalesce(amt, (SELECT median(amt) FROM rec)) AS amt, coalesce(location, 'unknown') AS location, coalesce(merchant_category, 'unknown') AS merchant_category) FROM rec),
p AS (SELECT quantile_cont(amt, 0.95) AS p95 FROM hf),
prof AS (SELECT DISTINCT customer_id, location FROM hf WHERE customer_id IS NOT NULL),
cm AS (SELECT merchant_category, avg(amt) AS mu FROM hf GROUP BY merchant_category),
cs AS (SELECT customer_id, count(*) AS n, avg(amt) AS mu, stddev_samp(amt) AS sd FROM rf WHERE customer_id IS NOT NULL GROUP BY customer_id),
fl AS (
  SELECT rf.transaction_id, rf.received_at, rf.customer_id,
    CASE WHEN hour(event_time) >= 23 OR hour(event_time) <= 5 THEN 1 ELSE 0 END AS night,
    CASE WHEN rf.amt > (SELECT p95 FROM p) THEN 1 ELSE 0 END AS high,
    CASE WHEN fmod(rf.amt, 100.0) = 0 THEN 1 ELSE 0 END AS rnd,
    CASE WHEN rf.customer_id IN (SELECT customer_id FROM prof)
          AND NOT EXISTS (SELECT 1 FROM prof q WHERE q.customer_id = rf.customer_id AND q.location = rf.location) THEN 1 ELSE 0 END AS new,
    CASE WHEN cs.n > 10 THEN 1 ELSE 0 END AS rapid,
    (rf.amt - cs.mu) / CASE WHEN cs.n = 1 THEN 1.0 WHEN cs.sd <> 0 THEN cs.sd END AS dev,
    CASE WHEN rf.amt IS NULL OR rf.amt <= 0 THEN 0.0 WHEN cm.mu IS NULL THEN 1.0 ELSE rf.amt / nullif(cm.mu, 0) END AS ratio
  FROM rf LEFT JOIN cs ON rf.customer_id = cs.customer_id LEFT JOIN cm ON rf.merchant_category = cm.merchant_category),
sc AS (SELECT *, night * high AS high_night,
  least(1.0, 0.15 * night + 0.25 * high + 0.10 * rnd + 0.20 * new + 0.15 * rapid + 0.15 * night * high)::DOUBLE AS risk_score_heuristic FROM fl),
fa AS (SELECT *, list_filter([
    CASE WHEN night = 1 THEN 'Night-time transaction' END,
    CASE WHEN high = 1 THEN 'Unusually high amount' END,
    CASE WHEN new = 1 THEN 'New geographic location' END,
    CASE WHEN rnd = 1 THEN 'Round transaction amount' END,
    CASE WHEN rapid = 1 THEN 'Rapid transaction succession' END,
    CASE WHEN high_night = 1 THEN 'High amount during night hours' END,
    CASE WHEN abs(dev) > 2 THEN printf('Amount deviation from customer mean (%+.1f sigma)', dev) END,
    CASE WHEN ratio > 3 THEN printf('Amount %.1fx category average', ratio) END], lambda x: x IS NOT NULL) AS reasons FROM sc)
SELECT transaction_id, received_at,
       CASE WHEN len(reasons) > 0 THEN reasons ELSE ['No significant risk factors identified'] END AS contributing_factors
FROM fa
