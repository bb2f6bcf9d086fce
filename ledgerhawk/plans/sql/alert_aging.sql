-- hours from alert to first valid action and to resolution, per risk level
WITH s AS (SELECT DISTINCT * FROM score_log WHERE model_version = 'rf-2024.06'),
b AS (SELECT min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s),
h AS (SELECT transaction_id, scored_at, 0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS score FROM s, b),
al AS (SELECT *, CASE WHEN score >= 0.7 THEN 'critical' ELSE 'high' END AS risk_level FROM h WHERE score >= 0.5),
va AS (SELECT DISTINCT action_id, transaction_id, acted_at, lower(trim(status)) AS st FROM case_actions
       WHERE lower(trim(status)) IN ('open', 'investigating', 'confirmed_fraud', 'false_positive', 'dismissed')),
o AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY acted_at, action_id) AS first_k,
             row_number() OVER (PARTITION BY transaction_id ORDER BY acted_at DESC, action_id DESC) AS last_k FROM va),
w AS (SELECT al.risk_level, (epoch_us(f.acted_at) - epoch_us(al.scored_at)) / 3.6e9 AS to_action,
             CASE WHEN l.st IN ('confirmed_fraud', 'false_positive') THEN (epoch_us(l.acted_at) - epoch_us(al.scored_at)) / 3.6e9 END AS to_end
      FROM al LEFT JOIN (SELECT * FROM o WHERE first_k = 1) f USING (transaction_id) LEFT JOIN (SELECT * FROM o WHERE last_k = 1) l USING (transaction_id))
SELECT risk_level, count(*) AS alerts, count(to_action) AS acted, avg(to_action) AS mean_hours_to_action, median(to_action) AS median_hours_to_action,
       count(to_end) AS resolved, avg(to_end) AS mean_hours_to_resolution, median(to_end) AS median_hours_to_resolution
FROM w GROUP BY risk_level
