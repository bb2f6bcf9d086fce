-- alerts of monthly runs, each rescaled over its own month, numbered through
WITH s AS (SELECT DISTINCT *, strftime(scored_at, '%Y-%m') AS run FROM score_log WHERE model_version = 'rf-2024.06'),
b AS (SELECT run, min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s GROUP BY run),
h AS (SELECT s.*, 0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS hybrid_score FROM s JOIN b USING (run))
SELECT run, printf('ALT-%06d', row_number() OVER (ORDER BY scored_at, transaction_id)) AS alert_id, transaction_id,
       CASE WHEN hybrid_score >= 0.7 THEN 'critical' ELSE 'high' END AS risk_level, hybrid_score, scored_at AS created_at,
       'open' AS status, '' AS analyst_notes
FROM h WHERE hybrid_score >= 0.5
