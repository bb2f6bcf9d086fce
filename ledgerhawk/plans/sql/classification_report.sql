-- per-class and averaged precision, recall, F1 and support per version
WITH s AS (SELECT DISTINCT * FROM score_log),
b AS (SELECT model_version, min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s GROUP BY model_version),
h AS (SELECT s.*, 1 - (anomaly_raw - lo) / (hi - lo + 1e-10) AS anomaly_score,
             0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS hybrid_score
      FROM s JOIN b USING (model_version)),
r AS (SELECT *, CASE WHEN hybrid_score >= 0.7 THEN 'critical' WHEN hybrid_score >= 0.5 THEN 'high'
                     WHEN hybrid_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level FROM h),
lab AS (SELECT transaction_id, max(is_fraud) AS is_fraud FROM payments WHERE is_fraud IS NOT NULL GROUP BY transaction_id),
l AS (SELECT r.*, lab.is_fraud, CASE WHEN fraud_probability > 0.5 THEN 1 ELSE 0 END AS pred FROM r JOIN lab USING (transaction_id)), c AS (SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND pred = 0) AS tn
  FROM l GROUP BY model_version),
k AS (SELECT model_version, n, tp + fn AS s1, tn + fp AS s0,
        coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
        coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
        (tp + tn)::DOUBLE / n AS acc FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM k)
SELECT model_version, 'Legitimate' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, 'Fraud', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
