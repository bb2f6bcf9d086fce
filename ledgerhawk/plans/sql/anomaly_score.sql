-- raw isolation decisions rescaled to [0, 1] within each version's batch
WITH s AS (SELECT DISTINCT * FROM score_log),
b AS (SELECT model_version, min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s GROUP BY model_version),
h AS (SELECT s.*, 1 - (anomaly_raw - lo) / (hi - lo + 1e-10) AS anomaly_score,
             0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS hybrid_score
      FROM s JOIN b USING (model_version)),
r AS (SELECT *, CASE WHEN hybrid_score >= 0.7 THEN 'critical' WHEN hybrid_score >= 0.5 THEN 'high'
                     WHEN hybrid_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level FROM h),
lab AS (SELECT transaction_id, max(is_fraud) AS is_fraud FROM payments WHERE is_fraud IS NOT NULL GROUP BY transaction_id),
l AS (SELECT r.*, lab.is_fraud, CASE WHEN fraud_probability > 0.5 THEN 1 ELSE 0 END AS pred FROM r JOIN lab USING (transaction_id))
SELECT model_version, transaction_id, anomaly_score FROM r
