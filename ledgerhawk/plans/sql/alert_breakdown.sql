-- alert counts by status and by risk level
WITH s AS (SELECT DISTINCT * FROM score_log),
b AS (SELECT model_version, min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s GROUP BY model_version),
h AS (SELECT s.*, 1 - (anomaly_raw - lo) / (hi - lo + 1e-10) AS anomaly_score,
             0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS hybrid_score
      FROM s JOIN b USING (model_version)),
r AS (SELECT *, CASE WHEN hybrid_score >= 0.7 THEN 'critical' WHEN hybrid_score >= 0.5 THEN 'high'
                     WHEN hybrid_score >= 0.3 THEN 'medium' ELSE 'low' END AS risk_level FROM h),
lab AS (SELECT transaction_id, max(is_fraud) AS is_fraud FROM payments WHERE is_fraud IS NOT NULL GROUP BY transaction_id),
l AS (SELECT r.*, lab.is_fraud, CASE WHEN fraud_probability > 0.5 THEN 1 ELSE 0 END AS pred FROM r JOIN lab USING (transaction_id)),
al AS (SELECT printf('ALT-%06d', row_number() OVER (ORDER BY scored_at, transaction_id)) AS alert_id, transaction_id,
              CASE WHEN hybrid_score >= 0.7 THEN 'critical' ELSE 'high' END AS risk_level, hybrid_score,
              scored_at AS created_at, row_number() OVER (ORDER BY scored_at, transaction_id) AS alert_number
       FROM r WHERE model_version = 'rf-2024.06' AND hybrid_score >= 0.5),
act AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id) AS k FROM case_actions) WHERE k = 1),
va AS (SELECT *, lower(trim(status)) AS st FROM act
       WHERE lower(trim(status)) IN ('open', 'investigating', 'confirmed_fraud', 'false_positive', 'dismissed')),
last_status AS (SELECT transaction_id, st FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY acted_at DESC, action_id DESC) AS k2 FROM va) WHERE k2 = 1),
last_note AS (SELECT transaction_id, notes FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY acted_at DESC, action_id DESC) AS k2 FROM va WHERE notes IS NOT NULL AND notes <> '') WHERE k2 = 1),
cur AS (SELECT al.alert_id, al.transaction_id, al.risk_level, al.hybrid_score, al.created_at,
               coalesce(last_status.st, 'open') AS status, coalesce(last_note.notes, '') AS analyst_notes, al.alert_number
        FROM al LEFT JOIN last_status USING (transaction_id) LEFT JOIN last_note USING (transaction_id))
SELECT 'status' AS dimension, status AS value, count(*) AS alerts FROM cur GROUP BY status
UNION ALL SELECT 'risk_level', risk_level, count(*) FROM cur GROUP BY risk_level
