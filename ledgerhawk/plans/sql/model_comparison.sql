-- forest, isolation forest and hybrid compared per version
WITH s AS (SELECT DISTINCT * FROM score_log),
b AS (SELECT model_version, min(anomaly_raw) AS lo, max(anomaly_raw) AS hi FROM s GROUP BY model_version),
h AS (SELECT s.*, 1 - (anomaly_raw - lo) / (hi - lo + 1e-10) AS anomaly_score,
             0.7 * fraud_probability + 0.3 * (1 - (anomaly_raw - lo) / (hi - lo + 1e-10)) AS hybrid_score
      FROM s JOIN b USING (model_version)),
lab AS (SELECT transaction_id, max(is_fraud) AS is_fraud FROM payments WHERE is_fraud IS NOT NULL GROUP BY transaction_id),
l AS (SELECT h.*, lab.is_fraud, CASE WHEN fraud_probability > 0.5 THEN 1 ELSE 0 END AS pred FROM h JOIN lab USING (transaction_id)), per_fraud_probability AS (SELECT model_version, fraud_probability AS t, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg FROM l GROUP BY model_version, fraud_probability),
cum_fraud_probability AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
        FROM per_fraud_probability WINDOW w AS (PARTITION BY model_version ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc_fraud_probability AS (SELECT model_version, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cp - pos + 0.5 * pos)) / (max(P) * max(N)) END AS roc_auc,
                  CASE WHEN max(P) > 0 THEN sum(pos / P * cp / (cp + cn)) END AS pr_auc FROM cum_fraud_probability GROUP BY model_version), per_anomaly_score AS (SELECT model_version, anomaly_score AS t, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg FROM l GROUP BY model_version, anomaly_score),
cum_anomaly_score AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
        FROM per_anomaly_score WINDOW w AS (PARTITION BY model_version ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc_anomaly_score AS (SELECT model_version, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cp - pos + 0.5 * pos)) / (max(P) * max(N)) END AS roc_auc,
                  CASE WHEN max(P) > 0 THEN sum(pos / P * cp / (cp + cn)) END AS pr_auc FROM cum_anomaly_score GROUP BY model_version), per_hybrid_score AS (SELECT model_version, hybrid_score AS t, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg FROM l GROUP BY model_version, hybrid_score),
cum_hybrid_score AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
        FROM per_hybrid_score WINDOW w AS (PARTITION BY model_version ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc_hybrid_score AS (SELECT model_version, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (cp - pos + 0.5 * pos)) / (max(P) * max(N)) END AS roc_auc,
                  CASE WHEN max(P) > 0 THEN sum(pos / P * cp / (cp + cn)) END AS pr_auc FROM cum_hybrid_score GROUP BY model_version), c AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS fraud,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE is_fraud = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE is_fraud = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE is_fraud = 0 AND pred = 0) AS tn
  FROM l GROUP BY model_version),
m AS (SELECT model_version, n, fraud, (tp + tn)::DOUBLE / n AS accuracy,
        coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m),
cand AS (SELECT model_version, t AS threshold, cp / (cp + cn) AS precision, coalesce(cp / nullif(P, 0), 0) AS recall FROM cum_hybrid_score
         UNION ALL SELECT DISTINCT model_version, NULL, 1.0, 0.0 FROM cum_hybrid_score),
bf AS (SELECT model_version, max(2 * precision * recall / (precision + recall + 1e-10)) AS f1 FROM cand GROUP BY model_version)
SELECT model_version, 'random_forest' AS model, a.roc_auc, a.pr_auc, m2.f1, m2.precision, m2.recall
FROM auc_fraud_probability a JOIN m2 USING (model_version)
UNION ALL SELECT model_version, 'isolation_forest', roc_auc, pr_auc, NULL, NULL, NULL FROM auc_anomaly_score
UNION ALL SELECT model_version, 'hybrid', a.roc_auc, a.pr_auc, bf.f1, NULL, NULL FROM auc_hybrid_score a JOIN bf USING (model_version)
