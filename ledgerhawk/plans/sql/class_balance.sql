-- class counts and fraud rate of the two labelled tables
SELECT 'payments' AS source, count(*) AS total, count(*) FILTER (WHERE is_fraud = 1) AS fraud, count(*) FILTER (WHERE is_fraud = 0) AS legitimate,
       coalesce((count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / nullif(count(*), 0), 0) AS fraud_rate
FROM payments WHERE is_fraud IS NOT NULL
UNION ALL
SELECT 'card_records', count(*), count(*) FILTER (WHERE Class = 1), count(*) FILTER (WHERE Class = 0),
       coalesce((count(*) FILTER (WHERE Class = 1))::DOUBLE / nullif(count(*), 0), 0)
FROM card_records
