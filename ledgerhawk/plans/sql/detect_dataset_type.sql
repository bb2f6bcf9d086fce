-- dataset kind of each table from its column names
SELECT table_name,
       CASE WHEN count(*) FILTER (WHERE column_name IN ('Time', 'Amount', 'Class', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10')) = 13 THEN 'ulb_credit_card'
            WHEN count(*) FILTER (WHERE column_name IN ('is_fraud', 'customer_id')) = 2 THEN 'synthetic_original'
            ELSE 'unknown' END AS dataset_type
FROM information_schema.columns
WHERE table_name IN ('payments', 'score_log', 'case_actions', 'customer_profiles', 'card_records', 'category_profiles', 'cities')
GROUP BY table_name
