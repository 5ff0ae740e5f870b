-- Row count of each source table.
SELECT 'claim_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM claim_lines
UNION ALL SELECT 'claims', COUNT(*) FROM claims
UNION ALL SELECT 'diagnosis_codes', COUNT(*) FROM diagnosis_codes
UNION ALL SELECT 'member_plan_history', COUNT(*) FROM member_plan_history
UNION ALL SELECT 'members', COUNT(*) FROM members
UNION ALL SELECT 'plan_types', COUNT(*) FROM plan_types
UNION ALL SELECT 'procedure_codes', COUNT(*) FROM procedure_codes
UNION ALL SELECT 'provider_network_history', COUNT(*) FROM provider_network_history
UNION ALL SELECT 'providers', COUNT(*) FROM providers
ORDER BY table_name
