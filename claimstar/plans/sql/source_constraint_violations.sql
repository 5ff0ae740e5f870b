-- Violations of every declared source constraint.
SELECT 'plan_types' AS table_name, 'not_null' AS rule, 'plan_id' AS columns, CAST(COUNT(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS violations FROM plan_types
UNION ALL
SELECT 'plan_types' AS table_name, 'not_null' AS rule, 'plan_name' AS columns, CAST(COUNT(*) FILTER (WHERE plan_name IS NULL) AS BIGINT) AS violations FROM plan_types
UNION ALL
SELECT 'plan_types' AS table_name, 'not_null' AS rule, 'plan_type' AS columns, CAST(COUNT(*) FILTER (WHERE plan_type IS NULL) AS BIGINT) AS violations FROM plan_types
UNION ALL
SELECT 'plan_types', 'unique', 'plan_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM plan_types WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'member_id' AS columns, CAST(COUNT(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS violations FROM members
UNION ALL
SELECT 'members' AS table_name, 'not_null' AS rule, 'enrollment_date' AS columns, CAST(COUNT(*) FILTER (WHERE enrollment_date IS NULL) AS BIGINT) AS violations FROM members
UNION ALL
SELECT 'members', 'unique', 'member_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'member_plan_history' AS table_name, 'not_null' AS rule, 'member_plan_id' AS columns, CAST(COUNT(*) FILTER (WHERE member_plan_id IS NULL) AS BIGINT) AS violations FROM member_plan_history
UNION ALL
SELECT 'member_plan_history' AS table_name, 'not_null' AS rule, 'member_id' AS columns, CAST(COUNT(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS violations FROM member_plan_history
UNION ALL
SELECT 'member_plan_history' AS table_name, 'not_null' AS rule, 'plan_id' AS columns, CAST(COUNT(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS violations FROM member_plan_history
UNION ALL
SELECT 'member_plan_history' AS table_name, 'not_null' AS rule, 'effective_date' AS columns, CAST(COUNT(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS violations FROM member_plan_history
UNION ALL
SELECT 'member_plan_history', 'unique', 'member_plan_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM member_plan_history WHERE member_plan_id IS NOT NULL GROUP BY member_plan_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'member_plan_history', 'unique', 'member_id,effective_date', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM member_plan_history WHERE member_id IS NOT NULL AND effective_date IS NOT NULL GROUP BY member_id, effective_date HAVING COUNT(*) > 1)
UNION ALL
SELECT 'providers' AS table_name, 'not_null' AS rule, 'provider_id' AS columns, CAST(COUNT(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS violations FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'not_null' AS rule, 'provider_name' AS columns, CAST(COUNT(*) FILTER (WHERE provider_name IS NULL) AS BIGINT) AS violations FROM providers
UNION ALL
SELECT 'providers', 'unique', 'provider_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'provider_network_history' AS table_name, 'not_null' AS rule, 'provider_network_id' AS columns, CAST(COUNT(*) FILTER (WHERE provider_network_id IS NULL) AS BIGINT) AS violations FROM provider_network_history
UNION ALL
SELECT 'provider_network_history' AS table_name, 'not_null' AS rule, 'provider_id' AS columns, CAST(COUNT(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS violations FROM provider_network_history
UNION ALL
SELECT 'provider_network_history' AS table_name, 'not_null' AS rule, 'network_status' AS columns, CAST(COUNT(*) FILTER (WHERE network_status IS NULL) AS BIGINT) AS violations FROM provider_network_history
UNION ALL
SELECT 'provider_network_history' AS table_name, 'not_null' AS rule, 'effective_date' AS columns, CAST(COUNT(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS violations FROM provider_network_history
UNION ALL
SELECT 'provider_network_history', 'unique', 'provider_network_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM provider_network_history WHERE provider_network_id IS NOT NULL GROUP BY provider_network_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'diagnosis_codes' AS table_name, 'not_null' AS rule, 'diagnosis_code' AS columns, CAST(COUNT(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS violations FROM diagnosis_codes
UNION ALL
SELECT 'diagnosis_codes' AS table_name, 'not_null' AS rule, 'description' AS columns, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM diagnosis_codes
UNION ALL
SELECT 'diagnosis_codes', 'unique', 'diagnosis_code', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM diagnosis_codes WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'procedure_codes' AS table_name, 'not_null' AS rule, 'procedure_code' AS columns, CAST(COUNT(*) FILTER (WHERE procedure_code IS NULL) AS BIGINT) AS violations FROM procedure_codes
UNION ALL
SELECT 'procedure_codes' AS table_name, 'not_null' AS rule, 'description' AS columns, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM procedure_codes
UNION ALL
SELECT 'procedure_codes', 'unique', 'procedure_code', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM procedure_codes WHERE procedure_code IS NOT NULL GROUP BY procedure_code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'claim_id' AS columns, CAST(COUNT(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'member_id' AS columns, CAST(COUNT(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'provider_id' AS columns, CAST(COUNT(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'service_date' AS columns, CAST(COUNT(*) FILTER (WHERE service_date IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'processed_date' AS columns, CAST(COUNT(*) FILTER (WHERE processed_date IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'claim_status' AS columns, CAST(COUNT(*) FILTER (WHERE claim_status IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'total_billed' AS columns, CAST(COUNT(*) FILTER (WHERE total_billed IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'total_allowed' AS columns, CAST(COUNT(*) FILTER (WHERE total_allowed IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'total_paid' AS columns, CAST(COUNT(*) FILTER (WHERE total_paid IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'member_liability' AS columns, CAST(COUNT(*) FILTER (WHERE member_liability IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'not_null' AS rule, 'line_count' AS columns, CAST(COUNT(*) FILTER (WHERE line_count IS NULL) AS BIGINT) AS violations FROM claims
UNION ALL
SELECT 'claims', 'unique', 'claim_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'claim_line_id' AS columns, CAST(COUNT(*) FILTER (WHERE claim_line_id IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'claim_id' AS columns, CAST(COUNT(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'line_number' AS columns, CAST(COUNT(*) FILTER (WHERE line_number IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'service_date' AS columns, CAST(COUNT(*) FILTER (WHERE service_date IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'billed_amount' AS columns, CAST(COUNT(*) FILTER (WHERE billed_amount IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'allowed_amount' AS columns, CAST(COUNT(*) FILTER (WHERE allowed_amount IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'not_null' AS rule, 'paid_amount' AS columns, CAST(COUNT(*) FILTER (WHERE paid_amount IS NULL) AS BIGINT) AS violations FROM claim_lines
UNION ALL
SELECT 'claim_lines', 'unique', 'claim_line_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM claim_lines WHERE claim_line_id IS NOT NULL GROUP BY claim_line_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'claim_lines', 'unique', 'claim_id,line_number', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM claim_lines WHERE claim_id IS NOT NULL AND line_number IS NOT NULL GROUP BY claim_id, line_number HAVING COUNT(*) > 1)
UNION ALL
SELECT 'member_plan_history', 'foreign_key', 'member_id', CAST(COUNT(*) AS BIGINT) FROM member_plan_history x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION ALL
SELECT 'member_plan_history', 'foreign_key', 'plan_id', CAST(COUNT(*) AS BIGINT) FROM member_plan_history x WHERE x.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_types y WHERE y.plan_id = x.plan_id)
UNION ALL
SELECT 'provider_network_history', 'foreign_key', 'provider_id', CAST(COUNT(*) AS BIGINT) FROM provider_network_history x WHERE x.provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers y WHERE y.provider_id = x.provider_id)
UNION ALL
SELECT 'claims', 'foreign_key', 'member_id', CAST(COUNT(*) AS BIGINT) FROM claims x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION ALL
SELECT 'claims', 'foreign_key', 'provider_id', CAST(COUNT(*) AS BIGINT) FROM claims x WHERE x.provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers y WHERE y.provider_id = x.provider_id)
UNION ALL
SELECT 'claim_lines', 'foreign_key', 'claim_id', CAST(COUNT(*) AS BIGINT) FROM claim_lines x WHERE x.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims y WHERE y.claim_id = x.claim_id)
UNION ALL
SELECT 'claim_lines', 'foreign_key', 'procedure_code', CAST(COUNT(*) AS BIGINT) FROM claim_lines x WHERE x.procedure_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM procedure_codes y WHERE y.procedure_code = x.procedure_code)
UNION ALL
SELECT 'claim_lines', 'foreign_key', 'diagnosis_code', CAST(COUNT(*) AS BIGINT) FROM claim_lines x WHERE x.diagnosis_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diagnosis_codes y WHERE y.diagnosis_code = x.diagnosis_code)
