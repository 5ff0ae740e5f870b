SELECT 'plan_types' AS table_name, 'plan_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(plan_id, 21), ' ') <> '') AS violations FROM plan_types
UNION ALL SELECT 'plan_types' AS table_name, 'plan_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(plan_name, 101), ' ') <> '') AS violations FROM plan_types
UNION ALL SELECT 'plan_types' AS table_name, 'plan_type' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(plan_type, 21), ' ') <> '') AS violations FROM plan_types
UNION ALL SELECT 'members' AS table_name, 'member_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(member_id, 21), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'members' AS table_name, 'first_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(first_name, 101), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'members' AS table_name, 'last_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(last_name, 101), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'members' AS table_name, 'gender' AS column_name, 1 AS max_length, count(*) FILTER (WHERE rtrim(substr(gender, 2), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'members' AS table_name, 'state' AS column_name, 2 AS max_length, count(*) FILTER (WHERE rtrim(substr(state, 3), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'members' AS table_name, 'zip_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(zip_code, 11), ' ') <> '') AS violations FROM members
UNION ALL SELECT 'member_plan_history' AS table_name, 'member_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(member_id, 21), ' ') <> '') AS violations FROM member_plan_history
UNION ALL SELECT 'member_plan_history' AS table_name, 'plan_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(plan_id, 21), ' ') <> '') AS violations FROM member_plan_history
UNION ALL SELECT 'providers' AS table_name, 'provider_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(provider_id, 21), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'providers' AS table_name, 'provider_name' AS column_name, 200 AS max_length, count(*) FILTER (WHERE rtrim(substr(provider_name, 201), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'providers' AS table_name, 'provider_type' AS column_name, 50 AS max_length, count(*) FILTER (WHERE rtrim(substr(provider_type, 51), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'providers' AS table_name, 'specialty' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(specialty, 101), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'providers' AS table_name, 'state' AS column_name, 2 AS max_length, count(*) FILTER (WHERE rtrim(substr(state, 3), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'providers' AS table_name, 'zip_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(zip_code, 11), ' ') <> '') AS violations FROM providers
UNION ALL SELECT 'provider_network_history' AS table_name, 'provider_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(provider_id, 21), ' ') <> '') AS violations FROM provider_network_history
UNION ALL SELECT 'provider_network_history' AS table_name, 'network_status' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(network_status, 21), ' ') <> '') AS violations FROM provider_network_history
UNION ALL SELECT 'diagnosis_codes' AS table_name, 'diagnosis_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(diagnosis_code, 11), ' ') <> '') AS violations FROM diagnosis_codes
UNION ALL SELECT 'diagnosis_codes' AS table_name, 'description' AS column_name, 500 AS max_length, count(*) FILTER (WHERE rtrim(substr(description, 501), ' ') <> '') AS violations FROM diagnosis_codes
UNION ALL SELECT 'diagnosis_codes' AS table_name, 'chapter' AS column_name, 200 AS max_length, count(*) FILTER (WHERE rtrim(substr(chapter, 201), ' ') <> '') AS violations FROM diagnosis_codes
UNION ALL SELECT 'procedure_codes' AS table_name, 'procedure_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(procedure_code, 11), ' ') <> '') AS violations FROM procedure_codes
UNION ALL SELECT 'procedure_codes' AS table_name, 'description' AS column_name, 500 AS max_length, count(*) FILTER (WHERE rtrim(substr(description, 501), ' ') <> '') AS violations FROM procedure_codes
UNION ALL SELECT 'procedure_codes' AS table_name, 'category' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(category, 101), ' ') <> '') AS violations FROM procedure_codes
UNION ALL SELECT 'claims' AS table_name, 'claim_id' AS column_name, 30 AS max_length, count(*) FILTER (WHERE rtrim(substr(claim_id, 31), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claims' AS table_name, 'member_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(member_id, 21), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claims' AS table_name, 'provider_id' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(provider_id, 21), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claims' AS table_name, 'claim_type' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(claim_type, 21), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claims' AS table_name, 'claim_status' AS column_name, 20 AS max_length, count(*) FILTER (WHERE rtrim(substr(claim_status, 21), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claims' AS table_name, 'denial_reason' AS column_name, 100 AS max_length, count(*) FILTER (WHERE rtrim(substr(denial_reason, 101), ' ') <> '') AS violations FROM claims
UNION ALL SELECT 'claim_lines' AS table_name, 'claim_id' AS column_name, 30 AS max_length, count(*) FILTER (WHERE rtrim(substr(claim_id, 31), ' ') <> '') AS violations FROM claim_lines
UNION ALL SELECT 'claim_lines' AS table_name, 'procedure_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(procedure_code, 11), ' ') <> '') AS violations FROM claim_lines
UNION ALL SELECT 'claim_lines' AS table_name, 'diagnosis_code' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(diagnosis_code, 11), ' ') <> '') AS violations FROM claim_lines
UNION ALL SELECT 'claim_lines' AS table_name, 'place_of_service' AS column_name, 10 AS max_length, count(*) FILTER (WHERE rtrim(substr(place_of_service, 11), ' ') <> '') AS violations FROM claim_lines
