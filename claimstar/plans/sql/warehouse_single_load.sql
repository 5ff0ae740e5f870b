-- The warehouse one load builds from the source at as_of 2026-07-03 on a fresh
-- warehouse: one current version per member and provider, facts for the claims
-- that resolve both, lines of those claims. Natural ids stand in for surrogate keys.
WITH
latest_plan AS (
    SELECT member_id, plan_id, effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY effective_date DESC, member_plan_id DESC) AS rn
        FROM member_plan_history
    ) WHERE rn = 1
),
dim_member AS (
    SELECT m.member_id, m.state, m.zip_code, lp.plan_id, p.plan_name, p.plan_type, m.enrollment_date,
           COALESCE(lp.effective_date, m.enrollment_date, DATE '2026-07-03') AS effective_start,
           DATE '9999-12-31' AS effective_end
    FROM members m
    LEFT JOIN latest_plan lp ON lp.member_id = m.member_id
    LEFT JOIN plan_types p ON p.plan_id = lp.plan_id
),
latest_network AS (
    SELECT provider_id, network_status, effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY effective_date DESC, provider_network_id DESC) AS rn
        FROM provider_network_history
    ) WHERE rn = 1
),
dim_provider AS (
    SELECT p.provider_id, p.provider_name, p.specialty,
           COALESCE(n.network_status, 'Out-of-Network') AS network_status,
           COALESCE(n.effective_date, DATE '2026-07-03') AS effective_start,
           DATE '9999-12-31' AS effective_end
    FROM providers p
    LEFT JOIN latest_network n ON n.provider_id = p.provider_id
),
staged_claim AS (
    SELECT c.*, dm.member_id AS resolved_member, dp.provider_id AS resolved_provider
    FROM claims c
    LEFT JOIN dim_member dm
        ON dm.member_id = c.member_id AND c.service_date BETWEEN dm.effective_start AND dm.effective_end
    LEFT JOIN dim_provider dp
        ON dp.provider_id = c.provider_id AND c.service_date BETWEEN dp.effective_start AND dp.effective_end
),
fact_claim AS (
    SELECT * FROM staged_claim WHERE resolved_member IS NOT NULL AND resolved_provider IS NOT NULL
),
dim_diagnosis AS (
    SELECT diagnosis_code, substr(diagnosis_code, 1, 3) AS diagnosis_category, chapter AS icd_chapter
    FROM diagnosis_codes
),
staged_line AS (
    SELECT l.*, f.claim_id AS header_id
    FROM claim_lines l
    JOIN claims c ON c.claim_id = l.claim_id
    LEFT JOIN fact_claim f ON f.claim_id = l.claim_id
),
fact_claim_line AS (
    SELECT l.*, COALESCE(d.diagnosis_category, 'N/A') AS diagnosis_category,
           CASE WHEN d.diagnosis_code IS NULL THEN 'N/A' ELSE d.icd_chapter END AS icd_chapter
    FROM staged_line l
    LEFT JOIN dim_diagnosis d ON d.diagnosis_code = l.diagnosis_code
    WHERE l.header_id IS NOT NULL
)
