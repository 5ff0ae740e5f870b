-- Members with their latest plan, its name and type, and the business date.
WITH latest AS (
    SELECT member_id, plan_id, effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY effective_date DESC, member_plan_id DESC) AS rn
        FROM member_plan_history
    ) WHERE rn = 1
)
SELECT m.member_id, m.first_name, m.last_name, m.date_of_birth, m.gender, m.state, m.zip_code,
       l.plan_id, p.plan_name, p.plan_type, m.enrollment_date,
       CASE WHEN m.updated_at IS NULL THEN CAST(l.effective_date AS TIMESTAMP)
            WHEN l.effective_date IS NULL THEN m.updated_at
            ELSE greatest(m.updated_at, CAST(l.effective_date AS TIMESTAMP)) END AS source_updated_at,
       l.effective_date AS business_effective_date
FROM members m
LEFT JOIN latest l ON l.member_id = m.member_id
LEFT JOIN plan_types p ON p.plan_id = l.plan_id
