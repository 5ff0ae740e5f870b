-- Newest plan-history row per member.
SELECT member_id, plan_id, effective_date AS plan_effective_date, member_plan_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY effective_date DESC, member_plan_id DESC) AS rn
    FROM member_plan_history
) WHERE rn = 1
