WITH versions AS (
  SELECT member_id, effective_date, max_by(plan_id, member_plan_id) AS plan_id FROM member_plan_history GROUP BY ALL
), paid AS (
  SELECT c.member_id, v.plan_id, year(service_date) AS plan_year, processed_date, member_liability AS own
  FROM (SELECT * FROM claims WHERE claim_status = 'Paid') c ASOF LEFT JOIN versions v ON v.member_id = c.member_id AND v.effective_date <= c.service_date
), sums AS (
  SELECT *, sum(own) OVER (PARTITION BY member_id, plan_id, plan_year ORDER BY processed_date) AS so_far FROM paid
), limits AS (
  SELECT plan_id, max(annual_deductible) AS deductible, max(oop_max) AS oop_max FROM plan_types GROUP BY plan_id
)
SELECT member_id, plan_id, plan_year, count(*) AS claim_count, sum(own) AS member_paid,
  min(processed_date) FILTER (so_far >= deductible) AS deductible_met_on, min(processed_date) FILTER (so_far >= oop_max) AS oop_max_met_on,
  CASE WHEN any_value(oop_max) IS NOT NULL THEN greatest(sum(own) - any_value(oop_max), 0) END AS over_oop_max
FROM sums LEFT JOIN limits USING (plan_id) GROUP BY member_id, plan_id, plan_year
