WITH ordered AS (
  SELECT *, lag(plan_id) OVER w AS previous, row_number() OVER w AS place
  FROM member_plan_history WHERE effective_date <= DATE '2026-07-03'
  WINDOW w AS (PARTITION BY member_id ORDER BY effective_date, member_plan_id)
), stays AS (
  SELECT plan_id, effective_date, lead(effective_date) OVER (PARTITION BY member_id ORDER BY effective_date, member_plan_id) AS until
  FROM ordered WHERE place = 1 OR plan_id IS DISTINCT FROM previous
), lengths AS (
  SELECT plan_type, until IS NOT NULL AS changed, coalesce(until, DATE '2026-07-03') - effective_date AS days
  FROM stays LEFT JOIN (SELECT plan_id, max(plan_type) AS plan_type FROM plan_types GROUP BY plan_id) USING (plan_id)
), risk AS (
  SELECT c.plan_type, c.days, count(*) AS at_risk, count(*) FILTER (l.changed AND l.days = c.days) AS changes
  FROM (SELECT DISTINCT plan_type, days FROM lengths WHERE changed) c
  JOIN lengths l ON l.plan_type IS NOT DISTINCT FROM c.plan_type AND l.days >= c.days
  GROUP BY c.plan_type, c.days
)
SELECT *, product(1 - changes / at_risk) OVER (PARTITION BY plan_type ORDER BY days) AS share_staying FROM risk
