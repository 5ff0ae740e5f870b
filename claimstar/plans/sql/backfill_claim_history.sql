WITH plans AS (
  SELECT member_id, plan_id, effective_date FROM member_plan_history
  WINDOW w AS (PARTITION BY member_id ORDER BY effective_date)
  QUALIFY row_number() OVER w = 1 OR plan_id IS DISTINCT FROM lag(plan_id) OVER w
), member_versions AS (
  SELECT member_id, plan_id, coalesce(effective_date, enrollment_date) AS member_start FROM members LEFT JOIN plans USING (member_id)
), statuses AS (
  SELECT provider_id, effective_date, max_by(network_status, provider_network_id) AS network_status FROM provider_network_history GROUP BY ALL
), changes AS (
  SELECT * FROM statuses
  WINDOW w AS (PARTITION BY provider_id ORDER BY effective_date)
  QUALIFY row_number() OVER w = 1 OR network_status IS DISTINCT FROM lag(network_status) OVER w
), provider_versions AS (
  SELECT provider_id, coalesce(network_status, 'Out-of-Network') AS network_status, coalesce(effective_date, DATE '2026-07-03') AS provider_start
  FROM providers LEFT JOIN changes USING (provider_id)
)
SELECT claim_id, CASE WHEN member_start IS NULL THEN 'MISSING_MEMBER' WHEN provider_start IS NULL THEN 'MISSING_PROVIDER' END AS error_type,
  plan_id, member_start, network_status, provider_start
FROM claims c
ASOF LEFT JOIN member_versions m ON m.member_id = c.member_id AND m.member_start <= c.service_date
ASOF LEFT JOIN provider_versions p ON p.provider_id = c.provider_id AND p.provider_start <= c.service_date
