WITH plan AS (
  SELECT member_id, plan_id, effective_date AS plan_since FROM member_plan_history WHERE effective_date <= DATE '2026-07-03'
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY effective_date DESC, member_plan_id DESC) = 1
), main_provider AS (
  SELECT member_id, provider_id FROM claims WHERE provider_id IS NOT NULL GROUP BY member_id, provider_id
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, provider_id) = 1
), main_diagnosis AS (
  SELECT member_id, left(diagnosis_code, 3) AS category FROM claim_lines JOIN claims USING (claim_id) WHERE diagnosis_code IS NOT NULL GROUP BY member_id, left(diagnosis_code, 3)
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, left(diagnosis_code, 3)) = 1
), used AS (
  SELECT member_id, count(*) AS claim_count, count(*) FILTER (claim_status = 'Denied') AS denied_count, count(DISTINCT provider_id) AS provider_count,
    min(service_date) AS first_service, max(service_date) AS last_service, sum(total_paid) AS total_paid, sum(member_liability) AS member_liability
  FROM claims GROUP BY member_id
)
SELECT member_id, plan_id, plan_since, coalesce(claim_count, 0) AS claim_count, coalesce(denied_count, 0) AS denied_count,
  coalesce(provider_count, 0) AS provider_count, first_service, last_service, coalesce(total_paid, 0) AS total_paid,
  coalesce(used.member_liability, 0) AS member_liability, main_provider.provider_id AS main_provider_id, category AS main_diagnosis
FROM members LEFT JOIN plan USING (member_id) LEFT JOIN used USING (member_id)
LEFT JOIN main_provider USING (member_id) LEFT JOIN main_diagnosis USING (member_id)
