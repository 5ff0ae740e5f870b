WITH member_starts AS (
  SELECT member_id, coalesce(max(effective_date), any_value(enrollment_date)) AS first_day
  FROM members LEFT JOIN member_plan_history USING (member_id) GROUP BY member_id
), provider_starts AS (
  SELECT provider_id, coalesce(max(effective_date), DATE '2026-07-03') AS first_day
  FROM providers LEFT JOIN provider_network_history USING (provider_id) GROUP BY provider_id
), loaded AS (
  SELECT c.*, processed_date <= DATE '2026-03-31' AS seen, coalesce(updated_at::DATE > processed_date, false) AS pending
  FROM claims c JOIN member_starts m USING (member_id) JOIN provider_starts p USING (provider_id)
  WHERE service_date >= greatest(m.first_day, p.first_day)
), compared AS (
  SELECT *, seen AND pending AND NOT (claim_status = 'Pending' AND total_paid = 0 AND member_liability = 0) AS changed FROM loaded
)
SELECT strftime(service_date, '%Y-%m') AS service_month, count(*) FILTER (NOT seen) AS new_claims, count(*) FILTER (changed) AS changed_claims,
  count(*) FILTER (seen AND NOT changed) AS unchanged_claims, coalesce(sum(total_paid) FILTER (seen AND NOT pending), 0) AS paid_before,
  sum(total_paid) AS paid_after
FROM compared GROUP BY ALL
