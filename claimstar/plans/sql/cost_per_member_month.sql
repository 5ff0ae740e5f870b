WITH coverage AS (
  SELECT member_id, plan_id, effective_date AS first_day,
    least(coalesce(end_date, DATE '9999-12-31'),
      coalesce(lead(effective_date) OVER (PARTITION BY member_id ORDER BY effective_date, member_plan_id) - 1, DATE '9999-12-31')) AS last_day
  FROM member_plan_history
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(service_date)), date_trunc('month', max(service_date)), INTERVAL 1 MONTH))::DATE AS m FROM claims
), counted AS (
  SELECT plan_id, m, 1 AS members, 0 AS claims, 0 AS paid FROM months JOIN coverage ON m BETWEEN first_day AND last_day
  UNION ALL
  SELECT plan_id, date_trunc('month', service_date)::DATE, 0, 1, total_paid
  FROM claims c LEFT JOIN coverage v ON v.member_id = c.member_id AND service_date BETWEEN first_day AND last_day
)
SELECT plan_type, strftime(m, '%Y-%m') AS year_month, sum(members) AS member_months, sum(claims) AS claim_count, sum(paid) AS paid_amount,
  CASE WHEN sum(members) > 0 THEN
    ((200 * sum(paid) + sum(members))::HUGEINT // (2 * sum(members)))::DECIMAL(22, 2) / 100 END::DECIMAL(22, 2) AS cost_per_member_month
FROM counted LEFT JOIN plan_types USING (plan_id)
GROUP BY plan_type, m
