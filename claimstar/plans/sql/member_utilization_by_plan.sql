-- Claims per 1,000 members whose current version starts in the month, from 2026-01-01.
, claims_side AS (
    SELECT dm.plan_type, strftime(f.service_date, '%Y-%m') AS year_month, COUNT(*) AS claim_count
    FROM fact_claim f JOIN dim_member dm ON dm.member_id = f.member_id
    WHERE f.service_date >= DATE '2026-01-01'
    GROUP BY 1, 2
),
member_side AS (
    SELECT plan_type, strftime(effective_start, '%Y-%m') AS ym, COUNT(DISTINCT member_id) AS member_count
    FROM dim_member GROUP BY 1, 2
)
SELECT c.plan_type, c.year_month, CAST(c.claim_count AS BIGINT) AS claim_count,
       CAST(m.member_count AS BIGINT) AS member_count,
       (CAST((2 * c.claim_count * 1000 * 10 + m.member_count) // (2 * m.member_count) AS DECIMAL(38,0)) * 0.1)::DECIMAL(30,1)
           AS claims_per_1000_members
FROM claims_side c
LEFT JOIN member_side m ON m.plan_type = c.plan_type AND m.ym = c.year_month
ORDER BY c.year_month, c.plan_type
