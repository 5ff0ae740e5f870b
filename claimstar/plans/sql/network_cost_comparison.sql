-- Paid per member per year by network status of the provider version, from 2025 on.
, grouped AS (
    SELECT CAST(year(f.service_date) AS INTEGER) AS year_number, dp.network_status,
           COUNT(DISTINCT f.member_id) AS unique_members, COUNT(*) AS claim_count, SUM(f.total_paid) AS total_paid
    FROM fact_claim f JOIN dim_provider dp ON dp.provider_id = f.provider_id
    WHERE f.claim_status = 'Paid' AND year(f.service_date) >= 2025
    GROUP BY 1, 2
)
SELECT year_number, network_status, CAST(unique_members AS BIGINT) AS unique_members,
       CAST(claim_count AS BIGINT) AS claim_count, CAST(total_paid AS DECIMAL(22,2)) AS total_paid,
       (CAST((2 * CAST(ROUND(total_paid * 100) AS HUGEINT) + unique_members) // (2 * unique_members) AS DECIMAL(38,0)) * 0.01)::DECIMAL(38,2)
           AS paid_per_member_per_year
FROM grouped
ORDER BY year_number, network_status
