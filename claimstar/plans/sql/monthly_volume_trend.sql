-- Monthly volume since 2024-07-03 with three-row moving means.
, monthly AS (
    SELECT strftime(service_date, '%Y-%m') AS year_month, COUNT(*) AS claim_count, SUM(total_paid) AS paid_amount
    FROM fact_claim WHERE service_date >= DATE '2024-07-03'
    GROUP BY 1
),
rolled AS (
    SELECT *,
           SUM(claim_count) OVER w AS sc,
           CAST(ROUND(SUM(paid_amount) OVER w * 100) AS HUGEINT) AS sp,
           COUNT(*) OVER w AS n
    FROM monthly
    WINDOW w AS (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year_month, CAST(claim_count AS BIGINT) AS claim_count, CAST(paid_amount AS DECIMAL(22,2)) AS paid_amount,
       CAST((2 * sc + n) // (2 * n) AS BIGINT) AS rolling_3mo_claims,
       (CAST((2 * sp + n) // (2 * n) AS DECIMAL(38,0)) * 0.01)::DECIMAL(22,2) AS rolling_3mo_paid
FROM rolled
ORDER BY year_month
