-- First-year claims per enrollment cohort (2022 on) of current members with claims.
, per_member AS (
    SELECT dm.member_id, dm.enrollment_date, COUNT(*) AS claims
    FROM dim_member dm
    JOIN fact_claim f
        ON f.member_id = dm.member_id
       AND f.service_date BETWEEN dm.enrollment_date AND CAST(dm.enrollment_date + INTERVAL 12 MONTH AS DATE)
    WHERE year(dm.enrollment_date) >= 2022
    GROUP BY 1, 2
)
SELECT CAST(date_trunc('year', enrollment_date) AS DATE) AS cohort_year, CAST(COUNT(*) AS BIGINT) AS cohort_size,
       (CAST((2 * SUM(claims) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01)::DECIMAL(16,2)
           AS avg_claims_first_year,
       CAST(quantile_cont(claims, 0.5) AS DOUBLE) AS median_claims
FROM per_member
GROUP BY 1
ORDER BY 1
