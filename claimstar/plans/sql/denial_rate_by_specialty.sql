-- Denial rate by specialty and claim type in 2026, groups above 100 claims.
, grouped AS (
    SELECT dp.specialty, f.claim_type, COUNT(*) AS total_claims,
           SUM(CASE WHEN f.claim_status = 'Denied' THEN 1 ELSE 0 END) AS denied_claims,
           COALESCE(SUM(CASE WHEN f.claim_status = 'Denied' THEN f.total_billed END), 0) AS denied_billed_amount
    FROM fact_claim f JOIN dim_provider dp ON dp.provider_id = f.provider_id
    WHERE year(f.service_date) = 2026
    GROUP BY 1, 2
    HAVING COUNT(*) > 100
)
SELECT specialty, claim_type, CAST(total_claims AS BIGINT) AS total_claims, CAST(denied_claims AS BIGINT) AS denied_claims,
       (CAST((2 * denied_claims * 100 * 100 + total_claims) // (2 * total_claims) AS DECIMAL(38,0)) * 0.01)::DECIMAL(25,2)
           AS denial_rate_pct,
       CAST(denied_billed_amount AS DECIMAL(22,2)) AS denied_billed_amount
FROM grouped
ORDER BY denial_rate_pct DESC
