-- Daily and running 2026 paid per provider version above 150,000, flagged at 1,000,000.
, daily AS (
    SELECT provider_id, service_date, SUM(total_paid) AS daily_paid
    FROM fact_claim WHERE claim_status = 'Paid' AND year(service_date) = 2026
    GROUP BY 1, 2
),
running AS (
    SELECT *, SUM(daily_paid) OVER (PARTITION BY provider_id ORDER BY service_date ROWS UNBOUNDED PRECEDING) AS ytd
    FROM daily
)
SELECT dp.provider_name, dp.specialty, r.service_date AS full_date,
       CAST(r.daily_paid AS DECIMAL(22,2)) AS daily_paid, CAST(r.ytd AS DECIMAL(32,2)) AS ytd_cumulative_paid,
       CASE WHEN r.ytd >= 1000000 THEN 'ALERT: >$1M YTD' END AS threshold_flag
FROM running r JOIN dim_provider dp ON dp.provider_id = r.provider_id
WHERE r.ytd > 150000
ORDER BY 1, 3
