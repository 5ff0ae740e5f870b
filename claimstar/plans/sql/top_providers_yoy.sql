-- Top 20 provider names by 2026 paid amount against 2025 (name-only join).
, yearly AS (
    SELECT dp.provider_name, dp.specialty, year(f.service_date) AS yr, SUM(f.total_paid) AS paid
    FROM fact_claim f JOIN dim_provider dp ON dp.provider_id = f.provider_id
    WHERE f.claim_status = 'Paid' AND year(f.service_date) IN (2025, 2026)
    GROUP BY 1, 2, 3
),
joined AS (
    SELECT cy.provider_name, cy.specialty, cy.paid AS cy_paid, py.paid AS py_paid
    FROM (SELECT * FROM yearly WHERE yr = 2026) cy
    LEFT JOIN (SELECT * FROM yearly WHERE yr = 2025) py ON py.provider_name = cy.provider_name
),
scaled AS (
    SELECT *, CAST(ROUND((cy_paid - COALESCE(py_paid, 0)) * 100) AS HUGEINT) AS d_c,
           CAST(ROUND(py_paid * 100) AS HUGEINT) AS p_c
    FROM joined
)
SELECT provider_name, specialty,
       CAST(cy_paid AS DECIMAL(22,2)) AS cy_paid,
       CAST(py_paid AS DECIMAL(22,2)) AS py_paid,
       CAST(cy_paid - COALESCE(py_paid, 0) AS DECIMAL(23,2)) AS yoy_diff,
       CASE WHEN p_c IS NULL OR p_c = 0 THEN NULL
            ELSE CAST(sign(d_c) * sign(p_c) * ((2 * abs(d_c) * 1000 + abs(p_c)) // (2 * abs(p_c))) AS DECIMAL(38,0)) * 0.1
       END::DECIMAL(38,1) AS yoy_pct,
       CAST(rank() OVER (ORDER BY cy_paid DESC) AS INTEGER) AS rank_cy
FROM scaled
ORDER BY cy_paid DESC, provider_name NULLS FIRST, specialty NULLS FIRST, py_paid NULLS FIRST
LIMIT 20
