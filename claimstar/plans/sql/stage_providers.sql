-- Providers with their latest network status (default out of network) and business date.
WITH latest AS (
    SELECT provider_id, network_status, effective_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY effective_date DESC, provider_network_id DESC) AS rn
        FROM provider_network_history
    ) WHERE rn = 1
)
SELECT p.provider_id, p.provider_name, p.provider_type, p.specialty,
       COALESCE(l.network_status, 'Out-of-Network') AS network_status, p.state, p.zip_code,
       CASE WHEN p.updated_at IS NULL THEN CAST(l.effective_date AS TIMESTAMP)
            WHEN l.effective_date IS NULL THEN p.updated_at
            ELSE greatest(p.updated_at, CAST(l.effective_date AS TIMESTAMP)) END AS source_updated_at,
       l.effective_date AS business_effective_date
FROM providers p
LEFT JOIN latest l ON l.provider_id = p.provider_id
