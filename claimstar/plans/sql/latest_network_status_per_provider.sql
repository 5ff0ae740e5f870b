-- Newest network row per provider, ties to the highest id.
SELECT provider_id, network_status, effective_date, provider_network_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY effective_date DESC, provider_network_id DESC) AS rn
    FROM provider_network_history
) WHERE rn = 1
