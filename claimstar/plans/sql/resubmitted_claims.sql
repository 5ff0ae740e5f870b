-- Claims sharing member, provider, service date and billed amount, two or more per group.
SELECT member_id, provider_id, service_date, total_billed,
       CAST(COUNT(*) AS BIGINT) AS claim_count,
       arg_min(claim_id, (processed_date, claim_id)) AS first_claim_id,
       MIN(processed_date) AS first_processed,
       MAX(processed_date) AS last_processed,
       CAST(COUNT(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_copies,
       CAST(SUM(total_paid) AS DECIMAL(22,2)) AS paid_across_copies
FROM claims
GROUP BY member_id, provider_id, service_date, total_billed
HAVING COUNT(*) > 1
