-- Claim lines not among those of claims processed by 2026-06-01.
SELECT l.* FROM claim_lines l
WHERE NOT EXISTS (
    SELECT 1 FROM claim_lines d JOIN claims c ON c.claim_id = d.claim_id
    WHERE c.processed_date <= DATE '2026-06-01' AND d.claim_id = l.claim_id AND d.line_number = l.line_number
)
