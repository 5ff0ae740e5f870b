-- Lines equal (NULLs equal) to the line numbered just before them on the same claim.
SELECT l.claim_id, l.line_number, l.claim_line_id, p.claim_line_id AS previous_line_id,
       l.procedure_code, l.billed_amount, l.paid_amount
FROM claim_lines l
JOIN claim_lines p ON p.claim_id = l.claim_id AND p.line_number + 1 = l.line_number
WHERE l.procedure_code IS NOT DISTINCT FROM p.procedure_code
  AND l.diagnosis_code IS NOT DISTINCT FROM p.diagnosis_code
  AND l.place_of_service IS NOT DISTINCT FROM p.place_of_service
  AND l.units IS NOT DISTINCT FROM p.units
  AND l.billed_amount = p.billed_amount
  AND l.allowed_amount = p.allowed_amount
  AND l.paid_amount = p.paid_amount
