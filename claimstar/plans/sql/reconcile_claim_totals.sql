WITH both_sides AS (
  SELECT claim_id, line_count AS n, total_billed AS b, total_allowed AS a, total_paid AS p, member_liability AS m FROM claims
  UNION ALL
  SELECT claim_id, -1, -billed_amount, -allowed_amount, -paid_amount, -coalesce(member_amount, 0) FROM claim_lines
)
SELECT claim_id, sum(n) AS line_count_diff, sum(b) AS billed_diff, sum(a) AS allowed_diff, sum(p) AS paid_diff, sum(m) AS member_diff
FROM both_sides
GROUP BY claim_id
HAVING sum(n) <> 0 OR sum(b) <> 0 OR sum(a) <> 0 OR sum(p) <> 0 OR sum(m) <> 0
