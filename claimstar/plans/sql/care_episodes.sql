WITH marked AS (
  SELECT *, CASE WHEN service_date - lag(service_date) OVER w <= 30 THEN 0 ELSE 1 END AS starts
  FROM claims WINDOW w AS (PARTITION BY member_id ORDER BY service_date, claim_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY member_id ORDER BY service_date, claim_id ROWS UNBOUNDED PRECEDING) AS episode FROM marked
)
SELECT member_id, min(service_date) AS episode_start, max(service_date) AS episode_end, count(*) AS claim_count,
  count(DISTINCT provider_id) AS provider_count, sum(total_billed) AS total_billed, sum(total_paid) AS total_paid
FROM numbered GROUP BY member_id, episode
