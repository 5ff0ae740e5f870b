-- Members with more than one open plan-history row.
SELECT member_id, CAST(COUNT(*) AS BIGINT) AS open_rows
FROM member_plan_history WHERE end_date IS NULL
GROUP BY member_id HAVING COUNT(*) > 1
