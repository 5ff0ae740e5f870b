WITH RECURSIVE days AS (
  SELECT provider_id, service_date, sum(total_billed)::DOUBLE AS billed FROM claims GROUP BY ALL
), usual AS (
  SELECT provider_id, avg(billed) AS mean, stddev_pop(billed) AS deviation FROM days GROUP BY provider_id HAVING max(billed) > min(billed)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY service_date) AS place FROM days JOIN usual USING (provider_id)
), chart AS (
  SELECT provider_id, place, service_date, deviation, greatest(0, billed - mean - deviation / 2) AS excess FROM ordered WHERE place = 1
  UNION ALL
  SELECT o.provider_id, o.place, o.service_date, o.deviation, greatest(0, c.excess + o.billed - o.mean - o.deviation / 2)
  FROM chart c JOIN ordered o ON o.provider_id = c.provider_id AND o.place = c.place + 1
), runs AS (
  SELECT *, sum((excess = 0)::INT) OVER (PARTITION BY provider_id ORDER BY place) AS run FROM chart
)
SELECT provider_id, min(service_date) AS shift_start, min(service_date) FILTER (excess > 5 * deviation) AS detected_on,
  max(service_date) AS shift_end, max(excess / deviation) AS peak
FROM runs WHERE excess > 0 GROUP BY provider_id, run HAVING max(excess - 5 * deviation) > 0
