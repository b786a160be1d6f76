WITH served AS (
  SELECT CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country)) ELSE 'Other' END AS market,
         date_trunc('hour', timeslice) AS slot, sum(receives) AS receives
  FROM delivery_rollup GROUP BY ALL
),
hours AS (
  SELECT m.market, h.slot, coalesce(s.receives, 0) AS receives
  FROM (SELECT unnest(['US', 'GB', 'CA', 'IN', 'Other']) AS market) m
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-31 23:00', INTERVAL 1 HOUR)) AS slot) h
  LEFT JOIN served s ON s.market = m.market AND s.slot = h.slot
),
usual AS (
  SELECT h.market, h.slot, h.receives, median(b.receives) AS usual
  FROM hours h JOIN hours b ON b.market = h.market AND hour(b.slot) = hour(h.slot) AND b.slot < h.slot AND b.slot >= h.slot - INTERVAL 14 DAY
  WHERE h.slot >= TIMESTAMP '2024-02-15' GROUP BY ALL
),
low AS (
  SELECT *, slot - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY market ORDER BY slot) AS run
  FROM usual WHERE usual > 0 AND receives < 0.5 * usual
)
SELECT market, min(slot) AS started_at, max(slot) + INTERVAL 1 HOUR AS ended_at, CAST(count(*) AS INTEGER) AS hours,
       CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(usual) AS DOUBLE) AS usual_receives,
       CAST(sum(usual) - sum(receives) AS DOUBLE) AS missing_receives
FROM low GROUP BY market, run
