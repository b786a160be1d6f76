-- Load delay classes per table and day.
SELECT table_name, day, CASE WHEN delay <= 6 * 3600000000 THEN 'on_time' WHEN delay <= 48 * 3600000000 THEN 'day_late' ELSE 'late' END AS lateness,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
FROM (SELECT 'delivery_rollup' AS table_name, CAST(timeslice AS DATE) AS day,
             epoch_us(ingested_at) - epoch_us(timeslice + INTERVAL 1 HOUR) AS delay, CAST(receives AS DECIMAL(38, 4)) AS amount
      FROM delivery_rollup
      UNION ALL
      SELECT 'revenue_daily', date, epoch_us(loaded_at) - epoch_us(CAST(date + INTERVAL 1 DAY AS TIMESTAMP)), CAST(revenue AS DECIMAL(38, 4))
      FROM revenue_daily) u
GROUP BY ALL
