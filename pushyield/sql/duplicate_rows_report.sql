-- Exact repeated rows per table and day.
SELECT 'revenue_daily' AS table_name, date AS day, count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT date, count(*) AS n FROM revenue_daily
      GROUP BY date, country, offer_type, revenuestream, widget_id, platform, category, revenue, loaded_at HAVING count(*) > 1) r
GROUP BY date
UNION ALL
SELECT 'delivery_rollup', CAST(timeslice AS DATE), count(*), CAST(sum(n - 1) AS BIGINT)
FROM (SELECT timeslice, count(*) AS n FROM delivery_rollup
      GROUP BY timeslice, date, userclass, country, advertiser, platform, receives, clicks, ingested_at HAVING count(*) > 1) d
GROUP BY CAST(timeslice AS DATE)
