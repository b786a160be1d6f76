-- Whole-table daily summary per market.
SELECT day, market, CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue,
       CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       1000 * CAST(coalesce(sum(revenue), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(receives), 0) AS DOUBLE), 0) AS rpm
FROM (SELECT date AS day, CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country)) ELSE 'Other' END AS market, revenue, CAST(NULL AS BIGINT) AS receives, CAST(NULL AS BIGINT) AS clicks
      FROM revenue_daily WHERE lower(rtrim(category)) = 'push'
      UNION ALL
      SELECT CAST(timeslice - INTERVAL 4 HOUR AS DATE), CASE WHEN upper(rtrim(country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(country)) ELSE 'Other' END, NULL, receives, clicks FROM delivery_rollup) u
GROUP BY day, market
