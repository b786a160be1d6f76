-- follows steps/history
, earned AS (
  SELECT date, market, advertiser, age_bucket, platform, CAST(sum(coalesce(revenue, 0)) AS DOUBLE) AS revenue FROM rev GROUP BY ALL
),
served AS (
  SELECT date, market, advertiser, age_bucket, platform, userclass, sum(receives) AS receives FROM del
  WHERE advertiser IN ('NetA', 'NetB', 'NetC', 'NetD', 'House Feed') AND age_bucket IS NOT NULL
  GROUP BY ALL HAVING sum(receives) > 0
),
split AS (
  SELECT coalesce(s.market, e.market) AS market, s.userclass, coalesce(s.date, e.date) AS day, coalesce(s.receives, 0) AS receives,
         CASE WHEN s.date IS NULL THEN e.revenue
              ELSE coalesce(e.revenue, 0) * s.receives / sum(s.receives) OVER (PARTITION BY s.date, s.market, s.advertiser, s.age_bucket, s.platform)
         END AS revenue
  FROM earned e FULL JOIN served s ON s.date = e.date AND s.market = e.market AND s.advertiser = e.advertiser
   AND s.age_bucket IS NOT DISTINCT FROM e.age_bucket AND s.platform IS NOT DISTINCT FROM e.platform
),
daily AS (SELECT market, userclass, day, CAST(sum(receives) AS BIGINT) AS receives, sum(revenue) AS revenue FROM split GROUP BY ALL)
SELECT *, CAST(sum(receives) OVER so_far AS BIGINT) AS receives_to_date, sum(revenue) OVER so_far AS revenue_to_date
FROM daily WINDOW so_far AS (PARTITION BY market, userclass ORDER BY day)
