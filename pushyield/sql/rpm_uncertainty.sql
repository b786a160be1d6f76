-- follows steps/window
, parts AS (
  SELECT date, market, advertiser, age_bucket, platform, revenue, 0 AS receives FROM rev
  UNION ALL
  SELECT d.bdate, d.market, d.advertiser, d.age_bucket, d.platform, 0, d.receives
  FROM del d JOIN period_del g ON g.country IS NOT DISTINCT FROM d.country AND g.advertiser IS NOT DISTINCT FROM d.advertiser
   AND g.age_bucket IS NOT DISTINCT FROM d.age_bucket AND g.platform IS NOT DISTINCT FROM d.platform
),
without AS (
  SELECT p.market, p.advertiser, p.age_bucket, p.platform, p.rpm, t.day,
         CAST(p.revenue - coalesce(sum(x.revenue), 0) AS DOUBLE) AS revenue, p.receives - coalesce(sum(x.receives), 0) AS receives
  FROM period p CROSS JOIN (SELECT DATE '2024-03-11' + CAST(i AS INTEGER) AS day FROM range(14) r(i)) t
  LEFT JOIN parts x ON x.date = t.day AND x.market = p.market AND x.advertiser = p.advertiser
   AND x.age_bucket IS NOT DISTINCT FROM p.age_bucket AND x.platform IS NOT DISTINCT FROM p.platform
  GROUP BY p.market, p.advertiser, p.age_bucket, p.platform, p.rpm, p.revenue, p.receives, t.day
),
errors AS (
  SELECT market, advertiser, age_bucket, platform, rpm,
         CASE WHEN min(receives) > 0 THEN sqrt(13 * var_pop(1000 * revenue / nullif(receives, 0))) END AS std_error
  FROM without GROUP BY market, advertiser, age_bucket, platform, rpm
),
led AS (
  SELECT *, first_value(advertiser) OVER seg AS leader, first_value(rpm) OVER seg AS top_rpm, first_value(std_error) OVER seg AS top_error
  FROM errors WINDOW seg AS (PARTITION BY market, age_bucket, platform ORDER BY rpm DESC, advertiser)
)
SELECT market, advertiser, age_bucket, platform, rpm, std_error, leader,
       CASE WHEN advertiser <> leader THEN (top_rpm - rpm) / nullif(sqrt(std_error ^ 2 + top_error ^ 2), 0) END AS z_to_leader
FROM led
