-- follows steps/window
, proj AS (
  SELECT DISTINCT * FROM (
    SELECT market, advertiser, age_bucket, platform, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
           CAST(0 AS BIGINT) AS receives, CAST(0 AS BIGINT) AS clicks
    FROM rev GROUP BY date, country, market, advertiser, age_bucket, platform
    UNION ALL
    SELECT market, advertiser, age_bucket, platform, CAST(0 AS DECIMAL(29, 4)), receives, clicks FROM period_del) u
),
period_dd AS (
  SELECT * FROM (
    SELECT market, advertiser, age_bucket, platform, CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue,
           CAST(sum(receives) AS BIGINT) AS receives,
           coalesce(1000 * CAST(coalesce(sum(revenue), 0) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS rpm
    FROM proj WHERE advertiser IS NOT NULL AND lower(advertiser) <> 'unknown'
    GROUP BY market, advertiser, age_bucket, platform) x
  WHERE rpm > 0 AND rpm < 15
),
mk AS (SELECT unnest(['US', 'GB', 'CA', 'IN', 'Other']) AS market),
pu AS (
  SELECT date, country, advertiser, age_bucket, platform, revenue, 0 AS receives FROM rev
  UNION ALL
  SELECT date, country, advertiser, age_bucket, platform, 0, receives FROM daily_del
),
pooled AS (
  SELECT country AS market, date, advertiser, age_bucket, platform, revenue, receives FROM pu
  WHERE advertiser = 'NetA' AND country IN ('US', 'GB', 'CA', 'IN', 'Other')
  UNION ALL
  SELECT mk.market, date, advertiser, age_bucket, platform, revenue, receives FROM pu CROSS JOIN mk
  WHERE advertiser IN ('NetB', 'NetC', 'NetD')
),
daily_pooled AS (
  SELECT * FROM (
    SELECT market, date, CAST(date_diff('day', DATE '2024-03-25', date) + 15 AS INTEGER) AS day_index,
           advertiser, age_bucket, platform,
           coalesce(1000 * CAST(coalesce(sum(revenue), 0) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0), 0) AS rpm
    FROM pooled GROUP BY market, date, advertiser, age_bucket, platform) x
  WHERE rpm < 15
),
slopes_pooled AS (
  SELECT market, advertiser, age_bucket, platform,
         CASE WHEN count(DISTINCT day_index) > 1 THEN regr_slope(rpm, day_index) END AS slope
  FROM daily_pooled GROUP BY market, advertiser, age_bucket, platform
),
allocation_aw_base AS (
  SELECT p.market, p.advertiser, p.age_bucket, p.platform, p.rpm,
         p.rpm / sum(p.rpm) OVER (PARTITION BY p.market, p.age_bucket, p.platform) AS share,
         coalesce(s.slope, 0.0) AS slope
  FROM period_dd p LEFT JOIN slopes_pooled s
    ON p.market IS NOT DISTINCT FROM s.market AND p.advertiser IS NOT DISTINCT FROM s.advertiser
   AND p.age_bucket IS NOT DISTINCT FROM s.age_bucket AND p.platform IS NOT DISTINCT FROM s.platform
),
allocation_aw_scored AS (
  SELECT *, share * (100 + slope) / 100 AS score_linear, share * share * (100 + slope) / 100 AS score_quadratic
  FROM allocation_aw_base
),
allocation_aw AS (
  SELECT market, advertiser, age_bucket, platform, rpm, share, slope, score_linear, score_quadratic,
         score_linear / nullif(sum(score_linear) OVER seg, 0) AS alloc_by_slope,
         score_quadratic / nullif(sum(score_quadratic) OVER seg, 0) AS alloc_by_rpm
  FROM allocation_aw_scored WINDOW seg AS (PARTITION BY market, age_bucket, platform)
)
