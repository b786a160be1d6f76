-- Facts of the ${days} days before ${as_of} that were loaded by ${loaded}, and what the allocation makes of them.
WITH wb AS (
  SELECT lower(rtrim(revenuestream)) AS k_rs, lower(rtrim(widget_id)) AS k_w, age_bucket FROM widget_buckets
),
rev_norm AS (
  SELECT r.date, upper(rtrim(r.country)) AS country,
         CASE WHEN lower(rtrim(r.offer_type)) = 'indirect' THEN 'House Feed' ELSE rtrim(r.revenuestream) END AS label,
         CASE lower(rtrim(r.revenuestream)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' ELSE rtrim(r.revenuestream) END AS revenuestream,
         rtrim(r.widget_id) AS widget_id, lower(rtrim(r.platform)) AS platform, r.revenue
  FROM revenue_daily r
  WHERE r.date BETWEEN DATE '${as_of}' - ${days} AND DATE '${as_of}' - 1 AND lower(rtrim(r.category)) = 'push' AND r.loaded_at <= TIMESTAMP '${loaded}'
),
rev AS (
  SELECT n.date, n.country, CASE WHEN n.country IN ('US', 'GB', 'CA', 'IN') THEN n.country ELSE 'Other' END AS market,
         CASE lower(n.label) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE n.label END AS advertiser,
         n.revenuestream, n.widget_id, wb.age_bucket, n.platform, n.revenue
  FROM rev_norm n LEFT JOIN wb ON wb.k_rs = lower(n.revenuestream) AND wb.k_w = lower(n.widget_id)
  WHERE lower(n.label) IN ('neta', 'netb', 'netc', 'netd', 'house feed')
),
del AS (
  SELECT d.timeslice, CAST(d.timeslice - INTERVAL 4 HOUR AS DATE) AS bdate, d.date AS raw_date, d.userclass,
         upper(rtrim(d.country)) AS country, CASE WHEN upper(rtrim(d.country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(d.country)) ELSE 'Other' END AS market,
         CASE lower(rtrim(d.advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(d.advertiser) END AS advertiser,
         CAST(date_diff('day', d.userclass, d.date) AS INTEGER) AS age_days,
         ar.age_bucket, lower(rtrim(d.platform)) AS platform, d.receives, d.clicks
  FROM delivery_rollup d
  LEFT JOIN age_ranges ar ON date_diff('day', d.userclass, d.date) >= ar.lo_days
                          AND date_diff('day', d.userclass, d.date) < ar.hi_days
  WHERE CAST(d.timeslice - INTERVAL 4 HOUR AS DATE) BETWEEN DATE '${as_of}' - ${days} AND DATE '${as_of}' - 1
    AND d.ingested_at <= TIMESTAMP '${loaded}'
),
del_groups AS (
  SELECT country, CASE WHEN country IN ('US', 'GB', 'CA', 'IN') THEN country ELSE 'Other' END AS market, advertiser, age_bucket, platform,
         CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
  FROM del GROUP BY country, advertiser, age_bucket, platform
),
period_del AS (SELECT * FROM del_groups WHERE receives > 500),
cells AS (
  SELECT market, advertiser, age_bucket, platform,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue,
         CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(clicks) AS BIGINT) AS clicks,
         bool_or(src = 'r') AS has_revenue, bool_or(src = 'd') AS has_delivery
  FROM (SELECT market, advertiser, age_bucket, platform, revenue, 0 AS receives, 0 AS clicks, 'r' AS src FROM rev
        UNION ALL
        SELECT market, advertiser, age_bucket, platform, 0, receives, clicks, 'd' FROM period_del) u
  WHERE advertiser IS NOT NULL AND lower(advertiser) <> 'unknown'
  GROUP BY market, advertiser, age_bucket, platform
),
cells_rpm AS (
  SELECT *, coalesce(1000 * CAST(revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) AS rpm FROM cells
),
period AS (
  SELECT market, advertiser, age_bucket, platform, revenue, receives, rpm FROM cells_rpm WHERE rpm > 0 AND rpm < 15
),
daily_del AS (
  SELECT bdate AS date, country, CASE WHEN country IN ('US', 'GB', 'CA', 'IN') THEN country ELSE 'Other' END AS market, advertiser, age_bucket, platform,
         CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives
  FROM del GROUP BY bdate, country, advertiser, age_bucket, platform
  HAVING coalesce(sum(receives), 0) > 500
),
daily_all AS (
  SELECT market, date, CAST(date_diff('day', DATE '${as_of}', date) + ${days} + 1 AS INTEGER) AS day_index,
         advertiser, age_bucket, platform, revenue, receives,
         coalesce(1000 * CAST(revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) AS rpm
  FROM (
    SELECT market, date, advertiser, age_bucket, platform,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives
    FROM (SELECT date, market, advertiser, age_bucket, platform, revenue, 0 AS receives FROM rev
          UNION ALL
          SELECT date, market, advertiser, age_bucket, platform, 0, receives FROM daily_del) u
    WHERE advertiser IN ('NetA', 'NetB', 'NetC', 'NetD')
    GROUP BY market, date, advertiser, age_bucket, platform
  ) x
),
daily AS (
  SELECT market, date, day_index, advertiser, age_bucket, platform, rpm FROM daily_all WHERE rpm < 15
),
slopes AS (
  SELECT market, advertiser, age_bucket, platform,
         CASE WHEN count(DISTINCT day_index) > 1 THEN regr_slope(rpm, day_index) END AS slope,
         CAST(count(*) AS INTEGER) AS days
  FROM daily GROUP BY market, advertiser, age_bucket, platform
),
allocation_base AS (
  SELECT p.market, p.advertiser, p.age_bucket, p.platform, p.rpm,
         p.rpm / sum(p.rpm) OVER (PARTITION BY p.market, p.age_bucket, p.platform) AS share,
         coalesce(s.slope, 0.0) AS slope
  FROM period p LEFT JOIN slopes s
    ON p.market IS NOT DISTINCT FROM s.market AND p.advertiser IS NOT DISTINCT FROM s.advertiser
   AND p.age_bucket IS NOT DISTINCT FROM s.age_bucket AND p.platform IS NOT DISTINCT FROM s.platform
),
allocation_scored AS (
  SELECT *, share * (100 + slope) / 100 AS score_linear, share * share * (100 + slope) / 100 AS score_quadratic
  FROM allocation_base
),
allocation AS (
  SELECT market, advertiser, age_bucket, platform, rpm, share, slope, score_linear, score_quadratic,
         score_linear / nullif(sum(score_linear) OVER seg, 0) AS alloc_by_slope,
         score_quadratic / nullif(sum(score_quadratic) OVER seg, 0) AS alloc_by_rpm
  FROM allocation_scored WINDOW seg AS (PARTITION BY market, age_bucket, platform)
),
allocation_ns_base AS (
  SELECT p.market, p.advertiser, p.age_bucket, p.platform, p.rpm,
         p.rpm / sum(p.rpm) OVER (PARTITION BY p.market, p.age_bucket, p.platform) AS share,
         s.slope AS slope
  FROM period p LEFT JOIN slopes s
    ON p.market IS NOT DISTINCT FROM s.market AND p.advertiser IS NOT DISTINCT FROM s.advertiser
   AND p.age_bucket IS NOT DISTINCT FROM s.age_bucket AND p.platform IS NOT DISTINCT FROM s.platform
),
allocation_ns_scored AS (
  SELECT *, share * (100 + slope) / 100 AS score_linear, share * share * (100 + slope) / 100 AS score_quadratic
  FROM allocation_ns_base
),
allocation_ns AS (
  SELECT market, advertiser, age_bucket, platform, rpm, share, slope, score_linear, score_quadratic,
         score_linear / nullif(sum(score_linear) OVER seg, 0) AS alloc_by_slope,
         score_quadratic / nullif(sum(score_quadratic) OVER seg, 0) AS alloc_by_rpm
  FROM allocation_ns_scored WINDOW seg AS (PARTITION BY market, age_bucket, platform)
)
