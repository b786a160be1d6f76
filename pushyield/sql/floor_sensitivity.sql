-- follows steps/window
, mk AS (SELECT unnest(['US', 'GB', 'CA', 'IN', 'Other']) AS market)
SELECT g.floor, g.market, CAST(coalesce(c.cells, 0) AS BIGINT) AS cells, c.revenue, c.receives,
  1000 * CAST(c.revenue AS DOUBLE) / nullif(CAST(c.receives AS DOUBLE), 0) AS rpm
FROM (SELECT f.floor, m.market FROM (SELECT CAST(unnest([0, 100, 250, 500, 1000, 2500]) AS BIGINT) AS floor) f CROSS JOIN mk m) g
LEFT JOIN (
  SELECT floor, market, count(*) AS cells, CAST(sum(revenue) AS DECIMAL(38, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives
  FROM (
    SELECT floor, market, advertiser, age_bucket, platform, coalesce(sum(revenue), 0) AS revenue, sum(receives) AS receives
    FROM (SELECT f.floor, r.market, r.advertiser, r.age_bucket, r.platform, r.revenue, 0 AS receives
          FROM rev r CROSS JOIN (SELECT CAST(unnest([0, 100, 250, 500, 1000, 2500]) AS BIGINT) AS floor) f
          UNION ALL
          SELECT f.floor, d.market, d.advertiser, d.age_bucket, d.platform, 0, d.receives
          FROM del_groups d CROSS JOIN (SELECT CAST(unnest([0, 100, 250, 500, 1000, 2500]) AS BIGINT) AS floor) f
          WHERE d.receives > f.floor) u
    WHERE advertiser IS NOT NULL AND lower(advertiser) <> 'unknown'
    GROUP BY floor, market, advertiser, age_bucket, platform) x
  WHERE coalesce(1000 * CAST(revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) > 0
    AND coalesce(1000 * CAST(revenue AS DOUBLE) / nullif(CAST(receives AS DOUBLE), 0), 0) < 15
  GROUP BY floor, market) c ON g.floor = c.floor AND g.market = c.market
