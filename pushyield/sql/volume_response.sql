-- follows steps/history
, used AS (
  SELECT market, advertiser, age_bucket, platform, ln(sum(receives)) AS x, ln(1000 * CAST(sum(revenue) AS DOUBLE) / sum(receives)) AS y
  FROM (SELECT date, market, advertiser, age_bucket, platform, revenue, 0 AS receives FROM rev
        UNION ALL
        SELECT date, market, advertiser, age_bucket, platform, 0, receives FROM del
        WHERE advertiser IN ('NetA', 'NetB', 'NetC', 'NetD', 'House Feed')) u
  GROUP BY date, market, advertiser, age_bucket, platform HAVING sum(revenue) > 0 AND sum(receives) > 0
),
centred AS (
  SELECT *, x - avg(x) OVER cell AS dx, y - avg(y) OVER cell AS dy, row_number() OVER cell AS place
  FROM used WINDOW cell AS (PARTITION BY market, advertiser, age_bucket, platform)
)
SELECT market, advertiser, count(*) FILTER (WHERE place = 1) AS cells, count(*) AS cell_days,
       CASE WHEN sum(dx * dx) > 1e-20 THEN sum(dx * dy) / sum(dx * dx) END AS response
FROM centred GROUP BY market, advertiser
