-- follows steps/window
, volumes AS (
  SELECT a.*, p.receives, sum(p.receives) OVER seg // 14 AS volume
  FROM allocation a JOIN period p ON p.market = a.market AND p.advertiser = a.advertiser
   AND p.age_bucket IS NOT DISTINCT FROM a.age_bucket AND p.platform IS NOT DISTINCT FROM a.platform
  WINDOW seg AS (PARTITION BY a.market, a.age_bucket, a.platform)
),
dealt AS (
  SELECT *, volume - sum(floor(alloc_by_rpm * volume)) OVER seg AS units,
         row_number() OVER (PARTITION BY market, age_bucket, platform
                            ORDER BY alloc_by_rpm * volume - floor(alloc_by_rpm * volume) DESC, advertiser) AS place
  FROM volumes WINDOW seg AS (PARTITION BY market, age_bucket, platform)
),
quotas AS (SELECT *, CAST(floor(alloc_by_rpm * volume) + CAST(place <= units AS INTEGER) AS BIGINT) AS quota FROM dealt)
SELECT market, advertiser, age_bucket, platform, alloc_by_rpm, quota, receives / 14 AS current_receives,
       quota - receives / 14 AS shift, quota * rpm / 1000 AS expected_revenue
FROM quotas
