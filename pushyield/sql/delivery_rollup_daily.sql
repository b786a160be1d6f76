-- follows steps/window
SELECT bdate AS business_date, country, advertiser, age_bucket, platform, CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, coalesce(sum(receives), 0) > 500 AS passes_floor FROM del GROUP BY bdate, country, advertiser, age_bucket, platform
