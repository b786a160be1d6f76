-- follows steps/window
SELECT CAST(4 - (grouping(market) + grouping(advertiser) + grouping(age_bucket) + grouping(platform)) AS INTEGER) AS level, market, advertiser, age_bucket, platform, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives, 1000 * CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0) AS rpm FROM cells_rpm GROUP BY ROLLUP (market, advertiser, age_bucket, platform)
