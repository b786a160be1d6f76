-- follows steps/window
SELECT market, advertiser, age_bucket, platform, CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(clicks) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0) AS ctr FROM period_del WHERE advertiser IS NOT NULL AND lower(advertiser) <> 'unknown' GROUP BY market, advertiser, age_bucket, platform
