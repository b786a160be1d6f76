-- follows steps/window
SELECT market, advertiser, age_bucket, CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(receives), 0) AS DOUBLE) / nullif(CAST(sum(coalesce(sum(receives), 0)) OVER (PARTITION BY market, advertiser) AS DOUBLE), 0) AS share FROM del GROUP BY market, advertiser, age_bucket
