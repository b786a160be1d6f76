-- follows steps/window
SELECT market, advertiser, age_bucket, platform, slope, sum(slope) OVER seg AS slope_sum, slope / nullif(sum(slope) OVER seg, 0) AS slope_share FROM allocation WINDOW seg AS (PARTITION BY market, age_bucket, platform)
