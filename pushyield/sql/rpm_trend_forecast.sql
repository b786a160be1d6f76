-- follows steps/window
SELECT market, advertiser, age_bucket, platform, CAST(DATE '2024-03-25' + CAST(h - 1 AS INTEGER) AS DATE) AS date, CAST(14 + h AS INTEGER) AS day_index, i + s * (14 + h) AS forecast_rpm FROM (SELECT market, advertiser, age_bucket, platform, regr_intercept(rpm, day_index) AS i, regr_slope(rpm, day_index) AS s FROM daily GROUP BY market, advertiser, age_bucket, platform HAVING count(DISTINCT day_index) > 1) f CROSS JOIN range(1, 8) t(h)
