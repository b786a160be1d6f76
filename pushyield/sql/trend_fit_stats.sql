-- follows steps/window
SELECT market, advertiser, age_bucket, platform, CAST(count(*) AS INTEGER) AS points, avg(rpm) AS mean_rpm, CASE WHEN count(DISTINCT day_index) > 1 THEN regr_intercept(rpm, day_index) END AS intercept, CASE WHEN count(DISTINCT day_index) > 1 THEN regr_slope(rpm, day_index) END AS slope, CASE WHEN count(DISTINCT day_index) > 1 AND var_pop(rpm) > 0 THEN regr_r2(rpm, day_index) END AS r_squared FROM daily GROUP BY market, advertiser, age_bucket, platform
