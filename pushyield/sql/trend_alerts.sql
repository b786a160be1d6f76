-- follows steps/window
SELECT f.market, f.advertiser, f.age_bucket, f.platform, f.points, f.mean_rpm, f.slope, f.r_squared,
       a.share, a.alloc_by_rpm
FROM (SELECT market, advertiser, age_bucket, platform, CAST(count(*) AS INTEGER) AS points, avg(rpm) AS mean_rpm,
             CASE WHEN count(DISTINCT day_index) > 1 THEN regr_slope(rpm, day_index) END AS slope,
             CASE WHEN count(DISTINCT day_index) > 1 AND var_pop(rpm) > 0 THEN regr_r2(rpm, day_index) END AS r_squared
      FROM daily GROUP BY market, advertiser, age_bucket, platform) f
LEFT JOIN allocation a
  ON f.market = a.market AND f.advertiser IS NOT DISTINCT FROM a.advertiser
 AND f.age_bucket IS NOT DISTINCT FROM a.age_bucket AND f.platform IS NOT DISTINCT FROM a.platform
WHERE f.slope < -0.1 AND f.r_squared >= 0.5 AND f.points >= 7
