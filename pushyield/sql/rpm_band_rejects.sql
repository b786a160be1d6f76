-- follows steps/window
SELECT 'period' AS scope, market, CAST(NULL AS DATE) AS date, advertiser, age_bucket, platform, revenue, receives, rpm, CASE WHEN rpm <= 0 THEN 'not_positive' ELSE 'too_high' END AS reason FROM cells_rpm WHERE NOT (rpm > 0 AND rpm < 15) UNION ALL SELECT 'daily', market, date, advertiser, age_bucket, platform, revenue, receives, rpm, CASE WHEN rpm <= 0 THEN 'not_positive' ELSE 'too_high' END FROM daily_all WHERE NOT rpm < 15
