-- follows steps/window with as_of=2024-04-20 days=120
SELECT date, market, advertiser, age_bucket, platform, rpm FROM daily_all WHERE rpm < 15
