-- follows steps/window
SELECT market, advertiser, age_bucket, platform, revenue, receives, clicks, rpm, (rpm > 0 AND rpm < 15) AS in_band FROM cells_rpm
