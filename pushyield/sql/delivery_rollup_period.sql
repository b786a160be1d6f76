-- follows steps/window
SELECT country, advertiser, age_bucket, platform, receives, clicks, receives > 500 AS passes_floor FROM del_groups
