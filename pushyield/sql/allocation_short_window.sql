-- follows steps/window with days=7
SELECT market, advertiser, age_bucket, platform, rpm, share, slope, alloc_by_slope, alloc_by_rpm FROM allocation
