-- follows steps/legacy
SELECT market, advertiser, age_bucket, platform, rpm, share, slope, alloc_by_slope, alloc_by_rpm FROM allocation_aw
