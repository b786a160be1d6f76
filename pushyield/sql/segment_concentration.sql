-- follows steps/window
SELECT market, age_bucket, platform, CAST(count(*) AS INTEGER) AS advertisers, max(CASE WHEN rn = 1 THEN advertiser END) AS top_advertiser, max(CASE WHEN rn = 1 THEN alloc_by_rpm END) AS top_alloc, sum(alloc_by_rpm * alloc_by_rpm) AS concentration FROM (SELECT *, row_number() OVER (PARTITION BY market, age_bucket, platform ORDER BY alloc_by_rpm DESC NULLS LAST, advertiser ASC) AS rn FROM allocation) x GROUP BY market, age_bucket, platform
