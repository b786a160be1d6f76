-- follows steps/window
SELECT g.market, g.advertiser, g.age_bucket, g.platform, al.market IS NOT NULL AS has_data, al.rpm, al.share, al.slope, al.alloc_by_slope, al.alloc_by_rpm FROM (SELECT a.market, a.advertiser, b.age_bucket, p.platform FROM (SELECT DISTINCT market, advertiser FROM allocation) a JOIN (SELECT DISTINCT market, age_bucket FROM allocation) b ON a.market = b.market JOIN (SELECT DISTINCT market, platform FROM allocation) p ON a.market = p.market) g LEFT JOIN allocation al ON g.market = al.market AND g.advertiser IS NOT DISTINCT FROM al.advertiser AND g.age_bucket IS NOT DISTINCT FROM al.age_bucket AND g.platform IS NOT DISTINCT FROM al.platform
