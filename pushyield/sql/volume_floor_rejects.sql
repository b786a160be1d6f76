-- follows steps/window
SELECT d.country, d.market, d.advertiser, d.age_bucket, d.platform, d.receives, d.clicks, CAST(coalesce(r.rev, 0) AS DECIMAL(29, 4)) AS orphan_revenue FROM del_groups d LEFT JOIN (SELECT country, advertiser, age_bucket, platform, sum(revenue) AS rev FROM rev GROUP BY country, advertiser, age_bucket, platform) r ON d.country IS NOT DISTINCT FROM r.country AND d.advertiser IS NOT DISTINCT FROM r.advertiser AND d.age_bucket IS NOT DISTINCT FROM r.age_bucket AND d.platform IS NOT DISTINCT FROM r.platform WHERE NOT d.receives > 500
