-- follows steps/window
SELECT c.market, c.age_days, ar.age_bucket, c.receives, c.clicks, CASE WHEN c.receives > 0 THEN CAST(c.clicks AS DOUBLE) / CAST(c.receives AS DOUBLE) END AS ctr FROM (SELECT market, age_days, CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks FROM del WHERE age_days IS NOT NULL GROUP BY market, age_days) c LEFT JOIN age_ranges ar ON c.age_days >= ar.lo_days AND c.age_days < ar.hi_days
