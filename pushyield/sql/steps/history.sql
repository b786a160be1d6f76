-- Revenue and deliveries of all dates, in normal form, with market, advertiser and age bucket.
WITH wb AS (
  SELECT lower(rtrim(revenuestream)) AS k_rs, lower(rtrim(widget_id)) AS k_w, age_bucket FROM widget_buckets
),
rev_norm AS (
  SELECT r.date, upper(rtrim(r.country)) AS country,
         CASE WHEN lower(rtrim(r.offer_type)) = 'indirect' THEN 'House Feed' ELSE rtrim(r.revenuestream) END AS label,
         rtrim(r.revenuestream) AS revenuestream, rtrim(r.widget_id) AS widget_id,
         lower(rtrim(r.platform)) AS platform, r.revenue
  FROM revenue_daily r WHERE lower(rtrim(r.category)) = 'push'
),
rev AS (
  SELECT n.date, CASE WHEN n.country IN ('US', 'GB', 'CA', 'IN') THEN n.country ELSE 'Other' END AS market,
         CASE lower(n.label) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE n.label END AS advertiser,
         wb.age_bucket, n.platform, n.revenue
  FROM rev_norm n LEFT JOIN wb ON wb.k_rs = lower(n.revenuestream) AND wb.k_w = lower(n.widget_id)
  WHERE lower(n.label) IN ('neta', 'netb', 'netc', 'netd', 'house feed')
),
del AS (
  SELECT CAST(d.timeslice - INTERVAL 4 HOUR AS DATE) AS date,
         CASE WHEN upper(rtrim(d.country)) IN ('US', 'GB', 'CA', 'IN') THEN upper(rtrim(d.country)) ELSE 'Other' END AS market,
         CASE lower(rtrim(d.advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(d.advertiser) END AS advertiser,
         ar.age_bucket, lower(rtrim(d.platform)) AS platform, d.userclass, d.receives
  FROM delivery_rollup d
  LEFT JOIN age_ranges ar ON date_diff('day', d.userclass, d.date) >= ar.lo_days
                          AND date_diff('day', d.userclass, d.date) < ar.hi_days
)
