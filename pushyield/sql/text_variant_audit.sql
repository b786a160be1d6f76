-- Raw spellings that normalization changes.
SELECT * FROM (
  SELECT 'delivery_rollup' AS table_name, 'country' AS column_name, country AS raw_value, upper(rtrim(country)) AS normalized_value, count(*) AS rows FROM delivery_rollup WHERE country IS NOT NULL GROUP BY country
  UNION ALL SELECT 'delivery_rollup', 'advertiser', advertiser, CASE lower(rtrim(advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(advertiser) END, count(*) FROM delivery_rollup WHERE advertiser IS NOT NULL GROUP BY advertiser
  UNION ALL SELECT 'delivery_rollup', 'platform', platform, lower(rtrim(platform)), count(*) FROM delivery_rollup WHERE platform IS NOT NULL GROUP BY platform
  UNION ALL SELECT 'revenue_daily', 'country', country, upper(rtrim(country)), count(*) FROM revenue_daily WHERE country IS NOT NULL GROUP BY country
  UNION ALL SELECT 'revenue_daily', 'offer_type', offer_type, lower(rtrim(offer_type)), count(*) FROM revenue_daily WHERE offer_type IS NOT NULL GROUP BY offer_type
  UNION ALL SELECT 'revenue_daily', 'revenuestream', revenuestream, CASE lower(rtrim(revenuestream)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(revenuestream) END, count(*) FROM revenue_daily WHERE revenuestream IS NOT NULL GROUP BY revenuestream
  UNION ALL SELECT 'revenue_daily', 'platform', platform, lower(rtrim(platform)), count(*) FROM revenue_daily WHERE platform IS NOT NULL GROUP BY platform
  UNION ALL SELECT 'revenue_daily', 'category', category, lower(rtrim(category)), count(*) FROM revenue_daily WHERE category IS NOT NULL GROUP BY category
) x WHERE raw_value <> normalized_value
