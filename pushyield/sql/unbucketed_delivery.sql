-- follows steps/window
SELECT advertiser, CASE WHEN raw_date IS NULL OR userclass IS NULL THEN 'missing_day' WHEN age_days < 0 THEN 'negative_age' ELSE 'out_of_range' END AS cause, count(*) AS rows, CAST(coalesce(sum(receives), 0) AS BIGINT) AS receives FROM del WHERE age_bucket IS NULL GROUP BY ALL
