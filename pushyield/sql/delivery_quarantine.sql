-- Delivery rows breaking a rule, with the first rule broken.
SELECT * FROM (
  SELECT *, CASE WHEN receives IS NULL THEN 'null_receives'
                 WHEN receives < 0 OR clicks < 0 THEN 'negative_count'
                 WHEN clicks > receives THEN 'clicks_exceed'
                 WHEN advertiser IS NULL OR rtrim(advertiser) = '' THEN 'no_advertiser'
                 WHEN country IS NOT NULL AND NOT regexp_full_match(rtrim(country), '[A-Za-z][A-Za-z]') THEN 'bad_country'
                 WHEN userclass > date THEN 'future_cohort' END AS reason
  FROM delivery_rollup) x
WHERE reason IS NOT NULL
