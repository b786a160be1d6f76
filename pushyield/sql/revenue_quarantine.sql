-- Revenue rows breaking a rule, with the first rule broken.
SELECT * FROM (
  SELECT *, CASE WHEN revenue IS NULL THEN 'null_revenue'
                 WHEN revenuestream IS NULL OR rtrim(revenuestream) = '' THEN 'no_stream'
                 WHEN country IS NOT NULL AND NOT regexp_full_match(rtrim(country), '[A-Za-z][A-Za-z]') THEN 'bad_country' END AS reason
  FROM revenue_daily) x
WHERE reason IS NOT NULL
