-- One row per normalized hourly grain: the latest ingested row, then the largest receives and clicks (NULL lowest).
SELECT timeslice, date, userclass, country, advertiser, platform, receives, clicks, ingested_at
FROM (
  SELECT timeslice, date, userclass, upper(rtrim(country)) AS country,
         CASE lower(rtrim(advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
              WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(advertiser) END AS advertiser,
         lower(rtrim(platform)) AS platform, receives, clicks, ingested_at,
         row_number() OVER (PARTITION BY timeslice, date, userclass, upper(rtrim(country)),
                              CASE lower(rtrim(advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB'
                                   WHEN 'netc' THEN 'NetC' WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed'
                                   ELSE rtrim(advertiser) END,
                              lower(rtrim(platform))
                            ORDER BY ingested_at DESC, receives DESC NULLS LAST, clicks DESC NULLS LAST) AS rn
  FROM delivery_rollup) x
WHERE rn = 1
