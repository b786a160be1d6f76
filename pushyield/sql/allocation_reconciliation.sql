-- follows steps/legacy
SELECT coalesce(s.market, w.market) AS market, coalesce(s.advertiser, w.advertiser) AS advertiser,
       CASE WHEN s.market IS NOT NULL THEN s.age_bucket ELSE w.age_bucket END AS age_bucket,
       CASE WHEN s.market IS NOT NULL THEN s.platform ELSE w.platform END AS platform,
       s.rpm, w.rpm AS rpm_as_written, s.rpm - w.rpm AS rpm_delta,
       s.alloc_by_rpm, w.alloc_by_rpm AS alloc_by_rpm_as_written, s.alloc_by_rpm - w.alloc_by_rpm AS alloc_delta,
       CASE WHEN s.market IS NOT NULL AND w.market IS NOT NULL THEN 'both'
            WHEN s.market IS NOT NULL THEN 'standard_only' ELSE 'as_written_only' END AS presence
FROM allocation s FULL OUTER JOIN allocation_aw w
  ON s.market = w.market AND s.advertiser IS NOT DISTINCT FROM w.advertiser
 AND s.age_bucket IS NOT DISTINCT FROM w.age_bucket AND s.platform IS NOT DISTINCT FROM w.platform
