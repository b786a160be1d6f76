-- follows steps/window
SELECT country, CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(floored) AS BIGINT) AS floored_receives, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / nullif(CAST(sum(coalesce(sum(revenue), 0)) OVER () AS DOUBLE), 0) AS revenue_share FROM (SELECT country, revenue, 0 AS receives, 0 AS floored FROM rev WHERE market = 'Other' UNION ALL SELECT country, 0, receives, CASE WHEN receives > 500 THEN receives ELSE 0 END FROM del_groups WHERE market = 'Other') u GROUP BY country
