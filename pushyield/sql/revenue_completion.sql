-- Push revenue of each date and network as known on 2024-03-25, projected by how earlier dates grew.
WITH lines AS (
  SELECT date, upper(rtrim(country)) AS country, lower(rtrim(offer_type)) AS offer_type, rtrim(revenuestream) AS stream,
         rtrim(widget_id) AS widget_id, lower(rtrim(platform)) AS platform, revenue, loaded_at
  FROM revenue_daily WHERE lower(rtrim(category)) = 'push'
),
moments AS (
  SELECT l.date, l.stream, k, coalesce(arg_max(coalesce(revenue, -1e12), (loaded_at, coalesce(revenue, -1e12))), 0) AS amount
  FROM lines l CROSS JOIN (SELECT CAST(range AS INTEGER) AS k FROM range(1, 101)) WHERE loaded_at < l.date + k * INTERVAL 1 DAY
  GROUP BY l.date, country, offer_type, l.stream, widget_id, platform, k
),
sums AS (
  SELECT date, lower(stream) AS network, k, CAST(sum(CASE WHEN amount = -1e12 THEN 0 ELSE amount END) AS DECIMAL(29, 4)) AS r
  FROM moments GROUP BY ALL
),
growth AS (
  SELECT b.network, b.k - 1 AS k, CASE WHEN sum(coalesce(a.r, 0)) > 0 THEN CAST(sum(b.r) AS DOUBLE) / CAST(sum(coalesce(a.r, 0)) AS DOUBLE) END AS g
  FROM sums b LEFT JOIN sums a ON a.date = b.date AND a.network IS NOT DISTINCT FROM b.network AND a.k = b.k - 1
  WHERE b.date + b.k <= DATE '2024-03-25' AND b.k BETWEEN 2 AND 21 GROUP BY ALL
)
SELECT s.date, s.network, s.k AS age_days, s.r AS known_revenue,
       CASE WHEN s.k > 20 THEN CAST(s.r AS DOUBLE)
            ELSE (SELECT CASE WHEN count(g) = 21 - s.k THEN CAST(s.r AS DOUBLE) * product(g) END
                  FROM growth WHERE growth.network IS NOT DISTINCT FROM s.network AND growth.k >= s.k) END AS projected_revenue,
       f.r AS final_revenue
FROM sums s JOIN sums f ON f.date = s.date AND f.network IS NOT DISTINCT FROM s.network AND f.k = 100
WHERE s.date + s.k = DATE '2024-03-25'
