-- Revenue lines reported with more than one amount.
SELECT date, country, offer_type, revenuestream, widget_id, platform, category,
       CAST(count(DISTINCT revenue) AS INTEGER) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(revenue) FILTER (WHERE loaded_at = ml) AS latest_revenue, CAST(sum(revenue) AS DECIMAL(29, 4)) AS summed_revenue
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY date, country, offer_type, revenuestream, widget_id, platform, category) AS ml
      FROM revenue_daily) x
GROUP BY date, country, offer_type, revenuestream, widget_id, platform, category
HAVING count(DISTINCT revenue) >= 2
