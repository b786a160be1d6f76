-- Revenue per month and network as booked at midnight of the 6th of the next month, and what came later.
WITH lines AS (
  SELECT date, upper(rtrim(country)) AS country, lower(rtrim(offer_type)) AS offer_type, rtrim(revenuestream) AS stream,
         rtrim(widget_id) AS widget_id, lower(rtrim(platform)) AS platform, lower(rtrim(category)) AS category, revenue, loaded_at,
         loaded_at < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS booked
  FROM revenue_daily
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country, offer_type, stream, widget_id, platform, category
                               ORDER BY loaded_at DESC, revenue DESC NULLS LAST) AS final_place,
         row_number() OVER (PARTITION BY date, country, offer_type, stream, widget_id, platform, category, booked
                            ORDER BY loaded_at DESC, revenue DESC NULLS LAST) AS place
  FROM lines
),
amounts AS (
  SELECT date, lower(stream) AS network, bool_or(booked) AS was_booked,
         coalesce(max(revenue) FILTER (WHERE final_place = 1), 0) AS final,
         coalesce(max(revenue) FILTER (WHERE booked AND place = 1), 0) AS at_close
  FROM ranked GROUP BY date, country, offer_type, stream, widget_id, platform, category
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, network, count(*) AS lines,
       CAST(sum(at_close) AS DECIMAL(29, 4)) AS booked_revenue,
       CAST(sum(CASE WHEN was_booked THEN 0 ELSE final END) AS DECIMAL(29, 4)) AS late_revenue,
       CAST(sum(CASE WHEN was_booked THEN final - at_close ELSE 0 END) AS DECIMAL(29, 4)) AS restated_revenue,
       CAST(sum(final) AS DECIMAL(29, 4)) AS final_revenue
FROM amounts GROUP BY ALL
