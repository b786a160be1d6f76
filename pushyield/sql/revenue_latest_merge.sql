-- One row per normalized revenue line: its latest load, the largest revenue there (NULL lowest).
SELECT date, country, offer_type, revenuestream, widget_id, platform, category,
       max(revenue) FILTER (WHERE loaded_at = ml) AS revenue, max(loaded_at) AS loaded_at
FROM (SELECT date, upper(rtrim(country)) AS country, lower(rtrim(offer_type)) AS offer_type,
             rtrim(revenuestream) AS revenuestream, rtrim(widget_id) AS widget_id, lower(rtrim(platform)) AS platform,
             lower(rtrim(category)) AS category, revenue, loaded_at,
             max(loaded_at) OVER (PARTITION BY date, upper(rtrim(country)), lower(rtrim(offer_type)),
                                  rtrim(revenuestream), rtrim(widget_id), lower(rtrim(platform)),
                                  lower(rtrim(category))) AS ml
      FROM revenue_daily) x
GROUP BY date, country, offer_type, revenuestream, widget_id, platform, category
