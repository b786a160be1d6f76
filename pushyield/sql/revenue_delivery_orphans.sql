-- follows steps/window
SELECT market, advertiser, age_bucket, platform, CASE WHEN has_revenue THEN 'revenue_only' ELSE 'delivery_only' END AS side, revenue, receives FROM cells WHERE has_revenue <> has_delivery
