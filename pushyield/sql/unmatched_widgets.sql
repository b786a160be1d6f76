-- follows steps/window
SELECT revenuestream, widget_id, count(*) AS rows, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, min(date) AS first_date, max(date) AS last_date, coalesce(bool_or(EXISTS (SELECT 1 FROM widget_buckets w WHERE lower(rtrim(w.widget_id)) = lower(u.widget_id) AND lower(rtrim(w.revenuestream)) IS DISTINCT FROM lower(u.revenuestream))), false) AS known_elsewhere FROM rev u WHERE age_bucket IS NULL GROUP BY revenuestream, widget_id
