-- follows steps/window
SELECT market, advertiser, age_bucket, platform, date, rpm, lag(date) OVER w AS prev_date, lag(rpm) OVER w AS prev_rpm, CAST(date_diff('day', lag(date) OVER w, date) AS INTEGER) AS gap_days, rpm - lag(rpm) OVER w AS change FROM daily WINDOW w AS (PARTITION BY market, advertiser, age_bucket, platform ORDER BY date)
