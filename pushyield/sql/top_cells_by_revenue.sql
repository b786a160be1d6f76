-- follows steps/window
SELECT market, CAST(rnk AS INTEGER) AS rank, advertiser, age_bucket, platform, revenue, rpm FROM (SELECT *, row_number() OVER (PARTITION BY market ORDER BY revenue DESC NULLS LAST, advertiser ASC NULLS FIRST, age_bucket ASC NULLS FIRST, platform ASC NULLS FIRST) AS rnk FROM cells_rpm) x WHERE rnk <= 10
