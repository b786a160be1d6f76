-- follows steps/window
SELECT market, age_bucket, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives, 1000 * CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0) AS rpm FROM cells_rpm GROUP BY market, age_bucket
