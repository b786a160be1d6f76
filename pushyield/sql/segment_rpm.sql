-- follows steps/window
SELECT market, age_bucket, platform, CAST(count(*) AS INTEGER) AS cells, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives, 1000 * CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0) AS rpm, sum(rpm) AS rpm_sum FROM period GROUP BY market, age_bucket, platform
