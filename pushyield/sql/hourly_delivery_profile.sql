-- follows steps/window
SELECT market, CAST(hour(timeslice - INTERVAL 4 HOUR) AS INTEGER) AS hour, CAST(sum(receives) AS BIGINT) AS receives, CAST(sum(receives) AS DOUBLE) / nullif(CAST(sum(sum(receives)) OVER (PARTITION BY market) AS DOUBLE), 0) AS share FROM del GROUP BY market, hour(timeslice - INTERVAL 4 HOUR)
