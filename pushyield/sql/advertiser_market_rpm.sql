-- follows steps/window
SELECT market, advertiser, CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, CAST(sum(receives) AS BIGINT) AS receives, 1000 * CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(receives) AS DOUBLE), 0) AS rpm, CAST(count(*) AS INTEGER) AS cells, CAST(count(*) FILTER (WHERE rpm > 0 AND rpm < 15) AS INTEGER) AS in_band_cells FROM cells_rpm GROUP BY market, advertiser
