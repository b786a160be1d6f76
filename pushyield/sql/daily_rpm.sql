-- follows steps/window
SELECT * FROM daily
