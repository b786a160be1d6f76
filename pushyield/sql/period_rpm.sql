-- follows steps/window
SELECT * FROM period
