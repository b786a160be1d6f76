-- follows steps/window
SELECT * FROM slopes
