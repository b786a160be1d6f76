-- follows steps/window
SELECT * FROM allocation
