-- follows steps/window with loaded=2024-03-25T06:00:00
SELECT * FROM period
