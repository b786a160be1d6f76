-- follows steps/legacy
SELECT * FROM period_dd
