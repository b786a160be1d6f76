-- follows steps/legacy
SELECT * FROM daily_pooled
