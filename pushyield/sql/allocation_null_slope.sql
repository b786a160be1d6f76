-- follows steps/window
SELECT * FROM allocation_ns
