-- Years with yearly mean temperatures.
SELECT DISTINCT year FROM clean ORDER BY year
