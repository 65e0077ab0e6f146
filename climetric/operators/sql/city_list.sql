-- Cities with yearly mean temperatures.
SELECT DISTINCT city FROM clean ORDER BY city
