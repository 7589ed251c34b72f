-- Raw flights with repeated rows kept once.
SELECT DISTINCT * FROM flights
