-- The newest version of each flight leg.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), k AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_date, coalesce(airline, ''), flight_number, coalesce(origin_airport, '')
    ORDER BY loaded_at DESC, source_file DESC, year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
      day_of_week DESC NULLS LAST, airline DESC NULLS LAST, flight_number DESC NULLS LAST, tail_number DESC NULLS LAST,
      origin_airport DESC NULLS LAST, destination_airport DESC NULLS LAST, scheduled_departure DESC NULLS LAST,
      departure_time DESC NULLS LAST, departure_delay DESC NULLS LAST, taxi_out DESC NULLS LAST, wheels_off DESC NULLS LAST,
      scheduled_time DESC NULLS LAST, elapsed_time DESC NULLS LAST, air_time DESC NULLS LAST, distance DESC NULLS LAST,
      wheels_on DESC NULLS LAST, taxi_in DESC NULLS LAST, scheduled_arrival DESC NULLS LAST, arrival_time DESC NULLS LAST,
      arrival_delay DESC NULLS LAST, diverted DESC NULLS LAST, cancelled DESC NULLS LAST, cancellation_reason DESC NULLS LAST,
      air_system_delay DESC NULLS LAST, security_delay DESC NULLS LAST, airline_delay DESC NULLS LAST,
      late_aircraft_delay DESC NULLS LAST, weather_delay DESC NULLS LAST) AS rn
  FROM v
)
SELECT * EXCLUDE (rn) FROM k WHERE rn = 1
