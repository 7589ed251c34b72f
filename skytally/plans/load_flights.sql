-- The clean flight table: valid rows, blanks filled, flight_date added.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT year, month, day, day_of_week, coalesce(airline, '') AS airline, flight_number, coalesce(tail_number, '') AS tail_number,
       coalesce(origin_airport, '') AS origin_airport, coalesce(destination_airport, '') AS destination_airport,
       coalesce(scheduled_departure, '') AS scheduled_departure, coalesce(departure_time, '') AS departure_time,
       coalesce(departure_delay, 0) AS departure_delay, coalesce(taxi_out, 0) AS taxi_out, coalesce(wheels_off, '') AS wheels_off,
       coalesce(scheduled_time, 0) AS scheduled_time, coalesce(elapsed_time, 0) AS elapsed_time, coalesce(air_time, 0) AS air_time,
       coalesce(distance, 0) AS distance, coalesce(wheels_on, '') AS wheels_on, coalesce(taxi_in, 0) AS taxi_in,
       coalesce(scheduled_arrival, '') AS scheduled_arrival, coalesce(arrival_time, '') AS arrival_time,
       coalesce(arrival_delay, 0) AS arrival_delay, coalesce(diverted, 0) AS diverted, coalesce(cancelled, 0) AS cancelled,
       coalesce(cancellation_reason, '') AS cancellation_reason, coalesce(air_system_delay, 0) AS air_system_delay,
       coalesce(security_delay, 0) AS security_delay, coalesce(airline_delay, 0) AS airline_delay,
       coalesce(late_aircraft_delay, 0) AS late_aircraft_delay, coalesce(weather_delay, 0) AS weather_delay, flight_date
FROM v
