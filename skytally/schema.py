"""Column names, types and report names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 delivered flight columns in their positional order, with their types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("airline", T.StringType()),
    ("flight_number", T.IntegerType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.StringType()),
    ("departure_time", T.StringType()),
    ("departure_delay", T.IntegerType()),
    ("taxi_out", T.IntegerType()),
    ("wheels_off", T.StringType()),
    ("scheduled_time", T.IntegerType()),
    ("elapsed_time", T.IntegerType()),
    ("air_time", T.IntegerType()),
    ("distance", T.IntegerType()),
    ("wheels_on", T.StringType()),
    ("taxi_in", T.IntegerType()),
    ("scheduled_arrival", T.StringType()),
    ("arrival_time", T.StringType()),
    ("arrival_delay", T.IntegerType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.IntegerType()),
    ("security_delay", T.IntegerType()),
    ("airline_delay", T.IntegerType()),
    ("late_aircraft_delay", T.IntegerType()),
    ("weather_delay", T.IntegerType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
INT_COLUMNS: list[str] = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.IntegerType)]
STRING_COLUMNS: list[str] = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.StringType)]

# Columns that must be present for a row to be a usable flight.
REQUIRED_COLUMNS: list[str] = ["year", "month", "day", "day_of_week", "flight_number"]

# Optional integers: a blank value means 0.
OPTIONAL_INT_COLUMNS: list[str] = [c for c in INT_COLUMNS if c not in REQUIRED_COLUMNS]

# Columns added by the landing process.
LOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
LOAD_COLUMNS: list[str] = [name for name, _ in LOAD_FIELDS]
RAW_COLUMNS: list[str] = FLIGHT_COLUMNS + LOAD_COLUMNS

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])
RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FLIGHT_FIELDS + LOAD_FIELDS]
)

# The five delay-cause columns; a cause's reason label is its column name in upper case.
CAUSE_COLUMNS: list[str] = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]

# Natural key of a flight leg, used to merge corrections.
FLIGHT_KEY: list[str] = ["flight_date", "airline", "flight_number", "origin_airport"]

# Report names as they appear in the control table.
TOP_AIRPORTS = "TopAirportsByFlights"
ON_TIME_AIRLINES = "OnTimeAirlines"
TOP_AIRLINES_AND_AIRPORTS = "TopAirlinesAndAirports"
FLIGHTS_BY_DAY_OF_WEEK = "FlightsByDayOfWeek"
DELAY_REASONS = "DelayReasons"
DELAY_PERCENTS = "DelayPercents"
REPORT_NAMES: list[str] = [
    TOP_AIRPORTS,
    ON_TIME_AIRLINES,
    TOP_AIRLINES_AND_AIRPORTS,
    FLIGHTS_BY_DAY_OF_WEEK,
    DELAY_REASONS,
    DELAY_PERCENTS,
]

# Saved additive totals of all reports, in long form.
STATE_KEYS: list[str] = ["airline", "airport", "day", "reason"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType(), False),
        T.StructField("airline", T.StringType(), True),
        T.StructField("airport", T.StringType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("flights", T.LongType(), True),
        T.StructField("minutes", T.LongType(), True),
    ]
)
STATE_COLUMNS: list[str] = STATE_SCHEMA.fieldNames()

# The report control table.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType(), False),
        T.StructField("top", T.IntegerType(), True),
        T.StructField("order", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("date_from", T.DateType(), True),
        T.StructField("date_to", T.DateType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("path_all", T.StringType(), True),
    ]
)
STORE_COLUMNS: list[str] = STORE_SCHEMA.fieldNames()

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType(), False), T.StructField("path", T.StringType(), False)]
)

AIRLINE_SCHEMA = T.StructType(
    [T.StructField("iata_code", T.StringType(), True), T.StructField("airline", T.StringType(), True)]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("airport", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

# The datasets the reporting job needs from its manifest.
REQUIRED_DATASETS: list[str] = ["airlines", "airports", "flights"]
