"""Daily mean departure delay forecast per airport.

A weekday-seasonal forecast built entirely from aggregates: a
flight-weighted level over the airport's last year plus a weekday effect
shrunk towards zero when that weekday has few flights.  Flights are first
reduced to one row per airport and day, so the per-airport work is bounded
by the number of days, not flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import code, iso_weekday


def daily_delay(valid: DataFrame) -> DataFrame:
    """Departure delay totals per airport and day over flights with a known delay."""
    return (
        valid.where(F.col("departure_delay").isNotNull())
        .groupBy(code("origin_airport").alias("airport"), "flight_date")
        .agg(
            F.sum(F.col("departure_delay").cast("long")).alias("delay_sum"),
            F.count(F.lit(1)).alias("flights"),
        )
        .withColumn("mean_delay", F.col("delay_sum") / F.col("flights"))
    )


def forecast_daily_delay(
    valid: DataFrame, horizon_days: int = 28, weeks: int = 52, prior_flights: float = 200.0
) -> DataFrame:
    """Forecast of each airport's daily mean departure delay for `horizon_days` after its last day."""
    return forecast_from_daily(daily_delay(valid), horizon_days, weeks, prior_flights)


def forecast_from_daily(
    daily: DataFrame, horizon_days: int = 28, weeks: int = 52, prior_flights: float = 200.0
) -> DataFrame:
    """The forecast from (airport, flight_date, delay_sum, flights) rows.

    level: the flight-weighted mean delay of the airport's last `weeks`
    weeks.  weekday effect: that weekday's flight-weighted mean minus the
    level, shrunk towards 0 by n / (n + prior_flights) for n flights on that
    weekday, so thin weekdays lean on the level.
    """
    last = daily.groupBy("airport").agg(F.max("flight_date").alias("last_date"))
    recent = daily.join(last, "airport").where(
        F.col("flight_date") > F.date_sub(F.col("last_date"), 7 * weeks)
    )
    level = recent.groupBy("airport").agg(
        (F.sum("delay_sum") / F.sum("flights")).alias("level"),
        F.count(F.lit(1)).alias("history_days"),
    )
    by_weekday = recent.groupBy("airport", iso_weekday(F.col("flight_date")).alias("weekday")).agg(
        F.sum("delay_sum").alias("wd_sum"), F.sum("flights").alias("wd_flights")
    )
    days = last.select(
        "airport",
        "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"),
    ).withColumn("forecast_date", F.date_add(F.col("last_date"), F.col("horizon_day")))
    days = days.withColumn("weekday", iso_weekday(F.col("forecast_date")))
    j = days.join(level, "airport").join(by_weekday, ["airport", "weekday"], "left")
    n = F.coalesce(F.col("wd_flights"), F.lit(0))
    effect = F.coalesce(F.col("wd_sum") / F.col("wd_flights") - F.col("level"), F.lit(0.0))
    shrunk = effect * n / (n + F.lit(prior_flights))
    return j.select(
        "airport",
        "forecast_date",
        "horizon_day",
        (F.col("level") + shrunk).alias("forecast_mean_delay"),
        "history_days",
    )


def backtest(valid: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Forecast error per airport on its last `holdout_days`, forecast from the days before.

    Also reports the error of a flat forecast (the mean of the airport's
    daily means over all earlier days) so the forecast can be judged
    against it.
    """
    daily = daily_delay(valid)
    last = daily.groupBy("airport").agg(F.max("flight_date").alias("last_date"))
    cut = daily.join(last, "airport")
    boundary = F.date_sub(F.col("last_date"), holdout_days)
    history = cut.where(F.col("flight_date") <= boundary).drop("last_date")
    actual = cut.where(F.col("flight_date") > boundary).select(
        "airport", F.col("flight_date").alias("forecast_date"), F.col("mean_delay").alias("actual")
    )
    fc = forecast_from_daily(history, horizon_days=holdout_days)
    flat = history.groupBy("airport").agg(F.avg("mean_delay").alias("flat"))
    scored = fc.join(actual, ["airport", "forecast_date"]).join(flat, "airport")
    return scored.groupBy("airport").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("forecast_mean_delay") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae"),
    )
