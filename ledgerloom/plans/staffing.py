"""Forecast of customer visits per store and hour, for staff planning.

A store's visits in an hour are forecast from their daily mean, which may be adjusted
to the day of the week and to the store's latest trend. Which adjustments help is not
assumed: each combination forecasts the last two weeks before the forecast from the days
before them, and the one that comes closest is used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import read_table, stage

#: Days that are forecast, and that the adjustments are tried out on.
HORIZON = 14
#: Days that make up the latest trend.
RECENT = 28
#: Adjustments tried: by day of the week, by trend.
MODELS = ((False, False), (True, False), (False, True), (True, True))

_HOUR = ["store_location", "sale_hour"]


def hourly_footfall(lines: DataFrame) -> DataFrame:
    """Customer visits per store, date and hour; lines sent twice belong to the same visit."""
    return lines.groupBy("store_location", F.to_date("sold_at").alias("sale_date"), F.hour("sold_at").alias("sale_hour")).agg(
        F.count_distinct("transaction_id").alias("footfall"))


def _days(start: date, end: date) -> list[date]:
    return [start + timedelta(i) for i in range((end - start).days)]


def _in_range(start: date, end: date) -> Column:
    return (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))


def _forecasts(visits: DataFrame, first: date, start: date) -> DataFrame:
    """What each model expects for every store, hour and date from ``start``, using earlier dates only.

    Days without a sale count as 0 in every mean.
    """
    known = visits.where(_in_range(first, start))
    days = _days(first, start)
    recent = days[-RECENT:]
    on_weekday = [sum(day.isoweekday() % 7 == n for day in days) for n in range(7)]
    levels = known.groupBy(*_HOUR).agg((F.sum("footfall") / len(days)).alias("_level"))
    # A store's mean visits per weekday and lately, next to its mean on all days.
    stores = known.groupBy("store_location").agg(
        (F.sum("footfall") / len(days)).alias("_all"),
        (F.sum(F.when(F.col("sale_date") >= F.lit(recent[0]), F.col("footfall")).otherwise(0)) / len(recent)).alias("_recent"),
        F.array(*[F.sum(F.when(F.dayofweek("sale_date") == n + 1, F.col("footfall")).otherwise(0)) / count if count else F.lit(None)
                  for n, count in enumerate(on_weekday)]).alias("_weekdays"))
    ahead = F.explode(F.array(*map(F.lit, _days(start, start + timedelta(HORIZON)))))
    rows = levels.join(stores, "store_location").withColumn("sale_date", ahead)
    weekday = F.coalesce(F.get("_weekdays", F.dayofweek("sale_date") - 1) / F.col("_all"), F.lit(1.0))
    trend = F.col("_recent") / F.col("_all")
    expected = [F.col("_level") * (weekday if w else 1) * (trend if t else 1) for w, t in MODELS]
    return rows.select("store_location", "sale_date", "sale_hour", F.array(*expected).alias("_expected"))


def staffing_forecast(lines: DataFrame, from_date: date) -> DataFrame:
    """Expected visits per store and hour for the two weeks from ``from_date``.

    Only lines sold before ``from_date`` are used, so later ones change nothing. Every
    store and hour that had a sale gets a row per day. With less than four weeks of sales the
    plain mean is used; without any sale the result is empty.
    """
    past = lines.where(F.col("sold_at") < F.lit(from_date).cast("timestamp_ntz"))
    # One row per store, day and hour from here on.
    visits = stage(hourly_footfall(past), "visits")
    first = visits.agg(F.min("sale_date")).first()[0] or from_date - timedelta(1)
    best = 0
    tried = from_date - timedelta(HORIZON)
    if (from_date - first).days >= 2 * HORIZON:
        truth = visits.where(_in_range(tried, from_date))
        compared = _forecasts(visits, first, tried).join(truth, [*_HOUR, "sale_date"], "left")
        error = lambda i: F.sum(F.pow(F.col("_expected")[i] - F.coalesce("footfall", F.lit(0)), 2))
        errors = compared.agg(*map(error, range(len(MODELS)))).first()
        best = min(range(len(MODELS)), key=lambda i: (errors[i] is None, errors[i]))
    return _forecasts(visits, first, from_date).select(
        "store_location", "sale_date", "sale_hour", F.col("_expected")[best].alias("expected_footfall"))


def staffing_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The forecast from 17 June 2023."""
    return staffing_forecast(read_table(spark, root, "pos_sales"), date(2023, 6, 17))
