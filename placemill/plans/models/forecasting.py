"""Week-ahead forecasting of hourly search volume."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    hour,
    lit,
    pmod,
    when,
)

from placemill.functions.clock import (
    to_calendar_date,
    hour_start,
    add_interval,
    timestamp_ntz_literal,
)
from placemill.sources.scratch import materialize

_SCHEMA = "hour_start timestamp_ntz, actual_requests bigint, forecast_requests double"
_HOURS_PER_WEEK = 7 * 24
# Smoothing prior: a weekday or hour-of-week factor gets half weight at about this many requests.
_PRIOR_REQUESTS = 100


def forecast_last_week(requests: DataFrame) -> DataFrame:
    """Return actual and forecast hourly requests for the last seven days, fitted on earlier data.

    The forecast is the mean volume for the hour of day, scaled by a weekday factor and then an
    hour-of-week factor. Each factor is shrunk towards 1 when it is based on few requests.
    """
    spark = requests.sparkSession
    hourly = requests.groupBy(hour_start("requested_at").alias("hour_start"))
    hourly = materialize(hourly.agg(count_distinct("request_id").alias("requests")))
    day = to_calendar_date("hour_start")
    first_day, last_day = hourly.agg(F.min(day), F.max(day)).first()
    if last_day is None:
        return spark.createDataFrame([], _SCHEMA)
    forecast_start = last_day - timedelta(days=6)
    history_days = max((forecast_start - first_day).days, 0)

    hour_offset = datediff(day, lit(forecast_start)) * 24 + hour("hour_start")
    by_hour_of_week = hourly.groupBy(
        pmod(hour_offset, lit(_HOURS_PER_WEEK)).alias("id")
    ).agg(
        F.sum(when(hour_offset < 0, col("requests"))).alias("seen"),
        F.sum(when(hour_offset >= 0, col("requests"))).alias("actual_requests"),
    )
    forecast = (
        spark.range(_HOURS_PER_WEEK, numPartitions=1)
        .join(by_hour_of_week, "id", "left")
        .fillna(0)
        .selectExpr("*", "id div 24 as day", "pmod(id, 24) as hour")
        .withColumn("occurrences", expr(f"({history_days} + day) div 7"))
        .withColumn(
            "rate",
            F.sum("seen").over(Window.partitionBy("hour")) / max(history_days, 1),
        )
    )
    for window in (Window.partitionBy("day"), Window.partitionBy("day", "hour")):
        observed = F.sum("seen").over(window) + _PRIOR_REQUESTS
        expected = F.sum(expr("rate * occurrences")).over(window) + _PRIOR_REQUESTS
        forecast = forecast.withColumn("rate", col("rate") * observed / expected)
    return forecast.select(
        add_interval(
            timestamp_ntz_literal(datetime.combine(forecast_start, time())),
            col("id"),
            "HOUR",
        ).alias("hour_start"),
        "actual_requests",
        col("rate").alias("forecast_requests"),
    )
