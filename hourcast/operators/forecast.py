"""Forecast requests: horizons, future feature rows, daily forecasts and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators.calendars import indicator_columns, open_flags_local, promo_flags
from hourcast.operators.features import FEATURE_COLUMNS, WARM_UP_ROWS, WEATHER_FEATURES, weather_lag_columns

#: Features behind each factor of a forecast; the calendar indicators are the rest.
FACTORS = {
    "weather": ["temp_vals", "precip_vals", *WEATHER_FEATURES],
    "trend": ["trend"],
    "construction": ["const"],
    "promotion": ["si_promo", "pr_promo", "ha_promo"],
    "opening": ["k_open", "g_open"],
    "growth": ["hours_open"],
}


def time_spine(requests: DataFrame) -> DataFrame:
    """Hourly horizon per request: as_of (rounded request time) to as_of + 24·days h."""
    as_of = T.round_to_hour("requested_at")
    end = as_of + F.make_dt_interval(hours=F.col("horizon_days") * 24)
    return requests.select("request_id", F.explode(T.hour_sequence(as_of, end)).alias("times"))


def future_rows(spine: DataFrame, requests: DataFrame) -> DataFrame:
    req = requests.select("request_id", "requested_at")
    return spine.join(req, "request_id").filter(F.col("times") > F.col("requested_at")).select("request_id", "times")


def spine_join_forecast(spine: DataFrame, point: DataFrame) -> DataFrame:
    """Horizon hours that the point forecast covers with both values present."""
    p = point.select("request_id", "times", "temp_vals", "precip_vals").filter(
        F.col("temp_vals").isNotNull() & F.col("precip_vals").isNotNull()
    )
    return spine.join(p, ["request_id", "times"])


def recent_history(requests: DataFrame, training: DataFrame, rows: int = WARM_UP_ROWS) -> DataFrame:
    """The last ``rows`` training rows at or before each request time.

    Training rows get a position per shop; the position of each request's last row
    comes from an as-of pass over the shop's series.  Training rows are whole hours, so the
    pass takes each hour with requests once and is bounded by the shop's hours, not by its
    requests.  Each request then expands to its ``rows`` positions and meets the history
    by an equi-join on (location, position), so a busy shop never forms a many-to-many
    range join.
    """
    pos_w = Window.partitionBy("location").orderBy("times")
    hist = training.select("location", "times", "temp_vals", "precip_vals").withColumn(
        "position", F.row_number().over(pos_w)
    )
    req = requests.select("request_id", "location", F.date_trunc("hour", "requested_at").alias("hour"))
    marks = hist.select("location", "times", "position", F.lit(0).alias("_o"))
    asks = req.select("location", F.col("hour").alias("times")).distinct().select(
        "location", "times", F.lit(None).cast("int").alias("position"), F.lit(1).alias("_o")
    )
    w = Window.partitionBy("location").orderBy("times", "_o").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        marks.unionByName(asks)
        .withColumn("_last", F.last("position", ignorenulls=True).over(w))
        .filter(F.col("_o") == 1)
        .filter(F.col("_last").isNotNull())
        .select("location", F.col("times").alias("hour"), "_last")
    )
    wanted = req.join(last, ["location", "hour"]).select(
        "request_id",
        "location",
        F.explode(F.sequence(F.greatest(F.col("_last") - rows + 1, F.lit(1)), F.col("_last"))).alias("position"),
    )
    return wanted.join(hist, ["location", "position"]).select("request_id", "location", "times", "temp_vals", "precip_vals")


def future_features(
    requests: DataFrame,
    training: DataFrame,
    spine_forecast: DataFrame,
    request_trend: DataFrame,
    origins: DataFrame,
    with_indicators: bool = False,
) -> DataFrame:
    """Model features for each request's future hours.

    Recent history and the point forecast are stacked per request, history first;
    lags and rolling means run over the stacked rows.  Calendar flags follow the
    training rules (promotions by UTC ISO week, opening hours by Helsinki hour) and
    construction is 0.  Only future rows after the request time with every feature
    present are returned.
    """
    req = requests.join(training.select("location").distinct(), "location").select(
        "request_id", "location", "requested_at"
    )
    hist = recent_history(req, training).withColumn("_future", F.lit(False))
    fut = spine_forecast.join(req.select("request_id", "location"), "request_id").select(
        "request_id", "location", "times", "temp_vals", "precip_vals", F.lit(True).alias("_future")
    )
    stacked = hist.unionByName(fut)
    w = Window.partitionBy("request_id").orderBy(F.col("_future"), F.col("times"))
    t = F.col("times")
    feats = (
        stacked.withColumns(weather_lag_columns(w))
        .join(request_trend.select("request_id", "trend"), "request_id", "left")
        .join(origins, "location", "left")
        .join(req.select("request_id", "requested_at"), "request_id")
        .filter(F.col("_future") & (t > F.col("requested_at")))
    )
    out = feats.select(
        "request_id",
        "location",
        "times",
        "temp_vals",
        "precip_vals",
        "trend",
        F.lit(0).alias("const"),
        *[c.cast("int") for c in promo_flags(t)],
        *[c.cast("int") for c in open_flags_local(t)],
        T.hours_between(t, F.col("origin")).alias("hours_open"),
        *FEATURE_COLUMNS[10:],
    ).dropna(how="any", subset=FEATURE_COLUMNS)
    extra = indicator_columns(F.col("times")) if with_indicators else []
    return out.select("request_id", "location", "times", *FEATURE_COLUMNS, *extra)


def daily_forecast(scored: DataFrame) -> DataFrame:
    """Predictions summed per request and Helsinki date; each request's last date is
    dropped, its first kept even when partial."""
    d = scored.groupBy("request_id", "location", T.local_date("times").alias("date")).agg(
        F.sum("prediction").alias("preds")
    )
    return _without_last_date(d)


def _without_last_date(daily: DataFrame) -> DataFrame:
    last = F.max("date").over(Window.partitionBy("request_id"))
    return daily.withColumn("_last", last).filter(F.col("date") < F.col("_last")).drop("_last")


def forecast_explanation(future: DataFrame, models: DataFrame, features: list[str]) -> DataFrame:
    """What each factor adds to or takes from a daily forecast, in units.

    In an hour a feature adds its coefficient times its distance from the mean of the training
    rows, which the model table keeps.  ``average`` stands for the mean hourly sales.  The eight
    ``units`` of a request and date add up to its daily forecast.
    """
    adds = lambda f: F.col("coef")[features.index(f)] * (F.col(f) - F.col("means")[features.index(f)])
    grouped = {f for named in FACTORS.values() for f in named}
    parts = FACTORS | {"calendar": [f for f in features if f not in grouped]}
    hourly = future.join(models.select("location", "coef", "means"), "location")
    daily = hourly.groupBy("request_id", "location", T.local_date("times").alias("date")).agg(
        F.sum(F.col("means")[len(features)]).alias("average"), *[F.sum(reduce(Column.__add__, map(adds, fs))).alias(name) for name, fs in parts.items()]
    )
    keys = ["request_id", "location", "date"]
    return _without_last_date(daily).unpivot(keys, ["average", *parts], "factor", "units")


def forecast_report(daily: DataFrame) -> DataFrame:
    """One text per request: 'YYYY-MM-DD: value' lines in date order."""
    line = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(": "), F.round("preds", 2).cast("string"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("date"), line.alias("line"))))
    return daily.groupBy("request_id").agg(
        F.array_join(F.transform(lines, lambda s: s["line"]), "\n").alias("report")
    )


def forecast_vs_actual(daily: DataFrame, daily_sales: DataFrame) -> DataFrame:
    j = daily.join(daily_sales.select("location", "date", F.col("sales").alias("actual")), ["location", "date"], "left")
    return j.select(
        "request_id",
        "location",
        "date",
        F.col("preds").alias("predicted"),
        "actual",
        F.abs(F.col("preds") - F.col("actual")).alias("abs_error"),
    )
