"""Aligned hourly sources and the per-shop training feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators.calendars import FLAG_COLUMNS, INDICATOR_COLUMNS, PROMO_COLUMNS, indicator_columns, shop_calendar_utc

LAGS = (1, 4, 8, 24, 168)
WARM_UP_ROWS = max(LAGS)

ALIGNED_COLUMNS = [
    "location", "times", "sales", "temp_vals", "precip_vals", "trend",
    "const", "si_promo", "pr_promo", "ha_promo", "k_open", "g_open",
]


def lag_names(i: int) -> list[str]:
    return [f"temp_roll{i}", f"rain_roll{i}", f"temp_lag{i}", f"rain_lag{i}"]


WEATHER_FEATURES = [name for i in LAGS for name in lag_names(i)]
FEATURE_COLUMNS = [
    "temp_vals", "precip_vals", "trend", "const", "si_promo", "pr_promo", "ha_promo",
    "k_open", "g_open", "hours_open", *WEATHER_FEATURES,
]
TRAINING_COLUMNS = ["location", "times", "sales", *FEATURE_COLUMNS]
#: What the linear models see: without the indicators they would not know the hour of day.
MODEL_COLUMNS = [*FEATURE_COLUMNS, *INDICATOR_COLUMNS]


def align_sources(
    hourly: DataFrame,
    locations: DataFrame,
    weather_hourly: DataFrame,
    trend_hourly: DataFrame,
    shop_calendar: DataFrame,
    promo_hours: DataFrame,
) -> DataFrame:
    """Each shop's hourly sales with its station's weather, its keyword's trend, its
    calendar flags and promotions; hours missing any source or value are dropped.

    The calendar and promotion joins share the (location, times) partitioning of the
    sales; weather and trend are keyed by station and keyword, which many shops share.
    """
    shops = locations.select("location", "station_id", "keyword").filter(
        F.col("station_id").isNotNull() & F.col("keyword").isNotNull()
    )
    calendar = shop_calendar_utc(shop_calendar)
    promos = promo_hours.dropDuplicates(["location", "times"]).select("location", "times", *PROMO_COLUMNS)
    aligned = (
        hourly.join(shops, "location")
        .join(calendar, ["location", "times"])
        .join(promos, ["location", "times"])
        .join(weather_hourly.select("station_id", "times", "temp_vals", "precip_vals"), ["station_id", "times"])
        .join(trend_hourly.select("keyword", "times", "trend"), ["keyword", "times"])
    )
    flags = {f: F.col(f).cast("int") for f in (*FLAG_COLUMNS, *PROMO_COLUMNS)}
    return aligned.withColumns(flags).select(*ALIGNED_COLUMNS).dropna(how="any")


def series_window(keys: list[str], order: list[Column | str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def weather_lag_columns(w: Window, temp: str = "temp_vals", rain: str = "precip_vals") -> dict[str, Column]:
    """Lags i rows back and means of the i rows before, for i in 1, 4, 8, 24, 168.

    A mean is NULL unless all i earlier rows exist.  Every expression uses the same
    partitioning and order, so Spark evaluates them in one window pass.
    """
    cols: dict[str, Column] = {}
    for i in LAGS:
        frame = w.rowsBetween(-i, -1)
        full = F.count(F.lit(1)).over(frame) == i
        cols[f"temp_roll{i}"] = F.when(full, F.avg(temp).over(frame))
        cols[f"rain_roll{i}"] = F.when(full, F.avg(rain).over(frame))
        cols[f"temp_lag{i}"] = F.lag(temp, i).over(w)
        cols[f"rain_lag{i}"] = F.lag(rain, i).over(w)
    return cols


def station_lags(weather_hourly: DataFrame) -> DataFrame:
    rows = weather_hourly.filter(F.col("temp_vals").isNotNull() & F.col("precip_vals").isNotNull())
    w = series_window(["station_id"], ["times"])
    cols = weather_lag_columns(w)
    lags = {k: v for k, v in cols.items() if "_lag" in k}
    ordered = [n for i in LAGS for n in (f"temp_lag{i}", f"rain_lag{i}")]
    return rows.select("station_id", "times", "temp_vals", "precip_vals", *[lags[n].alias(n) for n in ordered])


def station_rolling(weather_hourly: DataFrame) -> DataFrame:
    rows = weather_hourly.filter(F.col("temp_vals").isNotNull() & F.col("precip_vals").isNotNull())
    w = series_window(["station_id"], ["times"])
    cols = weather_lag_columns(w)
    ordered = [n for i in LAGS for n in (f"temp_roll{i}", f"rain_roll{i}")]
    return rows.select("station_id", "times", *[cols[n].alias(n) for n in ordered])


def training_table(aligned: DataFrame, with_indicators: bool = False) -> DataFrame:
    """Aligned rows plus elapsed hours, weather lags and rolling means per shop.

    The first 168 rows of each shop lack a full week of earlier rows and are dropped.
    All window expressions share one partitioning by shop and one order by time; a
    shop's series is bounded by the hours it covers, not by how many receipts it has.
    """
    w = series_window(["location"], ["times"])
    whole = Window.partitionBy("location")
    cols = {
        "hours_open": T.hours_between("times", F.min("times").over(whole)),
        **weather_lag_columns(w),
        "_rn": F.row_number().over(w),
    }
    out = aligned.withColumns(cols).filter(F.col("_rn") > WARM_UP_ROWS).drop("_rn")
    extra = indicator_columns(F.col("times")) if with_indicators else []
    return out.select(*TRAINING_COLUMNS, *extra)
