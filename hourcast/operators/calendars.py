"""Rule-based shop calendars, calendar parts, indicator columns and calendar checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions import timecols as T

FLAG_COLUMNS = ("const", "k_open", "g_open")
PROMO_COLUMNS = ("si_promo", "pr_promo", "ha_promo")

# Indicator vocabulary: ISO weekday 1..7, month 1..12, hour 0..23.
WEEKDAYS = tuple(range(1, 8))
MONTHS = tuple(range(1, 13))
HOURS = tuple(range(0, 24))
INDICATOR_COLUMNS = (
    [f"wd_{d}" for d in WEEKDAYS] + [f"m_{m}" for m in MONTHS] + [f"h_{h}" for h in HOURS]
)


@dataclass(frozen=True)
class Span:
    """An hourly span, both ends included, as 'yyyy-MM-dd HH:mm:ss' text."""

    start: str
    end: str


# Construction work: Monday to Thursday, 09 to 17, August to November (local time).
CONSTRUCTION_SPAN = Span("2025-01-01 00:00:00", "2025-11-15 00:00:00")
CONSTRUCTION_WEEKDAYS = (1, 4)
CONSTRUCTION_HOURS = (9, 17)
CONSTRUCTION_MONTHS = (8, 11)

# Opening hours (local time): kitchen 07 to 22, counter 10 to 21.
OPEN_HOURS_SPAN = Span("2025-01-01 00:00:00", "2025-12-31 00:00:00")
KITCHEN_HOURS = (7, 22)
COUNTER_HOURS = (10, 21)

# Promotions by ISO week of the UTC time: si 41-51, pr 40-51, ha 44.
PROMO_SPAN = Span("2025-01-01 00:00:00", "2025-12-31 00:00:00")
PROMO_WEEKS = {"si_promo": (41, 51), "pr_promo": (40, 51), "ha_promo": (44, 44)}


def _spread(locations: DataFrame) -> DataFrame:
    # Few shop rows sit in one partition; spread them before each expands into
    # thousands of hours so the generated rows are made by many tasks.
    return locations.select("location").distinct().repartition("location")


def local_hours(locations: DataFrame, span: Span) -> DataFrame:
    """(location, times) for every wall-clock hour of ``span`` (timestamp_ntz)."""
    start = F.to_timestamp_ntz(F.lit(span.start))
    end = F.to_timestamp_ntz(F.lit(span.end))
    seq = F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))
    return _spread(locations).select("location", F.explode(seq).alias("times"))


def utc_hours(locations: DataFrame, span: Span) -> DataFrame:
    """(location, times) for every UTC hour of ``span`` (timestamp)."""
    start = F.to_timestamp(F.lit(span.start))
    end = F.to_timestamp(F.lit(span.end))
    return _spread(locations).select("location", F.explode(T.hour_sequence(start, end)).alias("times"))


def construction_calendar(
    locations: DataFrame,
    span: Span = CONSTRUCTION_SPAN,
    weekdays: tuple[int, int] = CONSTRUCTION_WEEKDAYS,
    hours: tuple[int, int] = CONSTRUCTION_HOURS,
    months: tuple[int, int] = CONSTRUCTION_MONTHS,
) -> DataFrame:
    t = F.col("times")
    const = (
        T.iso_weekday(t).between(*weekdays) & F.hour(t).between(*hours) & F.month(t).between(*months)
    )
    return local_hours(locations, span).withColumn("const", const)


def open_hours_calendar(
    locations: DataFrame,
    span: Span = OPEN_HOURS_SPAN,
    kitchen: tuple[int, int] = KITCHEN_HOURS,
    counter: tuple[int, int] = COUNTER_HOURS,
) -> DataFrame:
    h = F.hour("times")
    return local_hours(locations, span).select(
        "location", "times", h.between(*kitchen).alias("k_open"), h.between(*counter).alias("g_open")
    )


def promo_flags(t: Column, weeks: dict[str, tuple[int, int]] = PROMO_WEEKS) -> list[Column]:
    w = T.iso_week(t)
    return [w.between(lo, hi).alias(name) for name, (lo, hi) in weeks.items()]


def promo_calendar(
    locations: DataFrame, span: Span = PROMO_SPAN, weeks: dict[str, tuple[int, int]] = PROMO_WEEKS
) -> DataFrame:
    return utc_hours(locations, span).select("location", "times", *promo_flags(F.col("times"), weeks))


def open_flags_local(t_utc: Column, kitchen=KITCHEN_HOURS, counter=COUNTER_HOURS) -> list[Column]:
    """Opening flags of a UTC instant, judged by its Helsinki wall-clock hour."""
    h = F.hour(T.utc_to_local(t_utc))
    return [h.between(*kitchen).alias("k_open"), h.between(*counter).alias("g_open")]


def flags_to_int(df: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Boolean flags to 0/1 integers; NULL stays NULL."""
    return df.withColumns({f: F.col(f).cast("int") for f in flags})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return df.dropna(how="any")


def calendar_parts(df: DataFrame, time: str = "times") -> DataFrame:
    t = F.col(time)
    return df.select(
        t,
        F.hour(t).alias("hour"),
        F.month(t).alias("month"),
        T.iso_week(t).alias("iso_week"),
        T.iso_weekday(t).alias("weekday"),
        F.to_date(t).alias("date"),
    )


def indicator_columns(t: Column) -> list[Column]:
    """The 43 UTC weekday, month and hour indicators of ``t`` over a fixed vocabulary."""
    wd, m, h = T.iso_weekday(t), F.month(t), F.hour(t)
    return (
        [(wd == d).cast("int").alias(f"wd_{d}") for d in WEEKDAYS]
        + [(m == v).cast("int").alias(f"m_{v}") for v in MONTHS]
        + [(h == v).cast("int").alias(f"h_{v}") for v in HOURS]
    )


def one_hot_calendar(df: DataFrame, time: str = "times") -> DataFrame:
    return df.select(F.col(time), *indicator_columns(F.col(time)))


def shop_calendar_utc(shop_calendar: DataFrame) -> DataFrame:
    """Shop calendar keyed by the UTC hour its wall clock converts to.

    Repeated rows count once.  Rows in the repeated autumn hour and in the skipped
    spring hour cover no UTC hour, so each UTC hour has at most one row.
    """
    rows = shop_calendar.dropDuplicates(["location", "times"])
    utc = T.local_to_utc("times", ambiguous="null", skipped="null")
    return rows.select("location", utc.alias("times"), *FLAG_COLUMNS).filter(F.col("times").isNotNull())


def calendar_gaps(hourly: DataFrame, shop_calendar: DataFrame, promo_hours: DataFrame) -> DataFrame:
    """Sales hours lacking a shop-calendar or a promotion row."""
    shop = shop_calendar_utc(shop_calendar).select("location", "times", F.lit(True).alias("_shop"))
    promo = promo_hours.select("location", "times").distinct().withColumn("_promo", F.lit(True))
    joined = hourly.select("location", "times").join(shop, ["location", "times"], "left").join(
        promo, ["location", "times"], "left"
    )
    return joined.select(
        "location",
        "times",
        F.col("_shop").isNull().alias("missing_shop"),
        F.col("_promo").isNull().alias("missing_promo"),
    ).filter("missing_shop OR missing_promo")
