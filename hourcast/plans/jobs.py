"""Batch jobs over a folder of landed tables, one function of (spark, data_dir) each.

Every job reads the tables it needs with ``read_table`` and returns a lazy DataFrame;
jobs whose result is a stored table also write it under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators import calendars as C
from hourcast.operators import compare, forest, outages, walk_forward
from hourcast.operators import evaluate as E
from hourcast.operators import features as X
from hourcast.operators import forecast as FC
from hourcast.operators import grid as G
from hourcast.operators import models as M
from hourcast.operators import receipts as R
from hourcast.operators import trends as TR
from hourcast.operators import weather as W
from hourcast.session import materialize, read_small_parts, run_dir, use_utc
from hourcast.sources import tables as S
from hourcast.sources.models_store import load_models, save_models
from hourcast.streaming.trend_upsert import store_fetches


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    read_small_parts(spark)
    return S.read_table(spark, data_dir, name)


# ---------------------------------------------------------------- receipts


def details_rows(spark, data_dir):
    return R.matching_files(_read(spark, data_dir, S.RECEIPTS))


def scan_matching_files(spark, data_dir, pattern: str = R.DEFAULT_FILE_PATTERN):
    return R.matching_files(_read(spark, data_dir, S.RECEIPTS), pattern)


def dedupe_receipts(spark, data_dir):
    return R.dedupe_receipts(details_rows(spark, data_dir))


def fill_sentinel(spark, data_dir):
    return R.fill_sentinel(_read(spark, data_dir, S.RECEIPTS))


def filter_location(spark, data_dir, loc: str = R.DEFAULT_LOCATION_PATTERN):
    return R.filter_location(_read(spark, data_dir, S.RECEIPTS), loc)


def parse_timestamps(spark, data_dir):
    return R.parse_timestamps(_read(spark, data_dir, S.RECEIPTS))


def clean_sales(spark, data_dir):
    return R.clean_sales(R.dedupe_receipts(details_rows(spark, data_dir), with_times=True))


def ingest_receipts(spark, data_dir):
    """Write the clean sale table and its quarantine side output; return the sales."""
    out = run_dir(spark, "ingest_receipts")
    rows = details_rows(spark, data_dir)
    R.quarantine(rows).write.parquet(f"{out}/quarantine")
    return materialize(R.clean_sales(R.dedupe_receipts(rows, with_times=True)), f"{out}/sales")


def receipt_quarantine(spark, data_dir):
    return R.quarantine(details_rows(spark, data_dir))


def order_files(spark, data_dir):
    return R.order_files(details_rows(spark, data_dir))


def split_large_sales(spark, data_dir):
    return R.split_large_sales(clean_sales(spark, data_dir))


def hourly_sales(spark, data_dir, pattern: str = R.DEFAULT_LOCATION_PATTERN):
    return R.hourly_sales(_read(spark, data_dir, S.RECEIPTS), pattern)


def sales_outages(spark, data_dir):
    """Stretches of opening hours without any sale, per shop."""
    return outages.sales_outages(clean_sales(spark, data_dir), _read(spark, data_dir, S.SHOP_CALENDAR))


def dst_lost_sales(spark, data_dir):
    return R.local_time_counts(clean_sales(spark, data_dir))


def daily_sum(spark, data_dir):
    h = hourly_sales(spark, data_dir)
    return h.groupBy("location", T.local_date("times").alias("date")).agg(F.sum("sales").alias("sales"))


def sales_profile_approx(spark, data_dir, accuracy: int = 10000):
    """Approximate median and 90th percentile of hourly units per shop, local weekday
    and local hour.  ``percentile_approx`` keeps a bounded sketch per group."""
    h = hourly_sales(spark, data_dir)
    local = T.utc_to_local("times")
    return h.groupBy(
        "location", T.iso_weekday(local).alias("weekday"), F.hour(local).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.percentile_approx("sales", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("sales", 0.9, accuracy).cast("double").alias("p90"),
    )


# ---------------------------------------------------------------- calendars


def construction_calendar(spark, data_dir):
    return C.construction_calendar(_read(spark, data_dir, S.LOCATIONS))


def open_hours_calendar(spark, data_dir):
    return C.open_hours_calendar(_read(spark, data_dir, S.LOCATIONS))


def promo_calendar(spark, data_dir):
    return C.promo_calendar(_read(spark, data_dir, S.LOCATIONS))


def flags_to_int(spark, data_dir):
    return C.flags_to_int(_read(spark, data_dir, S.SHOP_CALENDAR))


def drop_incomplete(spark, data_dir):
    return C.drop_incomplete(_read(spark, data_dir, S.SHOP_CALENDAR))


def _promo_times(spark, data_dir):
    return _read(spark, data_dir, S.PROMO_HOURS).select("times").distinct()


def calendar_parts(spark, data_dir):
    return C.calendar_parts(_promo_times(spark, data_dir))


def one_hot_calendar(spark, data_dir):
    return C.one_hot_calendar(_promo_times(spark, data_dir))


def utc_to_local(spark, data_dir):
    t = _promo_times(spark, data_dir)
    local = T.utc_to_local("times")
    return t.select(F.col("times").alias("utc_time"), local.alias("local_time"), F.to_date(local).alias("local_date"))


def local_to_utc(spark, data_dir):
    t = _read(spark, data_dir, S.SHOP_CALENDAR).select(F.col("times").alias("local_time")).distinct()
    return t.select("local_time", T.local_to_utc("local_time").alias("utc_time"))


def calendar_gaps(spark, data_dir):
    return C.calendar_gaps(
        hourly_sales(spark, data_dir),
        _read(spark, data_dir, S.SHOP_CALENDAR),
        _read(spark, data_dir, S.PROMO_HOURS),
    )


# ---------------------------------------------------------------- weather


def weather_readings(spark, data_dir):
    return W.weather_observations(_read(spark, data_dir, S.WEATHER_RESPONSES))


def ingest_weather_observations(spark, data_dir):
    """Write the observation table and return it."""
    return materialize(weather_readings(spark, data_dir), run_dir(spark, "weather_observations"))


def chunk_ranges(spark, data_dir, end: str = W.DEFAULT_HISTORY_END, days: int = W.DEFAULT_HISTORY_DAYS):
    return W.chunk_ranges(_read(spark, data_dir, S.LOCATIONS), end, days)


def hourly_mean(spark, data_dir):
    return W.hourly_mean(weather_readings(spark, data_dir))


def weather_coverage(spark, data_dir):
    return W.weather_coverage(weather_readings(spark, data_dir))


def time_span(spark, data_dir):
    return W.time_span(weather_readings(spark, data_dir))


def format_utc(spark, data_dir):
    return W.request_window_text(_read(spark, data_dir, S.WEATHER_RESPONSES))


def lag_features(spark, data_dir):
    return X.station_lags(hourly_mean(spark, data_dir))


def rolling_features(spark, data_dir):
    return X.station_rolling(hourly_mean(spark, data_dir))


# ---------------------------------------------------------------- trends


def ingest_trend_exports(spark, data_dir):
    """Merge all landed fetches into a stored weekly trend table and return it."""
    return store_fetches(spark, _read(spark, data_dir, S.TREND_EXPORTS), run_dir(spark, "trend"))


def trend_revision(spark, data_dir):
    """How much a week's interest changes from one fetch to the next, per keyword."""
    return TR.trend_revision(_read(spark, data_dir, S.TREND_EXPORTS))


def upsample_ffill(spark, data_dir):
    return TR.upsample_ffill(TR.merge_trend_fetches(_read(spark, data_dir, S.TREND_EXPORTS)))


def latest_with_fallback(spark, data_dir):
    return TR.latest_with_fallback(
        _read(spark, data_dir, S.FORECAST_REQUESTS),
        _read(spark, data_dir, S.LOCATIONS),
        _read(spark, data_dir, S.TREND_EXPORTS),
    )


# ---------------------------------------------------------------- grid


def latest_run(spark, data_dir):
    return G.latest_run(_read(spark, data_dir, S.FORECAST_GRID))


def bbox_centre(spark, data_dir):
    return G.bbox_centre(_read(spark, data_dir, S.LOCATIONS))


def grid_lookup(spark, data_dir):
    return G.grid_lookup(_read(spark, data_dir, S.FORECAST_GRID))


def nearest_grid_point(spark, data_dir):
    return G.nearest_grid_point(_read(spark, data_dir, S.LOCATIONS), _read(spark, data_dir, S.FORECAST_GRID))


def weather_forecast_skill(spark, data_dir):
    """Error of every model run at each shop's cell against its station, per lead time."""
    shops, grid = _read(spark, data_dir, S.LOCATIONS), _read(spark, data_dir, S.FORECAST_GRID)
    cells = G.nearest_grid_point(shops, grid).select("location", "ir", "ic").join(
        shops.select("location", "grid_id", "station_id"), "location"
    )
    return E.weather_forecast_skill(G.grid_lookup(grid), cells, W.hourly_mean(weather_readings(spark, data_dir)))


def _point_forecast(spark, data_dir):
    return G.point_forecast(
        _read(spark, data_dir, S.FORECAST_REQUESTS),
        _read(spark, data_dir, S.LOCATIONS),
        _read(spark, data_dir, S.FORECAST_GRID),
    )


def point_forecast(spark, data_dir):
    """Write the point forecast table and return it."""
    return materialize(_point_forecast(spark, data_dir), run_dir(spark, "point_forecast"))


# ---------------------------------------------------------------- training table


def aligned_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    """Aligned hourly sources from the landed tables (keyed by table name)."""
    return X.align_sources(
        R.hourly_sales(t[S.RECEIPTS]),
        t[S.LOCATIONS],
        W.hourly_mean(W.weather_observations(t[S.WEATHER_RESPONSES])),
        TR.upsample_ffill(TR.merge_trend_fetches(t[S.TREND_EXPORTS])),
        t[S.SHOP_CALENDAR],
        t[S.PROMO_HOURS],
    )


TRAINING_INPUTS = (S.RECEIPTS, S.LOCATIONS, S.WEATHER_RESPONSES, S.TREND_EXPORTS, S.SHOP_CALENDAR, S.PROMO_HOURS)


def align_sources(spark, data_dir):
    return aligned_from_tables({n: _read(spark, data_dir, n) for n in TRAINING_INPUTS})


def elapsed_hours(spark, data_dir):
    a = align_sources(spark, data_dir)
    origin = F.min("times").over(X.Window.partitionBy("location"))
    return a.select("location", "times", T.hours_between("times", origin).alias("hours_open"))


def stored_training_table(spark, data_dir) -> DataFrame:
    """Build the training table, indicators included, and write it; returns the
    written table (read back), which later stages of a job share."""
    t = X.training_table(align_sources(spark, data_dir), with_indicators=True)
    return materialize(t, run_dir(spark, "training_table"))


def training_table(spark, data_dir):
    return stored_training_table(spark, data_dir).select(*X.TRAINING_COLUMNS)


def scan_training_table(spark, data_dir):
    return training_table(spark, data_dir).select("location", "times", "sales", "temp_vals", "precip_vals", "trend")


def write_csv(spark, data_dir):
    """Export the written training table as headed CSV, read it back and compare."""
    from hourcast.sources.files import read_training_csv, write_training_csv

    table = stored_training_table(spark, data_dir)
    folder = run_dir(spark, "training_csv")
    write_training_csv(table, folder)
    back = read_training_csv(spark, folder)
    changed = back.exceptAll(table.select(*back.columns)).count() + table.select(*back.columns).exceptAll(back).count()
    if changed:
        raise ValueError(f"{changed} rows of the export in {folder} differ from the table")
    return back.select(*X.TRAINING_COLUMNS)


def positional_slice(spark, data_dir):
    return E.positional_slice(training_table(spark, data_dir)).select("location", "times", "position")


def train_test_split(spark, data_dir, seed: int = M.DEFAULT_SEED, trial: int = M.DEFAULT_TRIAL):
    return M.train_test_split(training_table(spark, data_dir), seed=seed, trial=trial).select(
        "location", "times", "is_test"
    )


# ---------------------------------------------------------------- models


def _ols_predictions(training: DataFrame) -> DataFrame:
    models = M.fit_linear(training, X.MODEL_COLUMNS)
    return M.score_linear(training, models, X.MODEL_COLUMNS).select("location", "times", "sales", "prediction")


def fit_ols(spark, data_dir):
    return _ols_predictions(stored_training_table(spark, data_dir))


def fit_ridge(spark, data_dir, alpha: float = 1.0):
    t = stored_training_table(spark, data_dir)
    models = M.fit_linear(t, X.MODEL_COLUMNS, alpha=alpha)
    return M.score_linear(t, models, X.MODEL_COLUMNS).select("location", "times", "sales", "prediction")


def fit_mean_baseline(spark, data_dir):
    return M.mean_baseline(training_table(spark, data_dir)).select("location", "times", "sales", "prediction")


def fit_sales_model(spark, data_dir):
    """Fit, store the models and write the coefficient table; return the table."""
    t = stored_training_table(spark, data_dir)
    models = M.fit_linear(t, X.MODEL_COLUMNS)
    out = run_dir(spark, "sales_model")
    stored = save_models(models, f"{out}/models", X.MODEL_COLUMNS)
    return materialize(M.coefficient_table(stored, X.MODEL_COLUMNS), f"{out}/coefficients")


def model_store(spark, data_dir):
    """Predictions of the fitted models before saving and after loading them back."""
    t = stored_training_table(spark, data_dir)
    fitted = materialize(M.fit_linear(t, X.MODEL_COLUMNS), run_dir(spark, "fitted_models"))
    path = run_dir(spark, "model_store")
    save_models(fitted, path, X.MODEL_COLUMNS)
    loaded, features = load_models(spark, path)
    before = M.score_linear(t, fitted, X.MODEL_COLUMNS).select(
        "location", "times", F.col("prediction").alias("prediction_saved")
    )
    after = M.score_linear(t, loaded, features).select(
        "location", "times", F.col("prediction").alias("prediction_loaded")
    )
    return before.join(after, ["location", "times"])


def regression_metrics(spark, data_dir):
    return E.regression_metrics(fit_ols(spark, data_dir))


def daily_mae(spark, data_dir):
    return E.daily_mae(fit_ols(spark, data_dir))


def compare_linear_models(spark, data_dir):
    """Mean errors of the linear models over ten splits of the training table."""
    return compare.compare_linear_models(stored_training_table(spark, data_dir), X.MODEL_COLUMNS)


def backtest_daily(spark, data_dir):
    return E.backtest_daily(fit_ols(spark, data_dir))


def walk_forward_backtest(spark, data_dir):
    """Daily forecasts of the past, each from a model fitted on earlier days only."""
    return walk_forward.walk_forward_backtest(stored_training_table(spark, data_dir), X.MODEL_COLUMNS)


def fit_random_forest(spark, data_dir, trees: int = 100):
    """Predictions of a random forest per shop, trained on the train rows, for every row."""
    split = M.train_test_split(training_table(spark, data_dir))
    return forest.forest_predictions(split, X.FEATURE_COLUMNS, trees=trees)


# ---------------------------------------------------------------- forecasts


def time_spine(spark, data_dir):
    return FC.time_spine(_read(spark, data_dir, S.FORECAST_REQUESTS))


def round_to_hour(spark, data_dir):
    r = _read(spark, data_dir, S.FORECAST_REQUESTS)
    return r.select("request_id", T.round_to_hour("requested_at").alias("as_of"))


def future_rows(spark, data_dir):
    r = _read(spark, data_dir, S.FORECAST_REQUESTS)
    return FC.future_rows(FC.time_spine(r), r)


def spine_join_forecast(spark, data_dir):
    r = _read(spark, data_dir, S.FORECAST_REQUESTS)
    return FC.spine_join_forecast(FC.time_spine(r), _point_forecast(spark, data_dir))


def _future_features(spark, data_dir, training: DataFrame, with_indicators: bool) -> DataFrame:
    r = _read(spark, data_dir, S.FORECAST_REQUESTS)
    spine = FC.spine_join_forecast(FC.time_spine(r), _point_forecast(spark, data_dir))
    trend = latest_with_fallback(spark, data_dir)
    # hours_open of the first training row is its distance from the series origin.
    origins = training.groupBy("location").agg(
        F.min_by(
            F.timestamp_micros(F.unix_micros("times") - F.round(F.col("hours_open") * T.HOUR_MICROS).cast("long")),
            "times",
        ).alias("origin")
    )
    return FC.future_features(r, training, spine, trend, origins, with_indicators)


def future_features(spark, data_dir):
    return _future_features(spark, data_dir, training_table(spark, data_dir), False)


def _features_and_models(spark, data_dir, model_path: str | None):
    """Future feature rows, and the models of a store; without a path they are fitted and stored first."""
    t = stored_training_table(spark, data_dir)
    if model_path is None:
        model_path = run_dir(spark, "sales_model")
        save_models(M.fit_linear(t, X.MODEL_COLUMNS), model_path, X.MODEL_COLUMNS)
    return _future_features(spark, data_dir, t.select(*X.TRAINING_COLUMNS), True), *load_models(spark, model_path)


def score_model(spark, data_dir, model_path: str | None = None):
    feats, models, features = _features_and_models(spark, data_dir, model_path)
    return M.score_linear(feats, models, features).select("request_id", "location", "times", "prediction")


def daily_forecast(spark, data_dir, model_path: str | None = None):
    """Write the daily forecast table and return it."""
    d = FC.daily_forecast(score_model(spark, data_dir, model_path))
    return materialize(d, run_dir(spark, "daily_forecast"))


def forecast_explanation(spark, data_dir, model_path: str | None = None):
    """Units that each factor adds to or takes from every daily forecast."""
    return FC.forecast_explanation(*_features_and_models(spark, data_dir, model_path))


def forecast_report(spark, data_dir):
    return FC.forecast_report(daily_forecast(spark, data_dir))


def forecast_vs_actual_daily(spark, data_dir):
    return FC.forecast_vs_actual(daily_forecast(spark, data_dir), daily_sum(spark, data_dir))
