"""Weather-model grids: newest runs, cell lookup, nearest cells and point forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import timecols as T
from hourcast.operators.asof import latest_not_after, series_by_time

# Level and parameter names of the two grid fields a forecast needs.
TEMPERATURE_FIELD = (2, "2 metre temperature")
RAIN_FIELD = (10, "surface precipitation amount, rain, convective")
FORECAST_HOURS = 120
# Cells along each side of a tile.
TILE_CELLS = 32


def latest_run(grid: DataFrame) -> DataFrame:
    """Rows of the newest run of each grid, as a whole.

    The per-grid maximum is one row per grid; the semi join keeps the scan columnar.
    """
    newest = grid.groupBy("grid_id").agg(F.max("run").alias("run"))
    return grid.join(newest, ["grid_id", "run"], "left_semi")


def bbox_centre(locations: DataFrame) -> DataFrame:
    """Centre of 'lon0,lat0,lon1,lat1'; NULL unless exactly four numbers."""
    parts = F.split(F.col("bbox"), ",")
    num = [F.trim(F.get(parts, i)).try_cast("double") for i in range(4)]
    ok = (F.size(parts) == 4) & num[0].isNotNull() & num[1].isNotNull() & num[2].isNotNull() & num[3].isNotNull()
    return locations.select(
        "location",
        F.when(ok, (num[0] + num[2]) / 2).alias("lon_c"),
        F.when(ok, (num[1] + num[3]) / 2).alias("lat_c"),
    )


def grid_lookup(grid: DataFrame) -> DataFrame:
    """Temperature (kelvin) and rain per grid, run, valid time and cell.

    Only the two needed fields are scanned (both filters are pushed to Parquet); the
    pivot is a conditional ``max`` in one aggregate.
    """
    (tl, tp), (rl, rp) = TEMPERATURE_FIELD, RAIN_FIELD
    is_t = (F.col("level") == tl) & (F.col("parameter") == tp)
    is_r = (F.col("level") == rl) & (F.col("parameter") == rp)
    return (
        grid.filter(is_t | is_r)
        .groupBy("grid_id", "run", "times", "ir", "ic")
        .agg(
            F.max(F.when(is_t, F.col("value"))).alias("temp_k"),
            F.max(F.when(is_r, F.col("value"))).alias("precip"),
        )
    )


def nearest_grid_point(locations: DataFrame, grid: DataFrame) -> DataFrame:
    """Per shop, the grid cell closest to its box centre in plain degrees.

    Ties go to the smaller (ir, ic): the minimum of a struct compares field by field.
    Cells are grouped into tiles.  The nearest cell is no farther than the far corner of any
    tile, so a shop meets only the cells of tiles that begin within the least such distance.
    """
    centres = bbox_centre(locations).join(locations.select("location", "grid_id"), "location").filter(
        F.col("lat_c").isNotNull() & F.col("grid_id").isNotNull()
    )
    tile = [F.floor(F.col(c) / TILE_CELLS).alias(f"tile_{c}") for c in ("ir", "ic")]
    cells = grid.where("lat is not null and lon is not null").select("grid_id", "ir", "ic", "lat", "lon", *tile).distinct()
    edges = [f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lon") for f in (F.min, F.max)]
    boxes = cells.groupBy("grid_id", "tile_ir", "tile_ic").agg(*edges)
    boxes = boxes.groupBy("grid_id").agg(F.collect_list(F.struct(*[c for c in boxes.columns if c != "grid_id"])).alias("boxes"))

    def gap(b, c):
        return F.greatest(b[f"min_{c}"] - F.col(f"{c}_c"), F.col(f"{c}_c") - b[f"max_{c}"], F.lit(0.0)) ** 2

    def reach(b, c):
        return F.greatest(F.abs(b[f"min_{c}"] - F.col(f"{c}_c")), F.abs(b[f"max_{c}"] - F.col(f"{c}_c"))) ** 2

    least = F.array_min(F.transform("boxes", lambda b: reach(b, "lat") + reach(b, "lon")))
    near = centres.join(boxes, "grid_id").withColumn("least", least)
    near = near.withColumn("b", F.explode(F.filter("boxes", lambda b: gap(b, "lat") + gap(b, "lon") <= F.col("least"))))
    near = near.select("location", "grid_id", "lat_c", "lon_c", "b.tile_ir", "b.tile_ic")
    d2 = (F.col("lat") - F.col("lat_c")) ** 2 + (F.col("lon") - F.col("lon_c")) ** 2
    best = (
        near.join(cells, ["grid_id", "tile_ir", "tile_ic"])
        .groupBy("location", "grid_id")
        .agg(F.min(F.struct(d2.alias("dist2"), "ir", "ic", "lat", "lon")).alias("b"))
    )
    return best.select("location", "grid_id", "b.ir", "b.ic", "b.lat", "b.lon", "b.dist2")


def point_forecast(
    requests: DataFrame, locations: DataFrame, grid: DataFrame, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Hourly temperature (°C) and rain at each request's shop from the newest run.

    The run is the newest of the shop's grid not after the request; its valid times in
    [requested_at, requested_at + hours] at the chosen cell are kept.  The raw grid is
    first cut to the requested (grid, run, cell) keys, so the pivot touches only them.
    """
    cell = nearest_grid_point(locations, grid)
    req = requests.join(cell, "location").select("request_id", "location", "requested_at", "grid_id", "ir", "ic")
    runs = series_by_time(grid.select("grid_id", "run").distinct(), "grid_id", "run", "run", "runs")
    wanted = req.join(runs, "grid_id").withColumn("run", latest_not_after("runs", "requested_at")["at"]).drop("runs")
    wanted = wanted.where("run is not null")
    keys = wanted.select("grid_id", "run", "ir", "ic").distinct()
    cut = grid.join(keys, ["grid_id", "run", "ir", "ic"], "left_semi")
    values = grid_lookup(cut)
    horizon = F.col("requested_at") + F.make_dt_interval(hours=F.lit(hours))
    joined = wanted.join(values, ["grid_id", "run", "ir", "ic"]).filter(
        (F.col("times") >= F.col("requested_at")) & (F.col("times") <= horizon)
    )
    return joined.select(
        "request_id",
        "location",
        "run",
        "times",
        T.kelvin_to_celsius("temp_k").alias("temp_vals"),
        F.col("precip").alias("precip_vals"),
    )
