"""Hot-cell and hot-zone jobs over the trips and zones tables.

Every function taking ``(spark, base_dir)`` reads the stored tables under
``base_dir`` and returns a DataFrame; the whole jobs also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.operators import hotspots as H
from quadrant.operators.ordering import with_positions
from quadrant.operators.spatial import hot_zones, range_counts
from quadrant.session import shared_dir
from quadrant.sources.geometry import load_rectangles
from quadrant.sources.sinks import write_csv
from quadrant.sources.tables import SCHEMAS, read_table, table_path

TRIPS_SCHEMA = SCHEMAS["trips"]
ZONES_SCHEMA = SCHEMAS["zones"]
from quadrant.sources.trips import BAD_POINT, BAD_TIME, OK, OUTSIDE, current_points, latest_per_trip, parse_pickups, status_name


def trip_cells(trips: DataFrame, cube: H.Cube | None = None,
               time_step: str = H.DAY_OF_MONTH) -> DataFrame:
    """Latest version of each trip reduced to (trip_id, status, x, y, z).

    Cells are computed before the shuffle on trip_id so only narrow integer rows
    move.  status is 'bad_time', 'bad_point', 'ok' or, when a cube is given,
    'outside' for usable pickups outside it.
    """
    step = (cube or H.Cube()).step
    parsed = parse_pickups(trips)
    cells = parsed.select(
        "trip_id", "received_at", "status",
        H.cell_index("x", step).alias("x"), H.cell_index("y", step).alias("y"),
        H.time_index("pickup_ts", time_step).alias("z"))
    latest = latest_per_trip(cells, ["received_at", "status", "x", "y", "z"])
    if cube is not None:
        outside = (F.col("status") == OK) & ~F.coalesce(
            cube.contains(F.col("x"), F.col("y"), F.col("z")), F.lit(False))
        latest = latest.withColumn("status", F.when(outside, F.lit(OUTSIDE))
                                   .otherwise(F.col("status")))
    return latest


def _usable_cells(trips: DataFrame, time_step: str = H.DAY_OF_MONTH) -> DataFrame:
    cells = trip_cells(trips, None, time_step).where(F.col("status") == OK)
    return cells.select("trip_id", "x", "y", "z").where("x IS NOT NULL AND y IS NOT NULL")


def _counts(spark: SparkSession, base_dir: str, cube: H.Cube = H.Cube(),
            time_step: str = H.DAY_OF_MONTH) -> DataFrame:
    return H.cell_counts(_usable_cells(read_table(spark, base_dir, "trips"), time_step), cube)


def assign_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-time cell (x, y, day of month) of every usable trip."""
    return _usable_cells(read_table(spark, base_dir, "trips"))


def cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per occupied cell of the default cube."""
    return _counts(spark, base_dir)


def cell_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population sd of trips per cell over the whole cube."""
    return H.cell_statistics(_counts(spark, base_dir))


def neighbourhood_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """3 x 3 x 3 block totals and neighbour weights of the occupied cells."""
    return H.neighbourhood_sums(_counts(spark, base_dir))


def getis_ord_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Getis-Ord score of every occupied cell with the project's weights."""
    return H.getis_ord_scores(_counts(spark, base_dir))


def hot_cells_gi_star(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Top k cells scored with the published Gi* weights (the cell itself counted)."""
    scores = H.getis_ord_scores(_counts(spark, base_dir), include_self_weight=True)
    return H.top_cells(scores, k)


def hot_cells_day_of_year(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Top k cells when the time step is the day of the year (no month folding)."""
    counts = _counts(spark, base_dir, H.YEAR_CUBE, H.DAY_OF_YEAR)
    return H.top_cells(H.getis_ord_scores(counts, H.YEAR_CUBE), k)


def hot_areas(spark: SparkSession, base_dir: str, threshold: float = 2.576) -> DataFrame:
    """Contiguous areas of cells whose score is significant (two-sided 1 % level by default), day by day."""
    counts = _counts(spark, base_dir).persist()
    scored = H.getis_ord_scores(counts).join(counts, ["x", "y", "z"])
    areas = H.hot_areas(scored, threshold)
    counts.unpersist()
    return areas


def trip_flows(spark: SparkSession, base_dir: str, cube: H.Cube = H.Cube()) -> DataFrame:
    """Trips between each pair of pickup and drop-off cells of the cube's map area."""
    ends = {"pickup_point": ("x1", "y1"), "dropoff_point": ("x2", "y2")}
    names = {"from_x": "x1", "from_y": "y1", "to_x": "x2", "to_y": "y2"}
    cells = current_points(read_table(spark, base_dir, "trips"), ends).select(
        *[H.cell_index(c, cube.step).cast("int").alias(name) for name, c in names.items()])
    for x, y in (("from_x", "from_y"), ("to_x", "to_y")):
        cells = cells.where(F.col(x).between(cube.x_lo, cube.x_hi) & F.col(y).between(cube.y_lo, cube.y_hi))
    return cells.groupBy(*names).agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------------------
# whole jobs

SKIPPED_SCHEMA = T.StructType([T.StructField("reason", T.StringType()),
                               T.StructField("trips", T.LongType())])


def run_hot_cell_analysis(spark: SparkSession, trips: DataFrame, output_path: str,
                          k: int = 50, cube: H.Cube = H.Cube()) -> DataFrame:
    """Score the cube and write the k hottest cells as headerless 'x,y,z' CSV.

    One aggregation per (status, cell) yields both the cell counts and the
    number of trips skipped per reason; that small result is cached because it
    feeds the statistics, the neighbourhood sums and the skip report.  The skip
    report is written beside the output as ``<output_path>.skipped``.
    Returns rank, x, y, z.
    """
    cells = trip_cells(trips, cube)
    grouped = (cells.groupBy("status", "x", "y", "z").agg(F.count(F.lit(1)).alias("n"))
               .persist())
    counts = grouped.where(F.col("status") == OK).select("x", "y", "z", "n")
    top = H.top_cells(H.getis_ord_scores(counts, cube), k).select("rank", "x", "y", "z").persist()
    write_csv(top.orderBy("rank").select("x", "y", "z"), output_path, single_file=True)
    skipped = (grouped.where(F.col("status").isin(BAD_TIME, BAD_POINT))
               .groupBy(status_name(F.col("status")).alias("reason")).agg(F.sum("n").alias("trips")))
    write_csv(skipped, output_path.rstrip("/") + ".skipped", single_file=True)
    grouped.unpersist()
    return top


def run_hot_zone_analysis(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                          output_path: str) -> DataFrame:
    """Count pickups per zone rectangle and write 'rectangle,noOfPoints' as one CSV file.

    Each trip counts once from its latest row; its time is not used.  Rows are
    ordered by rectangle text (code-point order).  Returns ord, rectangle, noOfPoints.
    """
    parsed = parse_pickups(trips).select("trip_id", "received_at", "x", "y")
    points = latest_per_trip(parsed, ["received_at", "x", "y"]).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    counts = hot_zones(points, load_rectangles(zones))
    # positions from a range-partitioned sort, not a single-task window
    result = (with_positions(counts, [F.col("rectangle")], "ord")
              .select(F.col("ord").cast("int").alias("ord"), "rectangle", "noOfPoints").persist())
    write_csv(result.orderBy("ord").select("rectangle", "noOfPoints"), output_path, single_file=True)
    return result


def hot_cell_analysis(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole hot-cell job on the stored trips; writes under the shared folder by default."""
    out = output_path or shared_dir(spark, "hot_cell_analysis")
    return run_hot_cell_analysis(spark, read_table(spark, base_dir, "trips"), out)


def hot_zone_analysis(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole hot-zone job on the stored trips and zones."""
    out = output_path or shared_dir(spark, "hot_zone_analysis")
    return run_hot_zone_analysis(spark, read_table(spark, base_dir, "trips"),
                                 read_table(spark, base_dir, "zones"), out)


# ---------------------------------------------------------------------------
# task batch

TASK_SCHEMA = T.StructType([T.StructField("task_index", T.IntegerType()),
                            T.StructField("task_name", T.StringType()),
                            T.StructField("output_path", T.StringType()),
                            T.StructField("rows_written", T.LongType())])

# Task names the batch accepts (matched case-insensitively) and their parameter counts.
_TASK_ARITY = {"hotzoneanalysis": 2, "hotcellanalysis": 1}


def run_hotspot_tasks(spark: SparkSession, output_prefix: str, tasks) -> DataFrame:
    """Run ('hotzoneanalysis', trips_path, zones_path) and ('hotcellanalysis', trips_path)
    tasks in order; task i replaces the folder ``output_prefix + i``.

    A task with an unknown name or the wrong number of parameters stops the
    batch before it writes anything; earlier tasks keep their output.
    """
    done = []
    for i, (name, *params) in enumerate(tasks):
        kind = str(name).lower()
        if kind not in _TASK_ARITY or len(params) != _TASK_ARITY[kind]:
            raise ValueError(f"task {i}: unknown task or wrong parameter count: {name!r} {params!r}")
        out = f"{output_prefix}{i}"
        trips = spark.read.schema(TRIPS_SCHEMA).parquet(params[0])
        if kind == "hotzoneanalysis":
            zones = spark.read.schema(ZONES_SCHEMA).parquet(params[1])
            result = run_hot_zone_analysis(spark, trips, zones, out)
        else:
            result = run_hot_cell_analysis(spark, trips, out)
        done.append((i, str(name), out, result.count()))
        result.unpersist()
    return spark.createDataFrame(done, TASK_SCHEMA)


def hotspot_task_batch(spark: SparkSession, base_dir: str, output_prefix: str | None = None) -> DataFrame:
    """A hot-zone task followed by a hot-cell task over the stored tables."""
    prefix = output_prefix or shared_dir(spark, "hotspot_task_batch") + "/output"
    tasks = [("hotzoneanalysis", table_path(base_dir, "trips"), table_path(base_dir, "zones")),
             ("hotcellanalysis", table_path(base_dir, "trips"))]
    return run_hotspot_tasks(spark, prefix, tasks)


def hot_zone_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """rectangle, day, noOfPoints: pickups per zone rectangle and pickup day.

    Trips count once from their latest version and need a usable pickup time
    and point.  Identical (point, day) pairs are weighted before the pair-free
    rectangle counting; zone rows sharing a rectangle text are added up.
    """
    parsed = parse_pickups(read_table(spark, base_dir, "trips"))
    latest = latest_per_trip(parsed, ["received_at", "status", "pickup_ts", "x", "y"])
    points = (latest.where(F.col("status") == OK)
              .groupBy("x", "y", F.to_date("pickup_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("weight")))
    rects = load_rectangles(read_table(spark, base_dir, "zones"))
    counts = range_counts(points, rects, "zone_id", by=("day",))
    return (counts.where(F.col("count") > 0).join(rects.select("zone_id", "rectangle"), "zone_id")
            .groupBy("rectangle", "day").agg(F.sum("count").cast("long").alias("noOfPoints")))
