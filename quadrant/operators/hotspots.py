"""Hot-cell analysis: Getis-Ord scores over a space-time cube of trip pickups.

Cells are 0.01 x 0.01 degree x 1 time step (day of month by default).  After
``cell_counts`` the data is bounded by the cube size, whatever the trip volume:
the neighbourhood sums, statistics and scores all run on at most N rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.operators.components import connected_components


@dataclass(frozen=True)
class Cube:
    """Inclusive cell-index bounds of the space-time cube and the cell size."""

    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    z_lo: int = 1
    z_hi: int = 31
    step: float = 0.01

    @property
    def num_cells(self) -> int:
        return ((self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1)
                * (self.z_hi - self.z_lo + 1))

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        return (x.between(self.x_lo, self.x_hi) & y.between(self.y_lo, self.y_hi)
                & z.between(self.z_lo, self.z_hi))


DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"
YEAR_CUBE = Cube(z_hi=366)


def cell_index(coord: Column | str, step: float = 0.01) -> Column:
    """floor(coord / step) on doubles: 40.55 lands in 4054 and negatives round down.

    Null for coordinates too far off to have an index.
    """
    coord = F.col(coord) if isinstance(coord, str) else coord
    cell = coord / F.lit(float(step))
    return F.when(cell.between(-2.0**31, 2.0**31 - 1), F.floor(cell).cast("int"))


def time_index(ts: Column | str, time_step: str = DAY_OF_MONTH) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    if time_step == DAY_OF_YEAR:
        return F.dayofyear(ts)
    return F.dayofmonth(ts)


def assign_cells(pickups: DataFrame, step: float = 0.01,
                 time_step: str = DAY_OF_MONTH) -> DataFrame:
    """trip_id, x, y, z for parsed pickups (trip_id, pickup_ts, x, y); no clipping.

    Pickups too far off to have a cell are left out.
    """
    return pickups.select(
        "trip_id",
        cell_index("x", step).alias("x"),
        cell_index("y", step).alias("y"),
        time_index("pickup_ts", time_step).alias("z")).where("x IS NOT NULL AND y IS NOT NULL")


def cell_counts(cells: DataFrame, cube: Cube = Cube()) -> DataFrame:
    """x, y, z, n for every occupied cell inside the cube (bounds inclusive)."""
    inside = cells.where(cube.contains(F.col("x"), F.col("y"), F.col("z")))
    return inside.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n"))


def cell_statistics(counts: DataFrame, cube: Cube = Cube()) -> DataFrame:
    """num_cells, mean and population sd of trips per cell, empty cells included.

    Squares are taken in double so a crowded cell cannot overflow.
    """
    n_cells = float(cube.num_cells)
    n = F.col("n").cast("double")
    total = F.coalesce(F.sum(n), F.lit(0.0))
    squares = F.coalesce(F.sum(n * n), F.lit(0.0))
    mean = total / F.lit(n_cells)
    return counts.agg(
        F.lit(cube.num_cells).cast("long").alias("num_cells"),
        mean.alias("mean"),
        F.sqrt(squares / F.lit(n_cells) - mean * mean).alias("sd"))


def _axis_span(c: Column, lo: int, hi: int) -> Column:
    """How many of c - 1, c, c + 1 lie in [lo, hi]."""
    return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1


def neighbour_weight(x: Column, y: Column, z: Column, cube: Cube,
                     include_self: bool = False) -> Column:
    """In-cube cells of the 3 x 3 x 3 block, minus the cell itself unless ``include_self``."""
    w = (_axis_span(x, cube.x_lo, cube.x_hi) * _axis_span(y, cube.y_lo, cube.y_hi)
         * _axis_span(z, cube.z_lo, cube.z_hi))
    return (w if include_self else w - 1).cast("int")


_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def neighbourhood_sums(counts: DataFrame, cube: Cube = Cube(),
                       include_self_weight: bool = False) -> DataFrame:
    """x, y, z, s (3 x 3 x 3 block total, the cell included) and w for every occupied cell.

    Each occupied cell sends its count to the 27 cells around it; one aggregation
    (with map-side combining) sums what each cell receives.  A cell keeps its row
    only when it received its own count, i.e. when it is occupied.  This replaces
    a quadratic self-join by a 27-fold expansion of at most N rows.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                 F.lit(dz).alias("dz")) for dx, dy, dz in _OFFSETS])
    sent = (counts.select("x", "y", "z", "n", F.explode(offsets).alias("o"))
            .select((F.col("x") + F.col("o.dx")).alias("x"),
                    (F.col("y") + F.col("o.dy")).alias("y"),
                    (F.col("z") + F.col("o.dz")).alias("z"),
                    F.col("n"),
                    ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0))
                    .alias("own")))
    summed = (sent.groupBy("x", "y", "z")
              .agg(F.sum("n").alias("s"), F.max("own").alias("occupied"))
              .where("occupied"))
    w = neighbour_weight(F.col("x"), F.col("y"), F.col("z"), cube, include_self_weight)
    return summed.select("x", "y", "z", F.col("s").cast("long").alias("s"), w.alias("w"))


def getis_ord_scores(counts: DataFrame, cube: Cube = Cube(),
                     include_self_weight: bool = False) -> DataFrame:
    """x, y, z, score for every occupied cell; score is null when sd is 0.

    score = (S - mean * W) / (sd * sqrt((N * W - W^2) / (N - 1))).  The one-row
    statistics frame is broadcast; its size is fixed at one row.
    """
    stats = cell_statistics(counts, cube)
    sums = neighbourhood_sums(counts, cube, include_self_weight)
    n_cells = float(cube.num_cells)
    w = F.col("w").cast("double")
    denom = F.col("sd") * F.sqrt((F.lit(n_cells) * w - w * w) / F.lit(n_cells - 1.0))
    score = F.when(F.col("sd") != 0, (F.col("s") - F.col("mean") * w) / denom)
    return (sums.join(F.broadcast(stats.select("mean", "sd")), how="cross")
            .select("x", "y", "z", score.alias("score")))


def top_cells(scores: DataFrame, k: int = 50) -> DataFrame:
    """rank, x, y, z, score of the k highest non-null scores, ties by x, y, z.

    Sort and limit stay adjacent so Spark plans a per-task top-k; the window
    that numbers the result only ever sees k rows.
    """
    order = [F.col("score").desc(), F.col("x"), F.col("y"), F.col("z")]
    top = scores.where(F.col("score").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "x", "y", "z", "score")


def hot_areas(scored: DataFrame, threshold: float) -> DataFrame:
    """z, x, y, cells, trips: areas of touching hot cells of ``scored`` (x, y, z, n, score), one row each.

    Cells of one time step touch at edges and corners.  x and y name the area's first cell.
    """
    # one number for a cell, in the order z, x, y
    hot = scored.where(F.col("score") >= threshold).select(_cell_number("z", "x", "y").alias("a"), "x", "y", "z", "n")
    forward = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    beside = hot.select("a", "x", "y", "z", F.explode(forward).alias("o")).select(
        "a", _cell_number("z", F.col("x") + F.col("o.dx"), F.col("y") + F.col("o.dy")).alias("b"))
    touching = beside.join(hot.select(F.col("a").alias("b")), "b")
    area = hot.join(connected_components(touching).withColumnRenamed("node", "a"), "a", "left")
    return (area.groupBy(F.coalesce("component", "a").alias("area"))
            .agg(F.min(F.struct("z", "x", "y")).alias("first"), F.count(F.lit(1)).alias("cells"), F.sum("n").alias("trips"))
            .select("first.*", "cells", "trips"))


def _cell_number(z, x, y) -> Column:
    z, x, y = (F.col(c) if isinstance(c, str) else c for c in (z, x, y))
    return (z.cast("long") * (1 << 24) + x + (1 << 23)) * (1 << 24) + y + (1 << 23)
