"""Schema constraints of the movie database as audit and repair jobs.

A database enforces NOT NULL, CHECK, PRIMARY KEY and FOREIGN KEY on write; on
files they become jobs that find (or remove) the offending rows.  Child-side
keys are aggregated before any join with the parent, so a hugely popular key
is one row per task instead of a third of the join input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIMARY_KEYS = {
    "users": ["userid"],
    "movies": ["movieid"],
    "genres": ["genreid"],
    "taginfo": ["tagid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid", "tagid"],
    "hasagenre": ["movieid", "genreid"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("ratings", "userid", "users", "userid"),
    ("ratings", "movieid", "movies", "movieid"),
    ("tags", "userid", "users", "userid"),
    ("tags", "movieid", "movies", "movieid"),
    ("tags", "tagid", "taginfo", "tagid"),
    ("hasagenre", "movieid", "movies", "movieid"),
    ("hasagenre", "genreid", "genres", "genreid"),
]

RATING_RANGE = (0.0, 5.0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, reason ('null' or 'out_of_range'), violations (> 0).

    One pass per table: every column's null count (and the rating range check)
    is a conditional count in a single aggregation.
    """
    lo, hi = RATING_RANGE
    frames = []
    for name, df in tables.items():
        checks = [(c, "null", F.col(c).isNull()) for c in df.columns]
        if name == "ratings":
            r = F.col("rating")
            checks.append(("rating", "out_of_range", r.isNotNull() & ((r < lo) | (r > hi))))
        counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason"),
                                  F.col(f"_{i}").alias("violations"))
                         for i, (c, reason, _) in enumerate(checks)])
        frames.append(counts.select(F.explode(rows).alias("v")).select(
            F.lit(name).alias("table_name"), "v.column_name", "v.reason", "v.violations"))
    return _union(frames).where(F.col("violations") > 0)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, copies, distinct_rows for keys held by two or more rows.

    Two aggregations: identical rows first collapse to one row with a count,
    then keys sum those counts; both are combined map-side.
    """
    frames = []
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        no_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        rows = df.where(no_null).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (rows.groupBy(*keys)
                   .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("copies") > 1))
        frames.append(per_key.select(
            F.lit(name).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "copies", "distinct_rows"))
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, orphan_rows, missing_keys for all seven foreign keys."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = (tables[child].where(F.col(col).isNotNull())
                .groupBy(col).agg(F.count(F.lit(1)).alias("_n")))
        parent_keys = tables[parent].select(F.col(pcol).alias(col))
        missing = keys.join(parent_keys, col, "left_anti")
        frames.append(missing.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("missing_keys"))
            .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                    "orphan_rows", "missing_keys"))
    return _union(frames)


def blank(col: str) -> F.Column:
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def cascade_delete(tables: dict[str, DataFrame], deleted_users: DataFrame,
                   deleted_movies: DataFrame) -> dict[str, DataFrame]:
    """Tables without the deleted users and movies and every row that refers to them."""
    du = deleted_users.select("userid").distinct()
    dm = deleted_movies.select("movieid").distinct()
    return {
        "users": tables["users"].join(du, "userid", "left_anti"),
        "movies": tables["movies"].join(dm, "movieid", "left_anti"),
        "ratings": tables["ratings"].join(du, "userid", "left_anti").join(dm, "movieid", "left_anti"),
        "tags": tables["tags"].join(du, "userid", "left_anti").join(dm, "movieid", "left_anti"),
        "hasagenre": tables["hasagenre"].join(dm, "movieid", "left_anti"),
    }


def rating_dedupe_latest(ratings: DataFrame) -> DataFrame:
    """userid, movieid, rating, timestamp, copies: the latest non-null rating per pair."""
    best = F.max(F.struct(F.col("timestamp"), F.col("rating")))
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("userid", "movieid")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("copies"))
            .select("userid", "movieid", F.col("_b.rating").alias("rating"),
                    F.col("_b.timestamp").alias("timestamp"), "copies"))


def enforce_constraints(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Clean tables and rejected rows (with ``reason``) under the schema's constraints.

    Order: NOT NULL and CHECK first, then foreign keys against the cleaned
    parents, then one row per primary key (latest timestamp, ratings ties to
    the higher rating; tables without a timestamp keep one of equal rows).
    """
    lo, hi = RATING_RANGE
    checked, rejected = {}, {}
    for name, df in tables.items():
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns])
        ok = not_null
        reason = F.when(~not_null, F.lit("null"))
        if name == "ratings":
            ok = ok & F.col("rating").between(lo, hi)
            reason = reason.when(~F.col("rating").between(lo, hi), F.lit("out_of_range"))
        checked[name] = df.where(ok)
        rejected[name] = [df.where(~ok).withColumn("reason", reason)]
    clean = {}
    for name in ("users", "movies", "genres", "taginfo"):
        clean[name] = checked[name]
    for name in ("ratings", "tags", "hasagenre"):
        df = checked[name]
        marked, flags = df, []
        for child, col, parent, pcol in FOREIGN_KEYS:
            if child == name:
                flag = f"_has_{col}"
                parent_keys = (clean[parent].select(F.col(pcol).alias(col)).distinct()
                               .withColumn(flag, F.lit(True)))
                marked = marked.join(parent_keys, col, "left")
                flags.append(F.col(flag).isNotNull())
        ok = reduce(lambda a, b: a & b, flags)
        clean[name] = marked.where(ok).select(*df.columns)
        rejected[name].append(marked.where(~ok).select(*df.columns).withColumn("reason", F.lit("orphan")))
    final = {}
    for name, df in clean.items():
        keys = PRIMARY_KEYS[name]
        values = [c for c in df.columns if c not in keys]
        order = [c for c in ("timestamp", "rating") if c in values]
        order += [c for c in values if c not in order]
        # equal rows are interchangeable, so any of them may stay
        best_first = [F.col(c).desc() for c in order] or [F.lit(0)]
        ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first)))
        final[name] = ranked.where("_rank = 1").select(*df.columns)
        rejected[name].append(ranked.where("_rank > 1").select(*df.columns).withColumn("reason", F.lit("duplicate_key")))
    return final, {k: _union(v) for k, v in rejected.items()}
