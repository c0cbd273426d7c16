"""Range and round-robin layouts on the 20 known ratings, plus edge cases."""

import os

from pyspark.sql import functions as F

from quadrant.operators import partitioning as P
from quadrant.operators.ordering import with_positions

# the 20 ratings of one user on distinct movies, in file order
RATINGS = [5, 4.5, 4, 3.5, 3, 2.5, 2, 1.5, 1, 0.5, 0, 3.5, 5, 4, 5, 2.5, 5, 3.5, 5, 1.5]
SCHEMA = "userid long, movieid long, rating double, timestamp long"


def _ratings(spark):
    return spark.createDataFrame([(1, i + 1, float(r), 1000 + i) for i, r in enumerate(RATINGS)], SCHEMA)


def _layouts(spark, scratch, n=5):
    df = _ratings(spark)
    rp, rr = os.path.join(scratch, "range"), os.path.join(scratch, "rr")
    P.write_layout(P.range_partition(df, n), rp, P.RANGE, n)
    P.write_layout(P.round_robin_partition(df, n), rr, P.ROUND_ROBIN, n)
    return rp, rr


def _sizes(df, n):
    got = {r.partition_id: r["count"] for r in df.groupBy("partition_id").count().collect()}
    return [got.get(i, 0) for i in range(n)]


def test_known_partition_sizes(spark):
    df = _ratings(spark)
    assert _sizes(P.range_partition(df, 5), 5) == [3, 3, 3, 5, 6]
    assert _sizes(P.round_robin_partition(df, 5), 5) == [4, 4, 4, 4, 4]


def test_bounds_are_exact_for_awkward_n(spark):
    df = spark.createDataFrame([(1, i, v, 0) for i, v in enumerate([0.0, 5.0, 4.999999999999999, 2.5, None,
                                                                     -0.5, 5.5])], SCHEMA)
    for n in (1, 9, 11, 14, 17, 18):
        b = P.range_bounds(n)
        got = {r.movieid: r.partition_id for r in P.range_partition(df, n).collect()}
        assert got[0] == 0 and got[1] == n - 1
        assert set(got) == {0, 1, 2, 3}
        assert got[3] == P.bucket_of(2.5, b)
        assert b[-1] == 5.0


def test_inserts_follow_the_layouts(spark, scratch):
    rp, rr = _layouts(spark, scratch)
    new = spark.createDataFrame([(1, 100, 3.0, 0), (1, 101, 0.0, 0), (1, 102, 7.0, 0)], SCHEMA)
    routed = {r.movieid: r.partition_id for r in P.range_append(spark, rp, new, list(new.columns)).collect()}
    assert routed == {100: 2, 101: 0}
    rows = spark.createDataFrame([(9, 200 + j, 4.0, j) for j in range(3)], SCHEMA)
    dealt = P.round_robin_append(spark, rr, rows, [F.col("movieid")], list(rows.columns))
    assert sorted((r.movieid, r.partition_id) for r in dealt.collect()) == [(200, 0), (201, 1), (202, 2)]
    assert P.layout_info(spark, rr)["next_slot"] == 3
    assert P.layout_info(spark, rp)["rows"] == 22


def test_lookups_match_the_known_outputs(spark, scratch):
    rp, rr = _layouts(spark, scratch)
    hits = P.lookup(spark, rp, rr, 1.5, 3.5).collect()
    assert len(hits) == 18
    per = {}
    for h in hits:
        per[h.partition] = per.get(h.partition, 0) + 1
    assert per == {"RangeRatingsPart1": 3, "RangeRatingsPart2": 3, "RangeRatingsPart3": 3,
                   "RoundRobinRatingsPart0": 2, "RoundRobinRatingsPart1": 2, "RoundRobinRatingsPart2": 2,
                   "RoundRobinRatingsPart3": 1, "RoundRobinRatingsPart4": 2}
    point = sorted(h.partition for h in P.point_lookup(spark, rp, rr, 0.5).collect())
    assert point == ["RangeRatingsPart0", "RoundRobinRatingsPart4"]
    assert P.lookup(spark, rp, rr, 3.0, 1.0).count() == 0
    assert P.point_lookup(spark, rp, rr, 7.0).count() == 0


def test_range_lookup_prunes_buckets(spark, scratch):
    rp, rr = _layouts(spark, scratch)
    plan = P.lookup(spark, rp, rr, 1.5, 1.6)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "partition_id" in plan
    assert P.buckets_meeting(P.range_bounds(5), 1.5, 1.6) == [1]


def test_summary_and_verification(spark, scratch):
    rp, rr = _layouts(spark, scratch, 9)
    rows = {(r.layout, r.partition_id): r for r in P.partition_summary(spark, rp, rr).collect()}
    assert len(rows) == 18
    assert sum(r.row_count for (lay, _), r in rows.items() if lay == "range") == 20
    assert rows[("round_robin", 0)].next_slot == 20 % 9
    base = _ratings(spark)
    ok = P.verify_layout(base, P.read_layout(spark, rr), P.ROUND_ROBIN).first()
    assert ok.ok and ok.base_rows == 20 and ok.stored_rows == 20
    broken = P.read_layout(spark, rr).unionByName(
        P.read_layout(spark, rr).where("movieid = 1").withColumn("partition_id", F.lit(3)))
    bad = P.verify_layout(base, broken.where("movieid <> 2"), P.ROUND_ROBIN).first()
    assert (bad.missing_rows, bad.extra_rows, bad.multi_rows, bad.ok) == (1, 1, 1, False)


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 37).alias("k"), "id")
    got = with_positions(df, [F.col("k"), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    keys = [(r.k, r.id) for r in got]
    assert keys == sorted(keys)


def test_balanced_bounds(spark):
    df = spark.range(0, 20000).select((F.col("id") * F.col("id") % 100003).alias("timestamp"))
    rows = P.balanced_range_bounds(df, "timestamp", 16).orderBy("partition_id").collect()
    assert len(rows) == 16 and sum(r.row_count for r in rows) == 20000
    assert all(abs(r.row_count - 1250) <= 125 for r in rows)
    assert all(rows[i].upper == rows[i + 1].lower for i in range(15))
