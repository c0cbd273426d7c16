from pyspark.sql import functions as F

from quadrant.operators import fragment_store as FS
from quadrant.operators import partitioning as P
from quadrant.plans.fragments import fragment_store_upkeep

SCHEMA = "userid long, movieid long, rating double, timestamp long"
COLUMNS = ["userid", "movieid", "rating", "timestamp"]


def _stored(spark, store):
    return {layout: sorted(map(tuple, FS.read_fragments(spark, store, layout, SCHEMA).collect())) for layout in FS.LAYOUTS}


def test_repeated_batches_change_nothing_and_slots_continue(spark, scratch):
    def batch(first, size):
        return spark.createDataFrame([(i, 1, i % 11 / 2, i) for i in range(first, first + size)], SCHEMA)

    def add(number, rows):
        return FS.append_batch(scratch, number, rows, [F.col("userid")], COLUMNS)
    assert [add(0, batch(0, 12)), add(1, batch(100, 4)), add(2, batch(200, 0)), add(3, batch(300, 9))] == [2, 1, 1, 0]
    before = _stored(spark, scratch)
    dealt = sorted((u, p) for u, *_, p in before[P.ROUND_ROBIN])
    assert [p for _, p in dealt] == [k % 5 for k in range(25)]
    # a try that stopped before its log row leaves no trace
    batch(900, 3).withColumn("partition_id", F.lit(0)).write.partitionBy("partition_id").parquet(f"{scratch}/{P.RANGE}/batch=1/attempt=lost")
    assert add(1, batch(100, 4)) == 1 and add(3, batch(300, 9)) == 0
    assert _stored(spark, scratch) == before


def test_history_of_the_stored_feed(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = sorted(map(tuple, fragment_store_upkeep(spark, folder, scratch).collect()))
    assert sorted(map(tuple, fragment_store_upkeep(spark, folder, scratch).collect())) == first
    assert {r[0] for r in first} == {0, 1, 2, 3} and len(first) == 40
    last = [r for r in first if r[0] == 3]
    for layout in FS.LAYOUTS:
        rows = FS.read_fragments(spark, scratch, layout, SCHEMA)
        assert sum(r[4] for r in last if r[1] == layout) == rows.count()
        assert sum(r[5] for r in last if r[1] == layout) == rows.where("rating BETWEEN 1.5 AND 3.5").count()
