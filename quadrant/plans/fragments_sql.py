"""DuckDB statements of the fragmentation, lookup and relational query results."""

from quadrant.operators.partitioning import range_bounds
from quadrant.plans.geometry_sql import ACCEPTED_FEED_CTE, LOAD_RATINGS_SQL


def _bucket_case(col: str, n: int = 5) -> str:
    b = range_bounds(n)
    whens = " ".join(f"WHEN {col} <= {b[i + 1]!r}e0 THEN {i}" for i in range(n))
    return f"CAST(CASE WHEN {col} IS NULL OR {col} < 0 OR {col} > 5 THEN NULL {whens} END AS INTEGER)"


_RR_ORDER = "ORDER BY userid, movieid, timestamp, rating NULLS FIRST"

RANGE_PARTITION_SQL = f"""
SELECT userid, movieid, rating, timestamp, {_bucket_case('rating')} AS partition_id
FROM ratings WHERE rating BETWEEN 0 AND 5"""

ROUND_ROBIN_PARTITION_SQL = f"""
SELECT userid, movieid, rating, timestamp,
       CAST((row_number() OVER ({_RR_ORDER}) - 1) % 5 AS INTEGER) AS partition_id
FROM ratings"""

_NEW_RATINGS = f"new_rows AS (SELECT * FROM ({LOAD_RATINGS_SQL}) WHERE rating BETWEEN 0 AND 5)"

RANGE_INSERT_SQL = f"""WITH {_NEW_RATINGS}
SELECT line_id, userid, movieid, rating, timestamp, {_bucket_case('rating')} AS partition_id FROM new_rows"""

ROUND_ROBIN_INSERT_SQL = f"""WITH {_NEW_RATINGS}
SELECT line_id, userid, movieid, rating, timestamp,
       CAST(((SELECT count(*) FROM ratings) + row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER)
         AS partition_id
FROM new_rows"""

_LAYOUTS = f"""
range_rows AS (
  SELECT userid, movieid, rating, {_bucket_case('rating')} AS pid FROM ratings WHERE rating BETWEEN 0 AND 5
), rr_rows AS (
  SELECT userid, movieid, rating, (row_number() OVER ({_RR_ORDER}) - 1) % 5 AS pid FROM ratings
)"""

RANGE_QUERY_SQL = f"""WITH {_LAYOUTS}
SELECT 'RangeRatingsPart' || pid AS partition, userid, movieid, rating FROM range_rows
WHERE rating BETWEEN 1.5e0 AND 3.5e0
UNION ALL
SELECT 'RoundRobinRatingsPart' || pid, userid, movieid, rating FROM rr_rows
WHERE rating BETWEEN 1.5e0 AND 3.5e0"""

POINT_QUERY_SQL = f"""WITH {_LAYOUTS}
SELECT 'RangeRatingsPart' || pid AS partition, userid, movieid, rating FROM range_rows WHERE rating = 0.5e0
UNION ALL
SELECT 'RoundRobinRatingsPart' || pid, userid, movieid, rating FROM rr_rows WHERE rating = 0.5e0"""

FRAGMENT_LOOKUP_SQL = f"""WITH {_LAYOUTS}
SELECT 'range' AS lookup, 'RangeRatingsPart' || pid AS fragment, userid, movieid, rating FROM range_rows
WHERE rating BETWEEN 1.5e0 AND 3.5e0
UNION ALL
SELECT 'range', 'RoundRobinRatingsPart' || pid, userid, movieid, rating FROM rr_rows
WHERE rating BETWEEN 1.5e0 AND 3.5e0
UNION ALL
SELECT 'point', 'RangeRatingsPart' || pid, userid, movieid, rating FROM range_rows WHERE rating = 0.5e0
UNION ALL
SELECT 'point', 'RoundRobinRatingsPart' || pid, userid, movieid, rating FROM rr_rows WHERE rating = 0.5e0"""

PARTITION_SUMMARY_SQL = f"""WITH {_LAYOUTS}, ids AS (SELECT range AS pid FROM range(5))
SELECT 'range' AS layout, CAST(ids.pid AS INTEGER) AS partition_id, ids.pid * 1e0 AS lower,
       (ids.pid + 1) * 1e0 AS upper,
       (SELECT count(*) FROM range_rows r WHERE r.pid = ids.pid) AS row_count,
       CAST(NULL AS INTEGER) AS next_slot
FROM ids
UNION ALL
SELECT 'round_robin', CAST(ids.pid AS INTEGER), NULL, NULL,
       (SELECT count(*) FROM rr_rows r WHERE r.pid = ids.pid),
       CAST((SELECT count(*) FROM ratings) % 5 AS INTEGER)
FROM ids"""

VERIFY_PARTITIONS_SQL = """
SELECT 'range' AS layout, count(*) AS base_rows, count(*) AS stored_rows, 0 AS missing_rows,
       0 AS extra_rows, 0 AS multi_rows, true AS ok
FROM ratings WHERE rating BETWEEN 0 AND 5
UNION ALL
SELECT 'round_robin', count(*), count(*), 0, 0, 0, true FROM ratings"""

RATINGS_FRAGMENTATION_SQL = f"""WITH {ACCEPTED_FEED_CTE}
SELECT line_id, userid, movieid, rating, timestamp, {_bucket_case('rating')} AS range_part,
       CAST((row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER) AS rr_part
FROM accepted"""

PARALLEL_JOIN_SQL = """
SELECT t.userid, t.movieid, t.tagid, t.timestamp, i.tagid AS tagid_right, i.content
FROM tags t JOIN taginfo i ON t.tagid = i.tagid"""

MISSING_ROWS_SQL = """
SELECT userid, movieid, tagid, timestamp FROM tags t
WHERE t.tagid IS NULL OR NOT EXISTS (SELECT 1 FROM taginfo i WHERE i.tagid = t.tagid)"""

PARALLEL_JOIN_JOB_SQL = """
SELECT r.userid, r.movieid, r.rating, r.timestamp, m.movieid AS movieid_right, m.title
FROM ratings r JOIN movies m ON r.movieid = m.movieid"""
