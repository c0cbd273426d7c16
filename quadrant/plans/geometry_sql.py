"""DuckDB statements of the spatial, trip-feed and ratings-feed query results.

Written the plain way (cross join and filter, window de-duplication) as
independent checks of the Spark jobs.
"""

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{_NUM}') AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
            f"THEN TRY_CAST({expr} AS DOUBLE) END")


def _field(text: str, i: int) -> str:
    return _num(_trim(f"string_split({text}, ',')[{i}]"))


POINTS_CTE = f"""
points AS (
  SELECT place_id, category, {_field('point', 1)} AS x, {_field('point', 2)} AS y FROM places
), usable_points AS (
  SELECT * FROM points WHERE x IS NOT NULL AND y IS NOT NULL
)"""

RECTS_CTE = f"""
rect_fields AS (
  SELECT zone_id, rectangle, {_field('rectangle', 1)} AS x1, {_field('rectangle', 2)} AS y1,
         {_field('rectangle', 3)} AS x2, {_field('rectangle', 4)} AS y2
  FROM zones
), rects AS (
  SELECT zone_id, rectangle, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM rect_fields
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
)"""

LOAD_POINTS_SQL = f"WITH {POINTS_CTE}\nSELECT place_id, x, y FROM usable_points"

LOAD_RECTANGLES_SQL = f"WITH {RECTS_CTE}\nSELECT zone_id, rectangle, xmin, ymin, xmax, ymax FROM rects"

SPATIAL_RANGE_QUERY_SQL = f"""WITH {POINTS_CTE}
SELECT place_id, x, y FROM usable_points
WHERE x BETWEEN -93.63173e0 AND -93.359203e0 AND y BETWEEN 33.0183e0 AND 33.219456e0"""

SPATIAL_RANGE_JOIN_SQL = f"""WITH {POINTS_CTE}, {RECTS_CTE}
SELECT r.zone_id, p.place_id FROM rects r, usable_points p
WHERE r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax"""

ZONE_PLACE_COUNTS_SQL = f"""WITH {POINTS_CTE}, {RECTS_CTE}
SELECT r.zone_id, p.category, count(*) AS places FROM rects r, usable_points p
WHERE r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax
GROUP BY r.zone_id, p.category"""

DISTANCE_QUERY_SQL = f"""WITH {POINTS_CTE}
SELECT place_id, sqrt((x - -88.331492e0) * (x - -88.331492e0) + (y - 32.324142e0) * (y - 32.324142e0)) AS distance
FROM usable_points
WHERE sqrt((x - -88.331492e0) * (x - -88.331492e0) + (y - 32.324142e0) * (y - 32.324142e0)) <= 1e0"""

DISTANCE_JOIN_SQL = f"""WITH {POINTS_CTE}
SELECT a.place_id AS place_a, b.place_id AS place_b FROM usable_points a, usable_points b
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 5e-3"""

# ---------------------------------------------------------------------------
# trips

_LATEST_TRIPS = """
latest AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
)"""

_TRIP_PARSE = _LATEST_TRIPS + f""", parsed AS (
  SELECT trip_id,
         CASE WHEN regexp_full_match({_trim('pickup_time')},
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime({_trim('pickup_time')}, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
         {_field("replace(replace(pickup_point, '(', ''), ')', '')", 1)} AS x,
         {_field("replace(replace(pickup_point, '(', ''), ')', '')", 2)} AS y
  FROM latest
)"""

LOAD_TRIPS_SQL = f"""WITH {_TRIP_PARSE}
SELECT trip_id, pickup_ts, x, y FROM parsed
WHERE pickup_ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"""

TRIP_QUARANTINE_SQL = f"""WITH {_TRIP_PARSE}
SELECT CASE WHEN pickup_ts IS NULL THEN 'bad_time'
            WHEN x IS NULL OR y IS NULL THEN 'bad_point'
            WHEN NOT (x BETWEEN -74.5e0 AND -73.7e0 AND y BETWEEN 40.5e0 AND 40.9e0) THEN 'outside_area'
            ELSE 'ok' END AS reason,
       count(*) AS trips
FROM parsed GROUP BY 1"""

TRIP_LATEST_VERSIONS_SQL = f"""WITH {_LATEST_TRIPS}, versions AS (
  SELECT trip_id, CAST(count(DISTINCT received_at) AS INTEGER) AS versions FROM trips GROUP BY trip_id
)
SELECT l.trip_id, vendor, medallion, pickup_time, dropoff_time, passenger_count, trip_distance,
       pickup_point, dropoff_point, fare_amount, payment_type, received_at, v.versions
FROM latest l JOIN versions v USING (trip_id)"""

HOT_ZONE_ANALYSIS_SQL = f"""WITH {_TRIP_PARSE}, {RECTS_CTE}, counts AS (
  SELECT r.rectangle, count(*) AS noOfPoints FROM rects r, parsed p
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL
    AND r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax
  GROUP BY r.rectangle
)
SELECT CAST(row_number() OVER (ORDER BY rectangle COLLATE "binary") AS INTEGER) AS ord, rectangle, noOfPoints
FROM counts"""

# ---------------------------------------------------------------------------
# ratings feed

_FEED_PARSE = f"""
feed_split AS (
  SELECT line_id, line, received_at, {_trim('line')} AS t,
         string_split({_trim('line')}, '::') AS f
  FROM rating_feed
), feed_typed AS (
  SELECT line_id, line, received_at, t, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS userid,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movieid,
         {_num('f[3]')} AS rating,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS timestamp
  FROM feed_split
), feed_reason AS (
  SELECT *,
         CASE WHEN line IS NULL OR t = '' THEN 'empty'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN userid IS NULL OR movieid IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'bad_number'
              WHEN rating < 0 OR rating > 5 THEN 'out_of_range' END AS first_reason,
         min(line_id) OVER (PARTITION BY line) AS first_id
  FROM feed_typed
), feed_checked AS (
  SELECT *, CASE WHEN first_reason IS NULL AND line_id > first_id THEN 'resent' ELSE first_reason END AS reason
  FROM feed_reason
)"""

LOAD_RATINGS_SQL = f"""WITH {_FEED_PARSE}
SELECT line_id, userid, movieid, rating, timestamp, received_at FROM feed_reason
WHERE first_reason IS NULL OR first_reason = 'out_of_range'"""

RATING_FEED_QUARANTINE_SQL = f"""WITH {_FEED_PARSE}
SELECT line_id, line, reason FROM feed_checked WHERE reason IS NOT NULL"""

ACCEPTED_FEED_CTE = _FEED_PARSE + """, accepted AS (
  SELECT line_id, userid, movieid, rating, timestamp, received_at FROM feed_checked WHERE reason IS NULL
)"""

HOT_ZONE_DAILY_COUNTS_SQL = f"""WITH {_TRIP_PARSE}, {RECTS_CTE}
SELECT r.rectangle, CAST(p.pickup_ts AS DATE) AS day, count(*) AS noOfPoints FROM rects r, parsed p
WHERE p.pickup_ts IS NOT NULL AND p.x IS NOT NULL AND p.y IS NOT NULL
  AND r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax
GROUP BY r.rectangle, CAST(p.pickup_ts AS DATE)"""

RATING_FEED_LATENESS_SQL = f"""WITH {ACCEPTED_FEED_CTE}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, count(*) AS lines,
       count(*) FILTER (WHERE (epoch(received_at) - timestamp) / 3600e0 > 24) AS late_lines,
       max((epoch(received_at) - timestamp) / 3600e0) AS max_delay_hours
FROM accepted GROUP BY 1"""

SPATIAL_QUERY_BATCH_SQL = f"""WITH {POINTS_CTE}, {RECTS_CTE}
SELECT 0 AS query_index, 'rangequery' AS query_name, count(*) AS match_count FROM usable_points
WHERE x BETWEEN -93.63173e0 AND -93.359203e0 AND y BETWEEN 33.0183e0 AND 33.219456e0
UNION ALL
SELECT 1, 'rangejoinquery', count(*) FROM rects r, usable_points p
WHERE r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax
UNION ALL
SELECT 2, 'distancequery', count(*) FROM usable_points
WHERE sqrt((x - -88.331492e0) * (x - -88.331492e0) + (y - 32.324142e0) * (y - 32.324142e0)) <= 1e0
UNION ALL
SELECT 3, 'distancejoinquery', count(*) FROM usable_points a, usable_points b
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 1e-1"""


def _trip_point(column: str, i: int) -> str:
    return _field(f"translate({column}, '()', '')", i)


_CURRENT_TRIPS = f"""
versions AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM trips
), ends AS (
  SELECT trip_id, {_trip_point('pickup_point', 1)} AS px, {_trip_point('pickup_point', 2)} AS py,
         {_trip_point('dropoff_point', 1)} AS qx, {_trip_point('dropoff_point', 2)} AS qy
  FROM versions WHERE rn = 1
), pickups AS (
  SELECT trip_id, px, py FROM ends WHERE px IS NOT NULL AND py IS NOT NULL
)"""

TRIP_FLOWS_SQL = f"""WITH {_CURRENT_TRIPS}, cells AS (
  SELECT floor(px / 0.01e0) AS from_x, floor(py / 0.01e0) AS from_y, floor(qx / 0.01e0) AS to_x, floor(qy / 0.01e0) AS to_y FROM ends
)
SELECT CAST(from_x AS INT) AS from_x, CAST(from_y AS INT) AS from_y, CAST(to_x AS INT) AS to_x, CAST(to_y AS INT) AS to_y, count(*) AS trips
FROM cells
WHERE from_x BETWEEN -7450 AND -7370 AND to_x BETWEEN -7450 AND -7370 AND from_y BETWEEN 4050 AND 4090 AND to_y BETWEEN 4050 AND 4090
GROUP BY ALL"""

PICKUPS_NEAR_PLACES_SQL = f"""WITH {POINTS_CTE}, {_CURRENT_TRIPS}
SELECT place_id, count(*) AS pickups FROM usable_points, pickups
WHERE sqrt((px - x) * (px - x) + (py - y) * (py - y)) <= 0.1e0
GROUP BY place_id"""

NEAREST_PLACE_SQL = f"""WITH {POINTS_CTE}, {_CURRENT_TRIPS}, distances AS (
  SELECT trip_id, min({{'distance': sqrt((px - x) * (px - x) + (py - y) * (py - y)), 'place_id': place_id}}) AS best
  FROM usable_points, pickups GROUP BY trip_id
)
SELECT trip_id, best.place_id AS place_id, best.distance AS distance FROM distances"""
