"""DuckDB statements of what the hot-cell queries return, written the plain way.

They restate the job definitions (latest trip version, strict parsing, cube
clipping, quadratic neighbour join) over tables registered under their own
names, and serve as independent checks of the Spark jobs.
"""

# Latest version per trip with its pickup parsed: trip_id, ts (wall clock), x, y.
TRIP_PICKUPS = r"""
latest AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
), split_rows AS (
  SELECT trip_id,
         regexp_replace(pickup_time, '^\s+|\s+$', '', 'g') AS t,
         string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS f
  FROM latest
), fields AS (
  SELECT trip_id, t,
         regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS fx,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS fy
  FROM split_rows
), pickups AS (
  SELECT trip_id,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(fx, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(fx AS DOUBLE)) THEN TRY_CAST(fx AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(fy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(fy AS DOUBLE)) THEN TRY_CAST(fy AS DOUBLE) END AS y
  FROM fields
)"""

ASSIGN_CELLS_SQL = "WITH " + TRIP_PICKUPS + r"""
SELECT trip_id, CAST(floor(x / 1e-2) AS INTEGER) AS x, CAST(floor(y / 1e-2) AS INTEGER) AS y,
       CAST(dayofmonth(ts) AS INTEGER) AS z
FROM pickups WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

CELL_COUNTS_SQL = "WITH " + TRIP_PICKUPS + r""",
cells AS (
  SELECT CAST(floor(x / 1e-2) AS INTEGER) AS x, CAST(floor(y / 1e-2) AS INTEGER) AS y,
         CAST(dayofmonth(ts) AS INTEGER) AS z
  FROM pickups WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT x, y, z, count(*) AS n FROM cells
WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
GROUP BY x, y, z
"""

_COUNTS_CTE = TRIP_PICKUPS + r""",
cells AS (
  SELECT CAST(floor(x / 1e-2) AS INTEGER) AS x, CAST(floor(y / 1e-2) AS INTEGER) AS y,
         CAST(dayofmonth(ts) AS INTEGER) AS z
  FROM pickups WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), counts AS (
  SELECT x, y, z, count(*) AS n FROM cells
  WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
  GROUP BY x, y, z
), stats AS (
  SELECT 102951 AS num_cells,
         sum(n) / 102951e0 AS mean,
         sqrt(sum(CAST(n AS DOUBLE) * n) / 102951e0 - (sum(n) / 102951e0) ^ 2) AS sd
  FROM counts
), sums AS (
  SELECT c.x, c.y, c.z, sum(o.n) AS s,
         ((least(c.x + 1, -7370) - greatest(c.x - 1, -7450) + 1)
          * (least(c.y + 1, 4090) - greatest(c.y - 1, 4050) + 1)
          * (least(c.z + 1, 31) - greatest(c.z - 1, 1) + 1)) AS w27
  FROM counts c JOIN counts o
    ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1 AND abs(c.z - o.z) <= 1
  GROUP BY c.x, c.y, c.z
)"""

CELL_STATISTICS_SQL = "WITH " + _COUNTS_CTE + "\nSELECT num_cells, mean, sd FROM stats"

NEIGHBOURHOOD_SUMS_SQL = "WITH " + _COUNTS_CTE + "\nSELECT x, y, z, s, w27 - 1 AS w FROM sums"

GETIS_ORD_SCORES_SQL = "WITH " + _COUNTS_CTE + r"""
SELECT x, y, z,
       CASE WHEN sd <> 0 THEN (s - mean * (w27 - 1))
            / (sd * sqrt((102951e0 * (w27 - 1) - (w27 - 1) ^ 2) / 102950e0)) END AS score
FROM sums, stats
"""

HOT_CELLS_GI_STAR_SQL = "WITH " + _COUNTS_CTE + r""",
scored AS (
  SELECT x, y, z,
         CASE WHEN sd <> 0 THEN (s - mean * w27)
              / (sd * sqrt((102951e0 * w27 - w27 ^ 2) / 102950e0)) END AS score
  FROM sums, stats
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, x, y, z) AS INTEGER) AS rank, x, y, z, score
FROM scored WHERE score IS NOT NULL
ORDER BY score DESC, x, y, z LIMIT 50
"""

HOT_CELL_ANALYSIS_SQL = "WITH " + _COUNTS_CTE + r""",
scored AS (
  SELECT x, y, z,
         CASE WHEN sd <> 0 THEN (s - mean * (w27 - 1))
              / (sd * sqrt((102951e0 * (w27 - 1) - (w27 - 1) ^ 2) / 102950e0)) END AS score
  FROM sums, stats
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, x, y, z) AS INTEGER) AS rank, x, y, z
FROM scored WHERE score IS NOT NULL
ORDER BY score DESC, x, y, z LIMIT 50
"""

# The same job with the day of the year as time step and z in [1, 366].
HOT_CELLS_DAY_OF_YEAR_SQL = (
    "WITH " + _COUNTS_CTE.replace("dayofmonth(ts)", "dayofyear(ts)")
    .replace("z BETWEEN 1 AND 31", "z BETWEEN 1 AND 366")
    .replace("least(c.z + 1, 31)", "least(c.z + 1, 366)")
    .replace("102951", "1215486").replace("102950e0", "1215485e0")
    + r""",
scored AS (
  SELECT x, y, z,
         CASE WHEN sd <> 0 THEN (s - mean * (w27 - 1))
              / (sd * sqrt((1215486e0 * (w27 - 1) - (w27 - 1) ^ 2) / 1215485e0)) END AS score
  FROM sums, stats
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, x, y, z) AS INTEGER) AS rank, x, y, z, score
FROM scored WHERE score IS NOT NULL
ORDER BY score DESC, x, y, z LIMIT 50
""")
