"""DuckDB statements of the final tables the streaming jobs must reach."""

from quadrant.plans.fragments_sql import RATINGS_FRAGMENTATION_SQL
from quadrant.plans.geometry_sql import RECTS_CTE, _field, _trim
from quadrant.plans.geometry_sql import _FEED_PARSE

_POINT = "replace(replace(pickup_point, '(', ''), ')', '')"
_TIME_OK = (f"regexp_full_match({_trim('pickup_time')}, "
            "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')")


def _versions(direction: str) -> str:
    return f"""
pick AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at {direction}) = 1
), parsed AS (
  SELECT trip_id, fare_amount, received_at,
         CASE WHEN {_TIME_OK} THEN try_strptime({_trim('pickup_time')}, '%Y-%m-%d %H:%M:%S') END AS ts,
         {_field(_POINT, 1)} AS x, {_field(_POINT, 2)} AS y
  FROM pick
)"""


TRIP_STREAM_INGEST_SQL = f"""WITH {_versions('DESC')}
SELECT trip_id,
       CASE WHEN ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL THEN ts END AS pickup_ts,
       CASE WHEN ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
       CASE WHEN ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL THEN y END AS y,
       fare_amount, received_at
FROM parsed"""

HOT_CELLS_STREAM_DAILY_SQL = f"""WITH {_versions('ASC')}
SELECT CAST(floor(x / 1e-2) AS INTEGER) AS x, CAST(floor(y / 1e-2) AS INTEGER) AS y,
       CAST(ts AS DATE) AS day, count(*) AS n
FROM parsed
WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  AND received_at <= timezone('UTC', ts) + INTERVAL 48 HOURS
GROUP BY 1, 2, 3"""

HOT_ZONES_STREAM_SQL = f"""WITH {_versions('ASC')}, {RECTS_CTE}
SELECT r.rectangle, count(*) AS noOfPoints FROM rects r, parsed p
WHERE p.x IS NOT NULL AND p.y IS NOT NULL
  AND r.xmin <= p.x AND p.x <= r.xmax AND r.ymin <= p.y AND p.y <= r.ymax
GROUP BY r.rectangle"""

RATING_FEED_STREAM_ROUTING_SQL = RATINGS_FRAGMENTATION_SQL

RATING_STREAM_UPSERT_SQL = f"""WITH {_FEED_PARSE}
SELECT userid, movieid, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) AS rn
  FROM feed_reason WHERE first_reason IS NULL
) WHERE rn = 1"""
