"""DuckDB statements of the movie-database query results, written the plain way
(IN / NOT IN subqueries, window de-duplication, all seen x unseen pairs)."""

from quadrant.operators.integrity import FOREIGN_KEYS, PRIMARY_KEYS
from quadrant.plans.geometry_sql import ACCEPTED_FEED_CTE
from quadrant.sources.tables import MOVIE_TABLES, SCHEMAS

COUNTED = """
counted AS (
  SELECT userid, movieid, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating IS NOT NULL AND rating BETWEEN 0 AND 5
      AND userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies)
  ) WHERE rn = 1
)"""

LINKS = """
links AS (
  SELECT DISTINCT movieid, genreid FROM hasagenre
  WHERE movieid IN (SELECT movieid FROM movies) AND genreid IN (SELECT genreid FROM genres)
)"""


def _in_genre(name: str) -> str:
    return f"(SELECT movieid FROM links JOIN genres USING (genreid) WHERE name = '{name}')"


MOVIES_PER_GENRE_SQL = f"""WITH {LINKS}
SELECT genreid, g.name, count(*) AS moviecount FROM links JOIN genres g USING (genreid)
GROUP BY genreid, g.name"""

AVG_RATING_PER_GENRE_SQL = f"""WITH {COUNTED}, {LINKS}
SELECT g.name, avg(c.rating) AS rating
FROM counted c JOIN links l USING (movieid) JOIN genres g USING (genreid) GROUP BY g.name"""

FREQUENTLY_RATED_MOVIES_SQL = f"""WITH {COUNTED}
SELECT m.movieid, m.title, count(*) AS countofratings
FROM counted c JOIN movies m USING (movieid) GROUP BY m.movieid, m.title HAVING count(*) >= 10"""

MOVIES_IN_GENRE_SQL = f"""WITH {LINKS}
SELECT movieid, title FROM movies WHERE movieid IN {_in_genre('Comedy')}"""

AVG_RATING_PER_MOVIE_SQL = f"""WITH {COUNTED}
SELECT m.movieid, m.title, avg(c.rating) AS average
FROM counted c JOIN movies m USING (movieid) GROUP BY m.movieid, m.title"""

AVG_RATING_IN_GENRE_SQL = f"""WITH {COUNTED}, {LINKS}
SELECT avg(rating) AS average FROM counted WHERE movieid IN {_in_genre('Comedy')}"""

AVG_RATING_IN_BOTH_GENRES_SQL = f"""WITH {COUNTED}, {LINKS}
SELECT avg(rating) AS average FROM counted
WHERE movieid IN {_in_genre('Comedy')} AND movieid IN {_in_genre('Romance')}"""

AVG_RATING_IN_GENRE_EXCEPT_SQL = f"""WITH {COUNTED}, {LINKS}
SELECT avg(rating) AS average FROM counted
WHERE movieid IN {_in_genre('Romance')} AND movieid NOT IN {_in_genre('Comedy')}"""

USER_RATINGS_SQL = f"""WITH {COUNTED}
SELECT movieid, rating FROM counted WHERE userid = 1"""

UNSEEN_MOVIES_SQL = f"""WITH {COUNTED}
SELECT movieid, title FROM movies WHERE movieid NOT IN (SELECT movieid FROM counted WHERE userid = 1)"""

_AVERAGES = f"""{COUNTED}, averages AS (
  SELECT movieid, avg(rating) AS avg,
         movieid IN (SELECT movieid FROM counted WHERE userid = 1) AS seen
  FROM counted GROUP BY movieid
)"""

SEEN_UNSEEN_AVERAGES_SQL = f"WITH {_AVERAGES}\nSELECT movieid, avg, seen FROM averages"

ITEM_SIMILARITY_SQL = f"""WITH {_AVERAGES}
SELECT s.movieid AS seen_movieid, u.movieid AS unseen_movieid, 1 - abs(s.avg - u.avg) / 5 AS sim
FROM averages s, averages u WHERE s.seen AND NOT u.seen"""

_PREDICTIONS = f"""{_AVERAGES}, predictions AS (
  SELECT u.movieid,
         CASE WHEN sum(1 - abs(s.avg - u.avg) / 5) <> 0 THEN
           sum((1 - abs(s.avg - u.avg) / 5) * c.rating) / sum(1 - abs(s.avg - u.avg) / 5) END AS prediction
  FROM averages u, averages s JOIN counted c ON c.movieid = s.movieid AND c.userid = 1
  WHERE s.seen AND NOT u.seen
  GROUP BY u.movieid
)"""

PREDICT_RATINGS_SQL = f"WITH {_PREDICTIONS}\nSELECT movieid, prediction FROM predictions"

RECOMMEND_MOVIES_SQL = f"""WITH {_PREDICTIONS}
SELECT p.movieid, m.title, p.prediction FROM predictions p JOIN movies m USING (movieid)
WHERE p.prediction > 3.9e0"""

RECOMMEND_ALL_USERS_SQL = f"""WITH {COUNTED}, averages AS (
  SELECT movieid, avg(rating) AS avg FROM counted GROUP BY movieid
), seen AS (
  SELECT c.userid, c.movieid, c.rating, a.avg FROM counted c JOIN averages a USING (movieid)
), scored AS (
  SELECT s.userid, u.movieid,
         CASE WHEN sum(1 - abs(s.avg - u.avg) / 5) <> 0 THEN
           sum((1 - abs(s.avg - u.avg) / 5) * s.rating) / sum(1 - abs(s.avg - u.avg) / 5) END AS prediction
  FROM seen s JOIN averages u ON true
  WHERE NOT EXISTS (SELECT 1 FROM counted x WHERE x.userid = s.userid AND x.movieid = u.movieid)
  GROUP BY s.userid, u.movieid
)
SELECT userid, movieid, prediction FROM scored
WHERE prediction > 3.9e0 AND userid IN (SELECT userid FROM users)"""


def _violations() -> str:
    parts = []
    for table in MOVIE_TABLES:
        for field in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, 'null' AS reason, "
                         f"count(*) AS violations FROM {table} WHERE {field.name} IS NULL")
    parts.append("SELECT 'ratings', 'rating', 'out_of_range', count(*) FROM ratings "
                 "WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CHECK_VIOLATIONS_SQL = _violations()


def _duplicates() -> str:
    parts = []
    for table in MOVIE_TABLES:
        keys = PRIMARY_KEYS[table]
        cols = ", ".join(f.name for f in SCHEMAS[table].fields)
        key_text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, {key_text} AS key_value, count(*) AS copies, "
            f"count(DISTINCT ({cols})) AS distinct_rows FROM {table} WHERE {not_null} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = _duplicates()


def _orphans() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS column_name, count(*) AS orphan_rows, "
            f"count(DISTINCT {col}) AS missing_keys FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


ORPHAN_ROWS_SQL = _orphans()

RATING_DEDUPE_LATEST_SQL = """
SELECT userid, movieid, rating, timestamp, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userid, movieid) AS copies
  FROM ratings WHERE rating IS NOT NULL
) WHERE rn = 1"""

CASCADE_DELETE_SQL = """
WITH du AS (SELECT userid FROM users WHERE name IS NULL OR trim(name) = ''),
     dm AS (SELECT movieid FROM movies WHERE title IS NULL OR trim(title) = '')
SELECT 'users' AS table_name, count(*) FILTER (WHERE userid IN (SELECT userid FROM du)) AS rows_removed,
       count(*) FILTER (WHERE userid NOT IN (SELECT userid FROM du)) AS rows_left FROM users
UNION ALL
SELECT 'movies', count(*) FILTER (WHERE movieid IN (SELECT movieid FROM dm)),
       count(*) FILTER (WHERE movieid NOT IN (SELECT movieid FROM dm)) FROM movies
UNION ALL
SELECT 'ratings', count(*) FILTER (WHERE userid IN (SELECT userid FROM du) OR movieid IN (SELECT movieid FROM dm)),
       count(*) FILTER (WHERE NOT (userid IN (SELECT userid FROM du) OR movieid IN (SELECT movieid FROM dm))) FROM ratings
UNION ALL
SELECT 'tags', count(*) FILTER (WHERE userid IN (SELECT userid FROM du) OR movieid IN (SELECT movieid FROM dm)),
       count(*) FILTER (WHERE NOT (userid IN (SELECT userid FROM du) OR movieid IN (SELECT movieid FROM dm))) FROM tags
UNION ALL
SELECT 'hasagenre', count(*) FILTER (WHERE movieid IN (SELECT movieid FROM dm)),
       count(*) FILTER (WHERE movieid NOT IN (SELECT movieid FROM dm)) FROM hasagenre"""

MOVIE_DB_LOAD_SQL = """
WITH cu AS (SELECT DISTINCT userid FROM users WHERE userid IS NOT NULL AND name IS NOT NULL),
     cm AS (SELECT DISTINCT movieid FROM movies WHERE movieid IS NOT NULL AND title IS NOT NULL),
     cg AS (SELECT DISTINCT genreid FROM genres WHERE genreid IS NOT NULL AND name IS NOT NULL),
     ct AS (SELECT DISTINCT tagid FROM taginfo WHERE tagid IS NOT NULL AND content IS NOT NULL),
     kept AS (
       SELECT 'users' AS table_name, (SELECT count(*) FROM cu) AS rows_kept
       UNION ALL SELECT 'movies', (SELECT count(*) FROM cm)
       UNION ALL SELECT 'genres', (SELECT count(*) FROM cg)
       UNION ALL SELECT 'taginfo', (SELECT count(*) FROM ct)
       UNION ALL SELECT 'ratings', (SELECT count(*) FROM (
         SELECT DISTINCT userid, movieid FROM ratings
         WHERE rating IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 0 AND 5
           AND userid IN (SELECT userid FROM cu) AND movieid IN (SELECT movieid FROM cm)))
       UNION ALL SELECT 'tags', (SELECT count(*) FROM (
         SELECT DISTINCT userid, movieid, tagid FROM tags
         WHERE timestamp IS NOT NULL AND userid IN (SELECT userid FROM cu)
           AND movieid IN (SELECT movieid FROM cm) AND tagid IN (SELECT tagid FROM ct)))
       UNION ALL SELECT 'hasagenre', (SELECT count(*) FROM (
         SELECT DISTINCT movieid, genreid FROM hasagenre
         WHERE movieid IN (SELECT movieid FROM cm) AND genreid IN (SELECT genreid FROM cg)))
     ),
     rows_in AS (
       SELECT 'users' AS table_name, count(*) AS rows_in FROM users
       UNION ALL SELECT 'movies', count(*) FROM movies
       UNION ALL SELECT 'genres', count(*) FROM genres
       UNION ALL SELECT 'taginfo', count(*) FROM taginfo
       UNION ALL SELECT 'ratings', count(*) FROM ratings
       UNION ALL SELECT 'tags', count(*) FROM tags
       UNION ALL SELECT 'hasagenre', count(*) FROM hasagenre
     )
SELECT table_name, rows_in, rows_kept, rows_in - rows_kept AS rows_rejected
FROM rows_in JOIN kept USING (table_name)"""


RECOMMENDER_BACKTEST_SQL = f"""WITH {COUNTED}, training AS (
  SELECT * FROM counted WHERE timestamp < 1704067200
), averages AS (
  SELECT movieid, avg(rating) AS a FROM training GROUP BY movieid
), tests AS (
  SELECT userid, movieid, rating FROM counted WHERE timestamp >= 1704067200
), weights AS (
  SELECT t.userid, t.movieid, 1 - abs(s.a - m.a) / 5 AS sim, r.rating
  FROM tests t JOIN averages m USING (movieid) JOIN training r ON r.userid = t.userid JOIN averages s ON s.movieid = r.movieid
), predictions AS (
  SELECT userid, movieid, sum(sim * rating) / nullif(sum(sim), 0) AS prediction FROM weights GROUP BY userid, movieid
)
SELECT count(*) AS test_ratings, count(prediction) AS predicted, avg(abs(prediction - rating)) AS mae,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM tests LEFT JOIN predictions USING (userid, movieid)"""

# white space beyond ASCII is listed because the regular expressions here know none
MOVIE_TAG_SUMMARY_SQL = """WITH texts AS (
  SELECT tagid, trim(regexp_replace(lower(content), '[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g')) AS text
  FROM taginfo
), used AS (
  SELECT DISTINCT movieid, text FROM tags JOIN texts USING (tagid)
  WHERE text != '' AND userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies)
)
SELECT movieid, count(*) AS tag_count, list(text ORDER BY text) AS tag_texts FROM used GROUP BY movieid"""

MOVIE_DB_FEED_MERGE_SQL = f"""WITH {ACCEPTED_FEED_CTE}, {COUNTED}, fed AS (
  SELECT userid, movieid, rating, timestamp FROM accepted
  WHERE userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies)
), merged AS (
  SELECT movieid, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) AS place
    FROM (SELECT * FROM counted UNION ALL SELECT * FROM fed)
  ) WHERE place = 1
), before AS (SELECT movieid, count(*) AS n, avg(rating) AS mean FROM counted GROUP BY movieid)
SELECT m.movieid, coalesce(any_value(b.n), 0) AS count_before, any_value(b.mean) AS average_before,
       count(*) AS count_after, avg(m.rating) AS average_after
FROM merged m LEFT JOIN before b ON b.movieid = m.movieid
WHERE m.movieid IN (SELECT movieid FROM fed) GROUP BY m.movieid"""
