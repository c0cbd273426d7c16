"""Movie-database jobs: reports, recommendations and constraint enforcement.

Every function taking ``(spark, base_dir)`` reads the stored tables under
``base_dir``.  Jobs that persist results write under the shared checkpoint
folder unless given an explicit location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.functions.parsing import folded_text
from quadrant.operators import backtest, feed_merge
from quadrant.operators import integrity as I
from quadrant.operators import ratings as R
from quadrant.operators import recommend as REC
from quadrant.operators.upsert import append_changes, merge_latest, read_table_if_exists
from quadrant.session import shared_dir
from quadrant.sources.sinks import materialize
from quadrant.sources.tables import MOVIE_TABLES, read_table, read_tables

DEFAULT_USER = 1
DEFAULT_THRESHOLD = 3.9


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "ratings", "users", "movies")
    return R.counted_ratings(t["ratings"], t["users"], t["movies"])


def _links(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = read_tables(spark, base_dir, "hasagenre", "movies", "genres")
    return R.genre_links(t["hasagenre"], t["movies"], t["genres"]), t["genres"]


def movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct existing movies per genre."""
    links, genres = _links(spark, base_dir)
    return R.movies_per_genre(links, genres)


def avg_rating_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean counted rating per genre name, each rating once per genre of its movie."""
    links, genres = _links(spark, base_dir)
    return R.avg_rating_per_genre(_counted(spark, base_dir), links, genres)


def frequently_rated_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Movies with at least k counted ratings."""
    return R.frequently_rated_movies(_counted(spark, base_dir), read_table(spark, base_dir, "movies"), k)


def movies_in_genre(spark: SparkSession, base_dir: str, genre: str = "Comedy") -> DataFrame:
    """Existing movies linked to one genre."""
    links, genres = _links(spark, base_dir)
    return R.movies_in_genre(links, genres, read_table(spark, base_dir, "movies"), genre)


def avg_rating_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean counted rating of every rated movie."""
    return R.avg_rating_per_movie(_counted(spark, base_dir), read_table(spark, base_dir, "movies"))


def avg_rating_in_genre(spark: SparkSession, base_dir: str, genre: str = "Comedy") -> DataFrame:
    links, genres = _links(spark, base_dir)
    return R.avg_rating_in_genre(_counted(spark, base_dir), links, genres, genre)


def avg_rating_in_both_genres(spark: SparkSession, base_dir: str, a: str = "Comedy",
                              b: str = "Romance") -> DataFrame:
    links, genres = _links(spark, base_dir)
    return R.avg_rating_in_both_genres(_counted(spark, base_dir), links, genres, a, b)


def avg_rating_in_genre_except(spark: SparkSession, base_dir: str, a: str = "Romance",
                               b: str = "Comedy") -> DataFrame:
    links, genres = _links(spark, base_dir)
    return R.avg_rating_in_genre_except(_counted(spark, base_dir), links, genres, a, b)


def user_ratings(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    return R.user_ratings(_counted(spark, base_dir), user)


def unseen_movies(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    return R.unseen_movies(_counted(spark, base_dir), read_table(spark, base_dir, "movies"), user)


def seen_unseen_averages(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    return R.seen_unseen_averages(_counted(spark, base_dir), user)


def item_similarity(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    return REC.item_similarity(_counted(spark, base_dir), user)


def predict_ratings(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER) -> DataFrame:
    """Predicted rating of one user for every rated movie the user has not rated."""
    return REC.predictions(_counted(spark, base_dir), None, user).select("movieid", "prediction")


def recommend_movies(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER,
                     threshold: float = DEFAULT_THRESHOLD, prefix: str = "") -> DataFrame:
    """Titles predicted strictly above the threshold for one user.

    The intermediate results are saved as named views: ``<prefix>rated_movies``,
    ``unrated_movies``, ``seen_averages``, ``unseen_averages``, ``similarity``
    and ``recommendation``.
    """
    counted = _counted(spark, base_dir)
    movies = read_table(spark, base_dir, "movies")
    split = R.seen_unseen_averages(counted, user)
    materialize(R.user_ratings(counted, user), prefix + "rated_movies")
    materialize(R.unseen_movies(counted, movies, user), prefix + "unrated_movies")
    materialize(split.where("seen").select("movieid", "avg"), prefix + "seen_averages")
    materialize(split.where(~F.col("seen")).select("movieid", "avg"), prefix + "unseen_averages")
    materialize(REC.item_similarity(counted, user), prefix + "similarity")
    preds = REC.predictions(counted, threshold, user)
    result = (preds.join(movies.select("movieid", "title"), "movieid")
              .select("movieid", "title", "prediction"))
    return materialize(result, prefix + "recommendation")


def recommend_all_users(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_THRESHOLD,
                        output_path: str | None = None) -> DataFrame:
    """Recommendations above the threshold for every user, written as a table."""
    path = output_path or shared_dir(spark, "recommendations")
    users = read_table(spark, base_dir, "users").select("userid")
    recs = (REC.predictions(_counted(spark, base_dir), threshold)
            .join(users, "userid", "left_semi")
            .select("userid", "movieid", "prediction"))
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movie_report(spark: SparkSession, base_dir: str, user: int = DEFAULT_USER,
                 prefix: str = "report_") -> DataFrame:
    """Store the nine reports as named tables; returns an index of them with row counts.

    The counted ratings are written once and read by every report that needs them.
    """
    links, genres = _links(spark, base_dir)
    root = shared_dir(spark, "movie_report")
    _counted(spark, base_dir).write.parquet(f"{root}/counted_ratings")
    counted = spark.read.parquet(f"{root}/counted_ratings")
    movies = read_table(spark, base_dir, "movies")
    reports = {
        "movies_per_genre": R.movies_per_genre(links, genres),
        "avg_rating_per_genre": R.avg_rating_per_genre(counted, links, genres),
        "frequently_rated_movies": R.frequently_rated_movies(counted, movies),
        "movies_in_genre": R.movies_in_genre(links, genres, movies),
        "avg_rating_per_movie": R.avg_rating_per_movie(counted, movies),
        "avg_rating_in_genre": R.avg_rating_in_genre(counted, links, genres),
        "avg_rating_in_both_genres": R.avg_rating_in_both_genres(counted, links, genres),
        "avg_rating_in_genre_except": R.avg_rating_in_genre_except(counted, links, genres),
        "user_ratings": R.user_ratings(counted, user),
    }
    rows = []
    for name, df in reports.items():
        stored = materialize(df, prefix + name, kind="table", path=f"{root}/{name}")
        rows.append((prefix + name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, rows long")


# ---------------------------------------------------------------------------
# integrity

def _movie_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, *MOVIE_TABLES)


def check_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and rating-range violations per table and column."""
    return I.check_violations(_movie_tables(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return I.duplicate_keys(_movie_tables(spark, base_dir))


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows per foreign key whose parent does not exist."""
    return I.orphan_rows(_movie_tables(spark, base_dir))


COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_removed", T.LongType()),
                              T.StructField("rows_left", T.LongType())])


def cascade_delete(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delete users and movies with blank names or titles and every row depending on them.

    The five tables are rewritten without the removed rows under ``output_dir``.
    """
    out = output_dir or shared_dir(spark, "cascade_delete")
    tables = read_tables(spark, base_dir, "users", "movies", "ratings", "tags", "hasagenre")
    deleted_users = tables["users"].where(I.blank("name"))
    deleted_movies = tables["movies"].where(I.blank("title"))
    kept = I.cascade_delete(tables, deleted_users, deleted_movies)
    rows = []
    for name, df in kept.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        before, after = tables[name].count(), spark.read.parquet(path).count()
        rows.append((name, before - after, after))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def _largest_counts(counts: Column) -> Column:
    """One entry per source, so that merging a source again does not count it twice."""
    return F.array_distinct(F.filter(counts, lambda c: ~F.exists(
        counts, lambda other: (other["source"] == c["source"]) & (other["copies"] > c["copies"]))))


def rating_dedupe_latest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the ratings into the current-ratings table: latest rating per (user, movie).

    ``copies`` counts the pair's rows over all table folders merged so far, each folder once.
    """
    path = table_path or shared_dir(spark, "current_ratings")
    latest = I.rating_dedupe_latest(read_table(spark, base_dir, "ratings"))
    counts = F.array(F.struct(F.lit(base_dir).alias("source"), "copies"))
    merged = merge_latest(spark, path, latest.withColumn("counts", counts).drop("copies"), ["userid", "movieid"],
                          ["timestamp", "rating"], unique=True, gathered={"counts": _largest_counts})
    copies = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["copies"])
    return merged.select("userid", "movieid", "rating", "timestamp", copies.alias("copies"))


LOAD_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("rows_in", T.LongType()),
                            T.StructField("rows_kept", T.LongType()),
                            T.StructField("rows_rejected", T.LongType())])


def movie_db_load(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the seven tables under their constraints.

    Clean tables go to ``<output_dir>/<table>``; rejected rows go to
    ``<output_dir>/quarantine`` as (table_name, reason, row as JSON).
    """
    out = output_dir or shared_dir(spark, "movie_db")
    tables = _movie_tables(spark, base_dir)
    clean, rejected = I.enforce_constraints(tables)
    for name, df in clean.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    quarantine = None
    for name, df in rejected.items():
        part = df.select(F.lit(name).alias("table_name"), "reason",
                         F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row"))
        quarantine = part if quarantine is None else quarantine.unionByName(part)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = []
    for name in MOVIE_TABLES:
        rows_in = tables[name].count()
        kept = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, rows_in, kept, rows_in - kept))
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def movie_db_feed_merge(spark: SparkSession, base_dir: str, store: str | None = None, batch_id: int = 1) -> DataFrame:
    """Merge the ratings feed into the store of current ratings: how the average of each movie it names moves.

    A new store starts with the counted ratings.  Each feed needs a ``batch_id`` of its
    own, above those merged before; rejected lines go to ``<store>/rejected``.
    """
    store = store or shared_dir(spark, "ratings_store")
    if read_table_if_exists(spark, f"{store}/log") is None:
        append_changes(_counted(spark, base_dir), store, 0, feed_merge.PAIR, feed_merge.LATEST, unique=True)
    t = read_tables(spark, base_dir, "rating_feed", "users", "movies")
    return feed_merge.merge_feed(t["rating_feed"], t["users"], t["movies"], store, batch_id)


def materialize_table(spark: SparkSession, base_dir: str, name: str = "movie_averages",
                      location: str | None = None) -> DataFrame:
    """Store the per-movie averages as a named table and read them back by name."""
    path = location or shared_dir(spark, "tables", name)
    result = R.avg_rating_per_movie(_counted(spark, base_dir), read_table(spark, base_dir, "movies"))
    return materialize(result, name, kind="table", path=path)


YEAR_2024 = 1704067200  # its start in UTC, in epoch seconds


def recommender_backtest(spark: SparkSession, base_dir: str, cut_off: int = YEAR_2024, output: str | None = None) -> DataFrame:
    """Errors of the recommender on ratings since ``cut_off``, learned from those before.

    Every test rating is written with its prediction below ``output``.
    """
    counted = _counted(spark, base_dir)
    output = output or shared_dir(spark, "recommender_backtest")
    backtest.predict_points(counted.where(F.col("timestamp") < cut_off), counted.where(F.col("timestamp") >= cut_off)).write.parquet(output)
    return backtest.errors(spark.read.parquet(output))


def movie_tag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's distinct tag texts, with case and spacing folded, in code-point order."""
    t = read_tables(spark, base_dir, "tags", "taginfo", "movies", "users")
    texts = t["taginfo"].select("tagid", folded_text("content").alias("text")).where("text != ''")
    used = (t["tags"].join(t["users"], "userid", "left_semi").select("movieid", "tagid").distinct()
            .join(t["movies"], "movieid", "left_semi"))
    # a movie has at most as many texts as there are tags
    summary = used.join(texts, "tagid").groupBy("movieid").agg(F.array_sort(F.collect_set("text")).alias("tag_texts"))
    return summary.select("movieid", F.size("tag_texts").cast("long").alias("tag_count"), "tag_texts")
