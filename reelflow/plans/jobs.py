"""The five daily jobs: three staging loads and two transformations.

Each job is a function of (spark, source_dir, sink_dir, run_date). The source
folder holds the raw exports ``movies``, ``ratings`` and ``tags`` (Parquet, or
CSV text with ``fmt="csv"``); each job writes one dataset below the sink
folder. The run date is always an argument, never read from the clock.

=================  ==============================  ==========================
job                writes                          catalog entry
=================  ==============================  ==========================
stage_movies       <sink>/stage_movies             default.stage_movies
stage_tags         <sink>/stage_tags               default.stage_tags
stage_ratings      <sink>/ratings (keyed upsert)   default.ratings
movie_genres       <sink>/movie_genres             none
top_rated          <sink>/top_rated (one CSV)      none
=================  ==============================  ==========================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.context import path_exists
from reelflow.functions.cleaning import conform, lenient_number, stamp
from reelflow.operators.ranking import mean_order, top_k
from reelflow.operators.reshape import explode_delimited
from reelflow.operators.stats import group_stats
from reelflow.sources.files import read_csv_as_text, read_files, write_single_csv
from reelflow.sources.tables import read_table, save_and_register, save_table, upsert_table

MOVIE_TYPES = {"movieId": "int", "title": "string", "genres": "string"}
TAG_TYPES = {"userId": "int", "movieId": "int", "tag": "string", "timestamp": "timestamp"}
RATING_TYPES = {"userId": "string", "movieId": "string", "rating": "float", "timestamp": "bigint"}
RATING_KEYS = ("userId", "movieId")
PARTITION_BY = ("run_date",)
TOP_RATED_MIN_ROWS = 10
TOP_RATED_K = 10
# Run dates the scenario runs use: a first load and the next day's delivery.
FIRST_DAY = "2024-06-01"
NEXT_DAY = "2024-06-02"


#: Exports whose texts may contain line breaks.
FREE_TEXT_EXPORTS = ("movies", "tags")


def input_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a raw export lives in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw Parquet export of a source folder, with its stored types."""
    return spark.read.parquet(input_path(source_dir, name))


def load_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw export; CSV is read with every column as text, bound by header name.

    Only exports with free text can have line breaks inside a value. The others
    are split at line ends and read by many tasks.
    """
    path = input_path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv_as_text(spark, path, {"multiLine": str(name in FREE_TEXT_EXPORTS).lower()})
    return read_files(spark, fmt, path)


def load_as_text(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw export with every column as text, so staging casts each by name from text."""
    raw = load_input(spark, source_dir, name, fmt)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])


def _ordered(df: DataFrame, first: Sequence[str]) -> DataFrame:
    return df.select(*first, *[c for c in df.columns if c not in first])


def clean_movies(movies: DataFrame, run_date: str) -> DataFrame:
    """Catalogue rows with an integer id, sentinel titles and genres as NULL, stamped."""
    return _ordered(stamp(conform(movies, MOVIE_TYPES), run_date), ["movieId", "title", "genres"])


def clean_tags(tags: DataFrame, run_date: str) -> DataFrame:
    """Tag rows with integer ids, sentinel tags as NULL, times as UTC instants, stamped."""
    return _ordered(stamp(conform(tags, TAG_TYPES), run_date), ["userId", "movieId", "tag", "timestamp"])


def clean_ratings(ratings: DataFrame, run_date: str, keep: Sequence[str] = ()) -> DataFrame:
    """Ratings as stored in the keyed table: ids as text, rating as float, stamped.

    Only the four rating columns (plus ``keep``) are carried; a delivery's
    extra columns, such as its channel, are dropped unless kept.
    """
    cleaned = stamp(conform(ratings, RATING_TYPES), run_date)
    return cleaned.select(*RATING_TYPES, *keep, "run_date")


def genre_rows(movies: DataFrame, run_date: str) -> DataFrame:
    """One row per movie and genre token: explode first, then clean each token."""
    exploded = explode_delimited(movies, "genres")
    return clean_movies(exploded, run_date)


def rated_movie_stats(ratings: DataFrame) -> DataFrame:
    """Row count and mean rating per movieId of a raw ratings export."""
    types = dict(ratings.dtypes)
    typed = ratings.select(
        lenient_number("movieId", "bigint", ratings.schema["movieId"].dataType).alias("movieId"),
        (F.col("rating").try_cast("double") if types["rating"] == "string" else F.col("rating").cast("double")).alias("rating"),
    )
    return group_stats(typed, ["movieId"])


def top_rated_frame(ratings: DataFrame, k: int = TOP_RATED_K, more_than: int = TOP_RATED_MIN_ROWS) -> DataFrame:
    """Best ``k`` movies by mean rating among those with more than ``more_than`` rows."""
    stats = rated_movie_stats(ratings).where(F.col("cnt_ratings") > more_than)
    return top_k(stats, mean_order(), k).withColumn("position", F.col("position").cast("int"))


def stage_movies(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    run_date: str,
    fmt: str = "parquet",
    table: str = "default.stage_movies",
    partition_by: Sequence[str] = PARTITION_BY,
) -> str:
    """Stage the catalogue; overwrite ``<sink>/stage_movies`` and register it."""
    path = f"{sink_dir}/stage_movies"
    save_and_register(clean_movies(load_as_text(spark, source_dir, "movies", fmt), run_date), table, path, partition_by)
    return path


def stage_tags(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    run_date: str,
    fmt: str = "parquet",
    table: str = "default.stage_tags",
    partition_by: Sequence[str] = PARTITION_BY,
) -> str:
    """Stage the tag export; overwrite ``<sink>/stage_tags`` and register it."""
    path = f"{sink_dir}/stage_tags"
    save_and_register(clean_tags(load_as_text(spark, source_dir, "tags", fmt), run_date), table, path, partition_by)
    return path


def stage_ratings(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    run_date: str,
    fmt: str = "parquet",
    table: str = "default.ratings",
    name: str = "ratings",
    keys: Sequence[str] = RATING_KEYS,
    partition_by: Sequence[str] = PARTITION_BY,
) -> str:
    """Upsert the cleaned ratings export into ``<sink>/ratings`` on (userId, movieId).

    The first run creates and registers the table; later runs merge, every
    column (run_date included) being assigned on match and on insert. ``partition_by``
    only matters for the first run.
    """
    batch = clean_ratings(load_input(spark, source_dir, name, fmt), run_date)
    path = f"{sink_dir}/ratings"
    upsert_table(batch, path, list(keys), table_name=table, partition_by=partition_by)
    return path


def movie_genres(spark: SparkSession, source_dir: str, sink_dir: str, run_date: str, fmt: str = "parquet") -> str:
    """One row per movie and genre; overwrite ``<sink>/movie_genres``, no catalog entry."""
    path = f"{sink_dir}/movie_genres"
    save_table(genre_rows(load_as_text(spark, source_dir, "movies", fmt), run_date), path, PARTITION_BY)
    return path


def top_rated(spark: SparkSession, source_dir: str, sink_dir: str, run_date: str, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Write the ids of the ten best-rated movies, best first, as one CSV file.

    Returns the report folder and the ranked rows (position, movieId,
    cnt_ratings, avg_rating). The ranking is computed once and checkpointed
    (ten rows), so the report and the returned rows agree.
    """
    path = f"{sink_dir}/top_rated"
    ranked = top_rated_frame(load_input(spark, source_dir, "ratings", fmt)).checkpoint(eager=True)
    write_single_csv(ranked.orderBy("position").select("movieId"), path)
    return path, ranked


DATASETS = ("stage_movies", "stage_tags", "ratings", "movie_genres", "top_rated")


def stored_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows stored in each dataset of a sink folder (dataset, n_rows); 0 for one never written."""
    counts = []
    for dataset in DATASETS:
        path = f"{sink_dir}/{dataset}"
        read = read_csv_as_text if dataset == "top_rated" else read_table
        counts.append((dataset, read(spark, path).count() if path_exists(spark, path) else 0))
    return spark.createDataFrame(counts, "dataset string, n_rows bigint")


def daily_run(spark: SparkSession, source_dir: str, sink_dir: str, run_date: str, fmt: str = "parquet") -> DataFrame:
    """Run the five jobs for one run date, in order; a failing job stops the run.

    Returns one row per written dataset with its stored row count.
    """
    for job in (stage_movies, stage_tags, stage_ratings, movie_genres, top_rated):
        job(spark, source_dir, sink_dir, run_date, fmt)
    return stored_counts(spark, sink_dir)
