"""The text operators applied to whole tables of a source folder, with production settings.

Each function takes the session and a folder with the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import (
    decontamination,
    exact_dedup,
    language_model,
    lexical_search,
    licenses,
    packing,
    pieces,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: A text is toxic from this score on.
TOXIC = 0.7
#: Words of a benchmark passage that count as contamination.
PASSAGE = 10


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(of: int, remainder: int):
    """Whether a document falls into one of ``of`` folds by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == remainder, F.lit(False))


def piece_file() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel | None:
    """A toxicity model from the labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(~_in_fold(3, 1))
    return toxicity.fit(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the model never saw the labels of those held out."""
    documents = _table(spark, folder, "documents")
    score = toxicity.toxicity_score(documents, F.col("text"), fit_toxicity(spark, folder))
    scored = documents.select("doc_id", _in_fold(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its text again."""
    documents = _table(spark, folder, "documents")
    vocabulary = pieces.shared_pieces(spark, piece_file())
    ids = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "ids", pieces.encode(F.col("text"), vocabulary)
    )
    exact = pieces.decode(F.col("ids"), vocabulary) == F.col("text")
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.notices(spark))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontamination.find_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), PASSAGE
    )
    # Spans are start, end, start, end: their alternating sum is the length covered.
    hit = F.expr("aggregate(passages.spans, 0L, (sum, at) -> at - sum)")
    items = F.col("passages.items")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(items) > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    vocabulary = pieces.shared_pieces(spark, piece_file())
    count = token_counts.token_count(F.col("text"), vocabulary)
    return _table(spark, folder, "documents").select("doc_id", count.alias("n_tokens"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of those not held out."""
    held_out = _in_fold(7, 2)
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scored.withColumn("held_out", ~F.col("learned")).withColumn("perplexity", perplexity).drop("learned")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024, with a checksum of each piece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces_of = packing.tokenized_pieces(_table(spark, folder, "documents"), file.read(), longest=1024, end=2)
    # Only the checksum is moved with a piece while places are found.
    summed = pieces_of.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(summed, packing.Limits(tokens=1024, documents=1024, attention=1024**2))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened coordinates of every embedding."""
    return whitening.whiten(whitening.on_grid(_table(spark, folder, "embeddings")), components=16)
