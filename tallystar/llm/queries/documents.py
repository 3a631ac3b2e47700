"""Queries over the `documents` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallystar.llm import pii
from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.decontamination import find_leaks
from tallystar.llm.language_model import score_documents
from tallystar.llm.merging import ID_BYTES
from tallystar.llm.near_duplicates import find_near_duplicates
from tallystar.llm.quality import QualityModel
from tallystar.llm.queries import in_fold, read_table
from tallystar.llm.repeated_lines import LineDeduplicator

MIN_QUALITY = 0.7
# (holdout fold, number of folds) for each model.
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (0, 10)
LINE_DEDUPLICATOR = LineDeduplicator(min_documents=3, min_length=20, keep="last")


def tokenize(documents: DataFrame) -> DataFrame:
    """Return each document's packed token IDs, with SHA-256 digests of the IDs and the decoded bytes."""
    encoded = documents.select(
        "doc_id", BytePairCodec.load().round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        (length("coded.packed_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("coded.packed_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.packed_ids",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests for verifying its encoding and decoding."""
    return tokenize(read_table(spark, folder, "documents")).drop("packed_ids")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the base PII types."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    detections = read_table(spark, folder, "documents").select(
        "doc_id", pii.detect_pii("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train a classifier on the folder's quality labels, holding out 25% of them for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return QualityModel.train(documents, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the `MIN_QUALITY` threshold."""
    documents = read_table(spark, folder, "documents")
    score = train_quality_model(documents, folder).score("text")
    scores = documents.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability and perplexity under a model of nine tenths of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), trains=~in_fold(*LANGUAGE_HOLDOUT)
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a digest of the deduplicated text."""
    report = LINE_DEDUPLICATOR.report(read_table(spark, folder, "documents"))
    return report.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )
