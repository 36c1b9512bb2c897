"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last only filter rows, preserving every input column. Null text is treated as empty,
long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from heatrank.llm.exact_dedup import drop_exact_duplicates
from heatrank.llm.near_dedup import drop_near_duplicates
from heatrank.llm.packing import pack_best_fit
from heatrank.llm.quality import QualityClassifier, filter_trusted_documents
from heatrank.llm.queries import SEQUENCE_TOKENS, read_table, token_pieces
from heatrank.storage import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there is no trusted text, all rows are kept.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return QualityClassifier.train(
        filter_trusted_documents(corpus, labels)
    ).drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep each cluster's smallest id."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of every row, including duplicates, into 4,096-token sequences.

    Each chunk keeps its token ``ids``; concatenate the chunks in offset order to build a sequence.
    """
    return pack_best_fit(token_pieces(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
