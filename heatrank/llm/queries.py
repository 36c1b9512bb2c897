"""Queries that apply the operators to full tables using the corpus build settings.

When an operator's output is as large as its input, the query returns digests instead, which can be
used to compare runs.
"""

import os
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha1,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatrank.functions.parsing import prevent_inlining
from heatrank.llm.bpe import BytePairTokenizer
from heatrank.llm.chat import format_conversations
from heatrank.llm.chat_template import extract_masked_text, parse_turns
from heatrank.llm.exact_dedup import mark_exact_duplicates, collapse_whitespace
from heatrank.llm.frames import rows_to_batches, iter_rows
from heatrank.llm.near_dedup import SimilaritySettings, find_near_duplicate_groups
from heatrank.llm.neighbours import VectorIndex
from heatrank.llm.packing import pack_best_fit
from heatrank.llm.pieces import WordTokenizer, split_into_pieces
from heatrank.llm.quality import QualityClassifier, filter_trusted_documents
from heatrank.llm.sharding import assign_shards, write_shards
from heatrank.llm.url_filter import ALLOW, BLOCK, classify_urls
from heatrank.llm.warc_reader import read_warc, resolve_revisits
from heatrank.llm.warc_writer import PAGE_ID_FIELD, write_warc
from heatrank.storage import materialize, new_scratch_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
SHARD_BYTES = 32 * 2**20

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
       sha256(text) AS text_sha256
FROM squeezed
WINDOW copies AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    ids = prevent_inlining(tokenizer.encode(col("text"))).alias("ids")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", ids)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return the 20 nearest neighbours of every 20th one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the trusted documents and return every document's perplexity and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    trusted = filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    return QualityClassifier.train(trusted).classify(documents).drop("text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return metadata for each page."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    metadata = read_warc(spark, output_dir).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        materialize(metadata), ["page_id", *payload_columns]
    ).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with ``ids`` and their checksum."""
    tokenizer = WordTokenizer(
        documents.sparkSession, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    ids = tokenizer.encode(col("text"), END_OF_DOCUMENT_ID).alias("ids")
    pieces = split_into_pieces(documents.select("doc_id", ids), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence, offset and token id checksum of every document piece."""
    return pack_best_fit(
        token_pieces(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the best-fit plan for packing all documents into training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id and size of its exact-duplicate group."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(collapse_whitespace(col("text")), 256)
    return mark_exact_duplicates(texts).withColumn("text_sha256", digest).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 80% word bigram similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(words=2)
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 32 MiB and return their shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    written = write_shards(sharded, output_dir or new_scratch_path(spark, "shards"))
    return written.select("doc_id", "shard", "row_bytes")


def url_verdicts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each page using :data:`URL_RULES` and trust propagation over ``links``."""
    rules_table = pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    rules = pages.sparkSession.createDataFrame(rules_table)
    return classify_urls(pages.select("page_id", "url"), rules, links).drop("url")


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, then hash the turns and masked text parsed back from the windows.

    SHA-256 is sequential, so each conversation's windows are streamed through a single task.
    """
    tokenizer = BytePairTokenizer(
        turns.sparkSession, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    windows = format_conversations(turns, tokenizer)
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, i: i >= col("repeated_turns")
    )
    parsed = windows.select(
        "conv_id",
        "token_offset",
        new_turns.alias("turns"),
        extract_masked_text(col("text"), col("loss_spans")).alias("masked"),
        length("text").alias("length"),
    )
    digest_schema = StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_windows bigint"
    )
    schema = StructType([windows.schema["conv_id"], *digest_schema])

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), itemgetter("conv_id"))
        return rows_to_batches(
            (_digest_conversation(*group) for group in groups), to_arrow_schema(schema)
        )

    sorted_windows = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "token_offset"
    )
    return sorted_windows.mapInArrow(digest_partition, schema)


def _digest_conversation(
    conv_id: Any, windows: Iterator[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = sha256()
    loss_hash = sha256()
    totals = Counter()
    for window in windows:
        for turn in window["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(window["masked"].encode())
        totals.update(
            n_turns=len(window["turns"]),
            loss_chars=len(window["masked"]),
            formatted_chars=window["length"],
            n_windows=1,
        )
    return dict(
        totals,
        conv_id=conv_id,
        turns_sha256=turns_hash.hexdigest(),
        loss_sha256=loss_hash.hexdigest(),
    )
