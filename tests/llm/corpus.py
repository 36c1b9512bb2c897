"""Helpers for building synthetic text and small test DataFrames."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

WORDS = [
    first + second + third
    for first in "bdklmnprst"
    for second in "aeiou"
    for third in "lnrs"
]

# Synthetic cases: unusual whitespace, combining marks, mixed scripts, special tokens and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b \n\n c\t\r\n\x0b\x0c  ",
    "It's they'RE  'll don't 12,345.6",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul 漢字かな ١٢٣ Ⅻ 🙂🙂 𝒜𝒷 x\u0558y \U00011de0",
    "<|endoftext|>a <|endoftext|> <|endoftext| <|startoftext|>",
    "a" * 30_001,
    "ab " * 40_000,
]


def generate_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of words sampled from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(rng.choices(WORDS, weights, k=num_words)).capitalize() + "."


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with ``num_partitions`` partitions."""
    return frame(spark, "doc_id bigint, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to test for name collisions, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in (*names, "row", "dotted.name")})


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))
