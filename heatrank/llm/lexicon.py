"""Word shape probabilities for unseen words, estimated from the trusted corpus's distinct words.

The n-gram model treats all unseen words alike. Shapes distinguish a new name from a run of symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from heatrank.llm.frames import cleanup_shuffles, iter_slices
from heatrank.llm.symbols import (
    TEXT_SLICE_BYTES,
    hash_words,
    hash_word_shapes,
    split_words,
)
from heatrank.operators.lookup import Lookup
from heatrank.storage import materialize


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary size and the number of distinct ``words`` per ``shape``."""

    size: int
    shapes: Lookup

    @classmethod
    def learn(cls, texts: DataFrame) -> "Lexicon":
        """Build a lexicon from the distinct words in the ``text`` column."""
        words = texts.select("text").mapInArrow(
            _extract_distinct_words, "word bigint, shape bigint"
        )
        shape_counts = (
            words.distinct().groupBy("shape").agg(count(lit(1)).alias("words"))
        )
        shapes = Lookup(materialize(shape_counts))
        cleanup_shuffles(shape_counts)
        return cls(shapes.frame.agg(F.sum("words")).first()[0] or 0, shapes)

    def with_shares(self, df: DataFrame) -> DataFrame:
        """Add each ``shape``'s ``share`` of the vocabulary. An unseen shape counts as one word."""
        share = coalesce("words", lit(1)) / (self.size + 1)
        return (
            self.shapes.join(df, ["shape"], "left")
            .withColumn("share", share)
            .drop("words")
        )


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], TEXT_SLICE_BYTES):
            words = split_words(chunk)[0].unique()
            yield pa.record_batch(
                {"word": hash_words(words), "shape": hash_word_shapes(words)}
            )
