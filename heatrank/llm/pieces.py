"""Tokenize documents, split them into pieces that fit a sequence, and assemble packed sequences.

Token ids are stored as one binary value of little-endian uint32s, the layout that trainers
memory-map. Spark can slice, checksum and concatenate it without decoding individual ids.
"""

import os
import struct
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    substring,
    when,
)
from tokenizers import Tokenizer

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import (
    ROW_COLUMN,
    valid_utf8_or_empty,
    iter_slices,
    unpack_row_struct,
    row_struct,
)

ID_BYTES = 4
TEXT_SLICE_BYTES = 2**23

# Uncached words are encoded in batches of this size, joined by a rare single-token separator.
WORDS_PER_CALL = 200
WORD_SEPARATOR = " ~ "

# Once a worker's cache reaches this size, all words not in the current batch are evicted.
MAX_CACHE_BYTES = 48 * 2**20


class WordTokenizer:
    """A tokenizer that encodes each word independently and caches the result.

    Requires a ``tokenizers`` file that drops whitespace. Because words repeat, this is several
    times faster than encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        probe = " One's two,\t3\n\nfour  five "
        if _encode(tokenizer, probe).tobytes() != b"".join(
            _encode_words(tokenizer, probe.split())
        ):
            raise ValueError(f"the tokenizer in {path} does not drop white space")
        state = SimpleNamespace(definition=definition, tokenizer=None, known=None)
        self._state = spark.sparkContext.broadcast(state)

    def encode(self, text: Column, end_id: int | None = None) -> Column:
        """Encode text as packed ids, appending ``end_id`` if given. Null is treated as empty."""
        state = self._state

        @arrow_udf("binary")
        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for text_slice in iter_slices(texts, TEXT_SLICE_BYTES):
                    yield _encode_texts(text_slice, state.value)

        ids = encode_words(valid_utf8_or_empty(text))
        return ids if end_id is None else concat(ids, lit(struct.pack("<I", end_id)))


def split_into_pieces(
    documents: DataFrame, capacity: int, ids_column: str = "ids"
) -> DataFrame:
    """Split documents into pieces of at most ``capacity`` token ids.

    Returns one row per piece, with ``piece``, ``start``, ``length`` and ``ids`` columns. Only
    documents longer than ``capacity`` are split, and only their last piece may be shorter.
    Documents with null or empty ids produce no rows. Duplicate rows are split independently.
    """
    rows = documents.select(
        F.struct(
            *(quoted_col(name) for name in documents.columns if name != ids_column)
        ).alias(ROW_COLUMN),
        quoted_col(ids_column).alias("ids"),
    )
    last_index = (octet_length("ids") / ID_BYTES).cast("bigint") - 1
    starts = when(last_index >= 0, sequence(lit(0), last_index, lit(capacity)))
    exploded = rows.select("*", posexplode(starts).alias("piece", "start"))
    first_byte = (col("start") * ID_BYTES + 1).cast("int")
    return unpack_row_struct(
        exploded,
        piece=col("piece"),
        start=col("start"),
        length=least(last_index + 1 - col("start"), lit(capacity)),
        ids=substring("ids", first_byte, capacity * ID_BYTES),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing piece start offsets in ``boundaries``."""
    pieces = packed_pieces.select("sequence_id", "offset", "ids").dropna()
    sorted_pieces = sort_array(collect_list(row_struct())).alias("pieces")
    all_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            all_ids.alias("ids"),
            col("pieces.offset").alias("boundaries"),
        )
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    """Yield the packed ids of each word, batching words to amortize tokenizer call overhead."""
    sep_ids = _encode(tokenizer, WORD_SEPARATOR)
    for batch in batched(words, WORDS_PER_CALL):
        ids = _encode(tokenizer, WORD_SEPARATOR.join(batch))
        sep_indices = (
            np.flatnonzero(ids == sep_ids[0]) if len(sep_ids) == 1 else np.empty(0, int)
        )
        if len(sep_indices) == len(batch) - 1:
            packed, ends = ids.tobytes(), [
                -ID_BYTES,
                *(sep_indices * ID_BYTES).tolist(),
                ids.nbytes,
            ]
            yield from [
                packed[prev_end + ID_BYTES : end] for prev_end, end in pairwise(ends)
            ]
        else:
            # A word contains the separator token, so fall back to encoding words individually.
            yield from (_encode(tokenizer, word).tobytes() for word in batch)


def _encode_texts(texts: pa.Array, state: SimpleNamespace) -> pa.Array:
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    if state.tokenizer is None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state.tokenizer = _load_tokenizer(state.definition)
        state.known = _build_word_table(state.tokenizer, pa.array([], pa.string()))
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    cached = state.known.filter(pc.is_in(state.known["word"], words))
    uncached = _build_word_table(
        state.tokenizer, words.filter(pc.invert(pc.is_in(words, cached["word"])))
    )
    batch_table = pa.concat_tables([cached, uncached])
    cache_has_capacity = state.known.nbytes < MAX_CACHE_BYTES
    state.known = (
        pa.concat_tables([state.known, uncached]) if cache_has_capacity else batch_table
    )

    ids = (
        batch_table["ids"]
        .combine_chunks()
        .take(pc.index_in(words, batch_table["word"]))
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids.take(encoded.indices)), b""
    )


def _build_word_table(tokenizer: Tokenizer, words: pa.Array) -> pa.Table:
    ids = pa.array(_encode_words(tokenizer, words.to_pylist()), pa.binary())
    return pa.table({"word": words, "ids": ids})
