"""An interpolated modified Kneser-Ney model whose counts stay sharded across the cluster.

The model keeps the full training vocabulary. N-grams are sharded by their pivot, the second-to-last
symbol. This co-locates each n-gram with its shorter suffixes, their contexts and their continuation
counts, so one join of a text's n-grams with the counts gives fully interpolated probabilities
(Brants et al., "Large language models in machine translation", 2007).

The unigrams are sharded too; only the discounts and a few totals are global. A word's probability
is its unigram probability times a context factor. The preceding word's shard computes the factor,
which depends on the unigram only if the bigram was seen in training. The word's own shard supplies
the unigram probability when it scores the next n-gram, in which the word is the pivot.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    rint,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from heatrank.llm.frames import cleanup_shuffles, iter_rows, iter_slices
from heatrank.llm.lexicon import Lexicon
from heatrank.llm.ngrams import NGRAMS_SCHEMA, Ngrams, merge_by_shard, run_start_mask
from heatrank.llm.packed_counts import (
    COUNTS_SCHEMA,
    Counts,
    sum_counts,
    pack_counts,
    pack,
    unpack,
    unpack_counts,
)
from heatrank.llm.symbols import (
    END,
    NO_SHAPE,
    START,
    TEXT_SLICE_BYTES,
    UNKNOWN,
    CodedTexts,
)
from heatrank.operators.relational import union_all
from heatrank.storage import materialize

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

TEXTS_PER_REQUEST = 2**12

# N-grams take more space than their source text. Large tables are scored in this many sequential
# waves, so that only one wave's shuffle files are on disk at a time.
TASK_WAVES = 4

# Costs are summed as integer multiples of this unit, so the result is independent of row order.
COST_UNIT = 1e-6

COSTS_SCHEMA = "cost bigint, ngrams bigint, ends bigint, shape bigint, unseen bigint"


@dataclass(frozen=True)
class ModelSettings:
    """N-gram order and parallelism: one shard or scoring task per ``task_bytes`` of text."""

    order: int = 3
    least_shards: int = 8
    task_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("the order must be at least 2")


@dataclass(frozen=True)
class SmoothingParams:
    """Global parameters shared by all shards: per-order discounts and unigram totals.

    ``size`` is the vocabulary size, including the end symbol, the unknown symbol and an unseen
    word. ``floor`` is each symbol's uniform share of the discounted mass. ``pairs`` counts the
    distinct bigrams, and ``endings`` counts those that end a text.
    """

    discounts: dict[int, np.ndarray]
    size: int
    floor: float
    pairs: int
    endings: int

    def unigrams(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given continuation counts."""
        return (counts - self.discounts[1][np.minimum(counts, 3)]) / max(
            self.pairs, 1
        ) + self.floor


@dataclass(frozen=True)
class LanguageModel:
    """The lexicon, the packed counts of each shard, and the global smoothing parameters.

    Rows of ``counts`` with null ``codes`` hold unigrams. ``loads`` is the number of training
    n-grams in each shard, including duplicates.
    """

    settings: ModelSettings
    lexicon: Lexicon
    shards: int
    counts: DataFrame
    smoothing: SmoothingParams
    loads: np.ndarray

    @classmethod
    def train(
        cls, texts: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train on the non-null ``text`` column. Empty input produces a uniform model."""
        lexicon = Lexicon.learn(texts)
        num_shards = max(settings.least_shards, _estimate_num_tasks(texts, settings))
        ngrams = _materialize(_count_ngrams(texts, settings.order, num_shards))
        unigrams = _materialize(_count_unigrams(ngrams, num_shards))
        counts = ngrams.unionByName(unigrams, allowMissingColumns=True)
        stats = _collect_count_stats(counts, num_shards)
        loads = np.array([stats["loads"][shard] for shard in range(num_shards)])
        smoothing = _estimate_smoothing(stats, settings.order, lexicon.size)
        return cls(settings, lexicon, num_shards, counts, smoothing, loads)

    def lanes(self, num_tasks: int) -> np.ndarray:
        """Return each shard's replication factor, targeting about ``num_tasks`` scoring tasks.

        Half the tasks are allocated by training load, to reduce skew from frequent words. The rest
        are spread evenly, for words that are far more frequent in scoring than in training.
        """
        shares = (self.loads / max(self.loads.sum(), 1) + 1 / self.shards) / 2
        return np.maximum(np.ceil(shares * num_tasks), 1).astype(np.int32)

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Materialize the ``perplexity`` and ``words`` count of each ``key``'s non-null ``text``.

        Every word and the end of the text are scored. The unseen-word probability is split by word
        shape. A third repeat is scored as the unknown symbol followed by a uniform draw from the
        vocabulary. Rows with the same key must have the same text.
        """
        num_tasks = _estimate_num_tasks(texts, self.settings)
        num_waves = min(max(num_tasks, 1), TASK_WAVES)
        replica_counts = self.lanes(num_tasks // num_waves)
        wave = pmod(xxhash64("key"), lit(num_waves))
        return union_all(
            _materialize(self._score(texts.filter(wave == i), replica_counts))
            for i in range(num_waves)
        )

    def _score(self, texts: DataFrame, replica_counts: np.ndarray) -> DataFrame:
        num_shards = self.shards
        smoothing = self.smoothing
        order = self.settings.order
        key_type = texts.schema["key"].dataType

        num_replicas = lit(replica_counts)[col("shard")]
        partition_offset = lit(np.cumsum(replica_counts) - replica_counts)[col("shard")]
        request_schema = StructType.fromDDL(
            f"{NGRAMS_SCHEMA}, owners binary, shapes binary"
        )
        requests = texts.select("key", "text").mapInArrow(
            lambda batches: _build_scoring_requests(batches, order, num_shards),
            request_schema.add("keys", ArrayType(key_type)),
        )
        requests = requests.withColumn("lane", spark_partition_id() % num_replicas)
        replicas = self.counts.withColumn(
            "lane", explode(sequence(lit(0), num_replicas - 1))
        )
        colocated = (
            replicas.unionByName(requests, allowMissingColumns=True)
            .repartitionById(
                int(replica_counts.sum()), (partition_offset + col("lane")).cast("int")
            )
            .sortWithinPartitions("shard", col("owners").isNotNull())
        )
        cost_schema = StructType(
            [texts.schema["key"], *StructType.fromDDL(COSTS_SCHEMA)]
        )
        costs = colocated.mapInArrow(
            lambda batches: _score_requests(batches, smoothing), cost_schema
        )
        shape_cost = col("unseen") * rint(-log("share") / COST_UNIT).cast("bigint")
        entropy = F.sum(col("cost") + shape_cost) / F.sum("ngrams") * COST_UNIT
        word_count = expr("sum(ngrams) div sum(ends) - 1").alias("words")
        by_text = self.lexicon.with_shares(costs).groupBy("key")
        return by_text.agg(exp(entropy).alias("perplexity"), word_count)


class ModelBlock:
    """Probabilities and back-off weights for a block of pivots, for orders two and above.

    Suffixes and contexts are stored in two tries, keyed by parent index and one more symbol code.
    Unseen entries have index -1, which selects the default at the end of each value array.
    """

    def __init__(self, ngrams: Ngrams, discounts: dict[int, np.ndarray]):
        self._base = len(ngrams.symbols) + 1
        self._orders = []
        suffix = context = ngrams.codes[0].astype(np.int64)
        for order, is_first, adjusted in _iter_adjusted_counts(ngrams):
            code = ngrams.codes[order - 1]
            suffixes = (suffix * self._base + code)[is_first]
            suffix = np.cumsum(is_first) - 1
            keys = context * self._base + code if order > 2 else context
            contexts, context = np.unique(keys, return_inverse=True)
            discount = discounts[order][np.minimum(adjusted, 3)]
            context_ids = context[is_first]
            totals = np.bincount(context_ids, adjusted)
            discounted_probs = np.append(
                (adjusted - discount) / totals[context_ids], 0
            ).astype(np.float32)
            weights = np.append(np.bincount(context_ids, discount) / totals, 1).astype(
                np.float32
            )
            self._orders.append((suffixes, discounted_probs, contexts, weights))

    def probabilities(self, codes: np.ndarray, unigram_probs: np.ndarray) -> np.ndarray:
        """Return the interpolated probability of each n-gram's last symbol given its context."""
        suffix = codes[0]
        context = codes[0]
        result = unigram_probs
        for order, (suffixes, discounted_probs, contexts, weights) in enumerate(
            self._orders, 2
        ):
            code = codes[order - 1]
            suffix = _find_key_indices(suffixes, suffix * self._base + code)
            context = _find_key_indices(
                contexts, context * self._base + code if order > 2 else context
            )
            result = discounted_probs[suffix] + weights[context] * result
        return result


class ModelShard:
    """One shard's blocks, and the unigram counts of its pivots and the words that follow them."""

    def __init__(self, ngrams: Ngrams, unigrams: Counts, smoothing: SmoothingParams):
        self._smoothing = smoothing
        self._symbols = ngrams.symbols
        self._words = unigrams[0]
        self._continuations = np.append(unigrams[1], 0)
        self._blocks = [
            ModelBlock(block, smoothing.discounts) for block in ngrams.blocks()
        ]

    def costs(self, query: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's negative log-probability term and whether its pivot is unseen.

        The start symbol is the pivot of one n-gram per text, which carries the end's unigram cost.
        """
        smoothing, (pivot, last) = self._smoothing, query.codes[:2]
        counts = self._continuations[_find_key_indices(self._words, query.symbols)]
        unigram_probs = smoothing.unigrams(
            np.where(query.symbols == START, smoothing.endings, counts)
        )
        symbol_indices = _find_key_indices(self._symbols, query.symbols)
        block_probs = [
            block.probabilities(
                symbol_indices[query_block.codes], unigram_probs[query_block.codes[1]]
            )
            for block, query_block in zip(self._blocks, query.blocks())
        ]
        unknown_penalty = np.where(query.symbols == UNKNOWN, smoothing.size, 1)
        factors = np.concatenate(block_probs) / (unigram_probs * unknown_penalty)[last]
        return -np.log(factors * unigram_probs[pivot]), (counts == 0)[pivot]


def compute_modified_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute Chen and Goodman's discounts from the numbers of n-grams seen one to four times."""
    counts = dict(enumerate(counts_of_counts, 1))
    if all(counts.values()):
        scale = counts[1] / (counts[1] + 2 * counts[2])
        discounts = [k - (k + 1) * scale * counts[k + 1] / counts[k] for k in (1, 2, 3)]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _estimate_num_tasks(texts: DataFrame, settings: ModelSettings) -> int:
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0]
    return math.ceil((total_bytes or 0) / settings.task_bytes)


def _materialize(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    cleanup_shuffles(df)
    return materialized


def _count_ngrams(texts: DataFrame, order: int, num_shards: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], TEXT_SLICE_BYTES):
                encoded = CodedTexts.of(chunk, order)
                for shard, indices in _group_by_shard(
                    encoded.symbols[encoded.codes[0]], num_shards
                ):
                    yield Ngrams.count(encoded.symbols, encoded.codes.take(indices, 1))[
                        0
                    ].to_row(shard)

    return merge_by_shard(
        texts.select("text").mapInArrow(count_partition, NGRAMS_SCHEMA), num_shards
    )


def _count_unigrams(ngrams: DataFrame, num_shards: int) -> DataFrame:
    """Compute continuation counts for each shard's own symbols and the symbols that follow them.

    Partial bigram counts are shuffled to the last symbol's shard, which sends back the totals.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            table = Ngrams.from_row(row)
            pivot, last = table.codes[:2]
            counts = np.bincount(last[run_start_mask(pivot) | run_start_mask(last)])
            symbols = table.symbols[np.flatnonzero(counts)]
            counts = counts[counts > 0]
            for owner_shard, indices in _group_by_shard(symbols, num_shards):
                packed = pack_counts(owner_shard, (symbols[indices], counts[indices]))
                yield packed.append_column("sender", pa.array([row["shard"]]))

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for owner_shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            partials = {
                row["sender"]: unpack_counts(row["events"], row["counts"])
                for row in rows
            }
            symbols, totals = sum_counts(*map(np.concatenate, zip(*partials.values())))
            yield pack_counts(owner_shard, (symbols, totals))
            for sender, (sender_symbols, _) in partials.items():
                if sender != owner_shard:
                    yield pack_counts(
                        sender,
                        (
                            sender_symbols,
                            totals[np.searchsorted(symbols, sender_symbols)],
                        ),
                    )

    shuffled = ngrams.mapInArrow(
        emit_partial_counts, f"{COUNTS_SCHEMA}, sender bigint"
    ).repartition(num_shards, "shard")
    return shuffled.sortWithinPartitions("shard").mapInArrow(
        merge_partial_counts, COUNTS_SCHEMA
    )


def _collect_count_stats(counts: DataFrame, num_shards: int) -> dict[str, Counter]:
    """Collect per-shard ``loads``, ``pairs`` and ``endings``, and per-order counts of counts."""

    def iter_row_stats(
        row: dict[str, Any],
    ) -> Iterator[tuple[str, Sequence[int], Sequence[int]]]:
        shard = row["shard"]
        if row["codes"] is None:
            symbols, totals = unpack_counts(row["events"], row["counts"])
            is_local = symbols % num_shards == shard
            yield "pairs", [shard], [totals[is_local].sum()]
            yield "endings", [shard], [totals[is_local & (symbols == END)].sum()]
            orders = [(1, None, totals[is_local])]
        else:
            table = Ngrams.from_row(row)
            yield "loads", [shard], [table.counts.sum()]
            orders = _iter_adjusted_counts(table)
        for order, _, adjusted in orders:
            yield f"order {order}", np.arange(6), np.bincount(
                np.minimum(adjusted, 5), minlength=6
            )

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            for name, items, totals in iter_row_stats(row):
                yield pa.record_batch(
                    {"name": [name] * len(items), "item": items, "total": totals}
                )

    partial_stats = counts.mapInArrow(
        compute_partition_stats, "name string, item bigint, total bigint"
    )
    stats = defaultdict(Counter)
    for name, item, total in (
        partial_stats.groupBy("name", "item").sum("total").collect()
    ):
        stats[name][item] = total
    return stats


def _estimate_smoothing(
    stats: dict[str, Counter], max_order: int, num_words: int
) -> SmoothingParams:
    discounts = {
        order: compute_modified_discounts(
            [stats[f"order {order}"][count] for count in (1, 2, 3, 4)]
        )
        for order in range(1, max_order + 1)
    }
    vocab_size = num_words + 3
    num_bigrams = stats["pairs"].total()
    discounted_mass = sum(
        discounts[1][min(count, 3)] * stats["order 1"][count] for count in range(6)
    )
    floor = (discounted_mass / num_bigrams if num_bigrams else 1) / vocab_size
    return SmoothingParams(
        discounts, vocab_size, floor, num_bigrams, stats["endings"].total()
    )


def _iter_adjusted_counts(
    ngrams: Ngrams,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order from two up, a mask of each suffix's first n-gram, and the adjusted counts.

    Lower orders use continuation counts: the number of distinct symbols preceding a suffix.
    Nothing precedes the start of a text, so suffixes that begin there keep their raw count.
    """
    codes = ngrams.codes
    is_first = run_start_mask(codes[0]) | run_start_mask(codes[1])
    for order in range(2, len(codes)):
        next_is_first = is_first | run_start_mask(codes[order])
        at_start = (ngrams.symbols == START)[codes[order - 1 if order > 2 else 0]]
        increments = np.where(at_start, ngrams.counts, next_is_first)
        yield order, is_first, np.add.reduceat(increments, np.flatnonzero(is_first))
        is_first = next_is_first
    yield len(codes), is_first, ngrams.counts


def _build_scoring_requests(
    batches: Iterable[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request per chunk of texts and shard, with n-gram counts and the texts' ``keys``.

    ``owners`` maps each occurrence to its text, and ``shapes`` holds each distinct pivot's shape.
    """
    chunks = (
        chunk.slice(start, TEXTS_PER_REQUEST)
        for batch in batches
        for chunk in iter_slices(batch, TEXT_SLICE_BYTES)
        for start in range(0, len(chunk), TEXTS_PER_REQUEST)
    )
    for chunk in chunks:
        encoded = CodedTexts.of(chunk["text"], order)
        for shard, indices in _group_by_shard(
            encoded.symbols[encoded.codes[0]], num_shards
        ):
            query, sort_order = Ngrams.count(
                encoded.symbols, encoded.codes.take(indices, 1)
            )
            text_indices = encoded.owners[indices][sort_order]
            pivots = encoded.codes[0][indices][sort_order]
            has_ngrams = np.bincount(text_indices, minlength=len(chunk)) > 0
            keys = pa.ListArray.from_arrays(
                [0, has_ngrams.sum()], chunk["key"].filter(has_ngrams)
            )
            yield (
                query.to_row(shard)
                .append_column(
                    "owners",
                    pa.array([pack((np.cumsum(has_ngrams) - 1)[text_indices])]),
                )
                .append_column(
                    "shapes",
                    pa.array([pack(encoded.shapes[pivots[run_start_mask(pivots)]])]),
                )
                .append_column("keys", keys)
            )


def _score_requests(
    batches: Iterable[pa.RecordBatch], smoothing: SmoothingParams
) -> Iterator[pa.RecordBatch]:
    """Yield each text's cost per shard. Input must be sorted by shard, with model rows first."""
    rows = (
        row | {"keys": keys.values}
        for batch in batches
        for chunk in iter_slices(batch)
        for row, keys in zip(chunk.drop_columns("keys").to_pylist(), chunk["keys"])
    )
    empty = np.empty(0, np.int64)
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        ngrams = Ngrams(empty, np.empty((max(smoothing.discounts), 0), np.int32), empty)
        shard, unigrams = None, [(empty, empty)]
        for row in shard_rows:
            if row["codes"] is None:
                unigrams.append(unpack_counts(row["events"], row["counts"]))
            elif row["owners"] is None:
                ngrams = Ngrams.from_row(row)
            else:
                if shard is None:
                    shard = ModelShard(
                        ngrams,
                        sum_counts(*map(np.concatenate, zip(*unigrams))),
                        smoothing,
                    )
                    ngrams = unigrams = None
                yield from _answer(row, shard)


def _answer(request: dict[str, Any], shard: ModelShard) -> Iterator[pa.RecordBatch]:
    """Yield :data:`COSTS_SCHEMA` rows: per-text totals, then ``unseen`` word counts by shape."""
    query = Ngrams.from_row(request)
    text_indices = unpack(request["owners"])
    keys = request["keys"]
    costs, is_unseen = shard.costs(query)

    def sum_by_text(terms: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, np.repeat(terms, query.counts)).astype(
            np.int64
        )

    sums = {
        "cost": sum_by_text(np.rint(costs / COST_UNIT)),
        "ngrams": np.bincount(text_indices),
        "ends": sum_by_text((query.symbols == END)[query.codes[1]]),
    }
    shape_defaults = {
        "shape": np.full(len(keys), NO_SHAPE),
        "unseen": np.zeros(len(keys), np.int64),
    }
    yield pa.record_batch({"key": keys, **sums, **shape_defaults})

    pivot_shapes = unpack(request["shapes"])[
        np.cumsum(run_start_mask(query.codes[0])) - 1
    ]
    unseen_shapes = np.repeat(np.where(is_unseen, pivot_shapes, NO_SHAPE), query.counts)
    shapes, shape_indices = np.unique(
        unseen_shapes[unseen_shapes != NO_SHAPE], return_inverse=True
    )
    pairs, unseen_counts = np.unique(
        shape_indices * len(keys) + text_indices[unseen_shapes != NO_SHAPE],
        return_counts=True,
    )
    zero_sums = dict.fromkeys(sums, np.zeros_like(unseen_counts))
    shape_columns = {"shape": shapes[pairs // len(keys)], "unseen": unseen_counts}
    yield pa.record_batch(
        {"key": keys.take(pairs % len(keys)), **zero_sums, **shape_columns}
    )


def _group_by_shard(
    symbols: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the indices of its symbols."""
    shard_ids = (symbols % num_shards).astype(np.min_scalar_type(num_shards))
    groups = np.split(
        np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))
    )
    return ((shard, indices) for shard, indices in enumerate(groups) if len(indices))


def _find_key_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys`` (sorted ascending), or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)
