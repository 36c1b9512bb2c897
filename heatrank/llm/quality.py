"""A quality classifier that rejects documents with much higher perplexity than trusted text.

The language model is trained on three quarters of the trusted texts. Each language's cutoff is a
high quantile of its perplexities on the held-out quarter, multiplied by a margin. The classifier
therefore does not drop a fixed fraction of the corpus, and leaves a clean corpus intact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    grouping,
    lit,
    log,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import (
    document_key,
    valid_utf8_or_empty,
    unpack_row_struct,
    row_struct,
)
from heatrank.llm.kneser_ney import LanguageModel, ModelSettings
from heatrank.operators.lookup import Lookup, join_lookup

HOLDOUT_MODULUS = 4
MIN_HOLDOUT_TEXTS = 10
QUANTILE = 0.99
MARGIN = 2.0

# One rare word can dominate the mean log loss of a short text. Allow this much extra total loss per
# text, roughly that of one unseen word, which barely affects the cutoff for a typical document.
SLACK_NATS = 20.0


@dataclass(frozen=True)
class DocumentColumns:
    """Input column names for the classifier."""

    id: str = "doc_id"
    text: str = "text"
    language: str = "lang"


@dataclass(frozen=True)
class QualityClassifier:
    """A language model with a perplexity ``cutoff`` per ``language`` and a global fallback."""

    model: LanguageModel
    cutoffs: Lookup
    common_cutoff: float | None
    columns: DocumentColumns

    @classmethod
    def train(
        cls,
        trusted: DataFrame,
        quantile: float = QUANTILE,
        margin: float = MARGIN,
        settings: ModelSettings = ModelSettings(),
        columns: DocumentColumns = DocumentColumns(),
    ) -> "QualityClassifier":
        """Fit the model and cutoffs on a train/holdout split of the non-blank trusted texts.

        The split uses a content hash, so duplicates never leak across it and count only once in a
        quantile. Quantiles are weighted by word count so very short texts do not set the cutoff.
        """
        text = valid_utf8_or_empty(quoted_col(columns.text))
        key = struct(
            quoted_col(columns.language).alias("language"),
            xxhash64(text).alias("content"),
        )
        texts = trusted.filter(text.rlike(r"\S")).select(
            key.alias("key"), text.alias("text")
        )
        is_held_out = pmod("key.content", lit(HOLDOUT_MODULUS)) == 0
        model = LanguageModel.train(texts.filter(~is_held_out), settings)

        # Rounding reduces cardinality, keeping the percentile buffer small even for large languages.
        log_quantile = percentile(F.round(log("perplexity"), 2), quantile, col("words"))
        held_out = model.perplexities(texts.filter(is_held_out)).select(
            "key.language", "*"
        )
        cutoff_stats = held_out.rollup("language").agg(
            (exp(log_quantile) * margin).alias("cutoff"),
            (count(lit(1)) >= MIN_HOLDOUT_TEXTS).alias("is_reliable"),
            (grouping("language") == 1).alias("is_common"),
        )
        cutoffs = Lookup(cutoff_stats.filter(col("is_common") | col("is_reliable")))
        global_cutoff = (
            cutoffs.frame.filter("is_common").agg(F.max("cutoff")).first()[0]
        )
        return cls(model, cutoffs, global_cutoff, columns)

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add the full-text ``perplexity``, its ``cutoff``, and a ``kept`` flag to every row.

        The language's cutoff is raised by :data:`SLACK_NATS` averaged over the text's words. Null
        or empty text gets no slack and is scored by the probability of an immediate end of text.
        The cutoff is inclusive. A language that is null or has too few held-out texts falls back
        to the global cutoff; with no held-out texts at all, the cutoff is null and all rows are
        kept. Duplicate rows and null ids are classified normally. Empty input returns no rows.
        """
        output_columns = {name: col(name) for name in ("perplexity", "cutoff", "kept")}
        return unpack_row_struct(self._judge(documents), **output_columns)

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Return the rows that :meth:`classify` marks as kept, with their original columns."""
        return unpack_row_struct(self._judge(documents).filter("kept"))

    def _judge(self, documents: DataFrame) -> DataFrame:
        text = quoted_col(self.columns.text)
        key = document_key(quoted_col(self.columns.id), text).alias("key")
        texts = documents.select(key, valid_utf8_or_empty(text).alias("text"))
        scores = self.model.perplexities(texts)
        rows = documents.select(
            row_struct(), key, quoted_col(self.columns.language).alias("language")
        )
        scored = rows.join(scores.hint("shuffle_hash"), "key")
        slack = when(col("words") > 0, SLACK_NATS / col("words")).otherwise(0.0)
        cutoff = coalesce("cutoff", lit(self.common_cutoff)) * exp(slack)
        passes_cutoff = coalesce(col("perplexity") <= cutoff, lit(True))
        with_cutoffs = self.cutoffs.join(
            scored, ["language"], "left", columns=["cutoff"]
        )
        return with_cutoffs.withColumns({"cutoff": cutoff, "kept": passes_cutoff})


def filter_trusted_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return documents with a good label and no bad or toxic labels, ignoring null labels."""
    is_trusted = (F.min("quality") == 1) & (coalesce(F.max("toxic"), lit(0)) == 0)
    trust_flags = labels.groupBy(quoted_col(id_column).alias("id")).agg(
        is_trusted.alias("is_trusted")
    )
    rows = documents.select(row_struct(), quoted_col(id_column).alias("id"))
    return unpack_row_struct(
        join_lookup(
            rows, trust_flags.filter("is_trusted").select("id"), ["id"], "left_semi"
        )
    )
