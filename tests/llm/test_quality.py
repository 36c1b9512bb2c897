"""Test that the sharded model matches reference Kneser-Ney and the classifier rejects low-quality text."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from heatrank.llm.kneser_ney import (
    LanguageModel,
    ModelSettings,
    compute_modified_discounts,
)
from heatrank.llm.ngrams import Ngrams
from heatrank.llm.quality import QualityClassifier, filter_trusted_documents
from heatrank.llm.queries import read_table
from heatrank.llm.symbols import (
    END,
    START,
    UNKNOWN,
    CodedTexts,
    hash_words,
    hash_word_shapes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model over unhashed words."""

    def __init__(self, texts, order):
        self.order = order
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = compute_modified_discounts(
                [counts_of_counts[freq] for freq in (1, 2, 3, 4)]
            )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts
        self.words = {word for text in texts for word in text.encode().split()}
        self.shapes = Counter(map(self.shape, self.words))
        self.vocabulary = [*self.words, END, UNKNOWN, b"any unseen word"]

    def shape(self, word):
        return hash_word_shapes(pa.array([word.decode()]))[0]

    def share(self, symbol):
        if symbol == UNKNOWN:
            return 1 / len(self.vocabulary)
        if symbol == END or symbol in self.words:
            return 1
        return max(self.shapes[self.shape(symbol)], 1) / (len(self.words) + 1)

    def ngrams(self, text):
        words = text.encode().split()
        symbols = [
            UNKNOWN if i > 1 and words[i - 2] == words[i - 1] == word else word
            for i, word in enumerate(words)
        ]
        padded = [START] * (self.order - 1) + symbols + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(symbols) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.after[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + total_discount * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        probabilities = [
            self.probability(ngram) * self.share(ngram[-1])
            for ngram in self.ngrams(text)
        ]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


def test_computes_discounts_from_counts_of_counts():
    assert compute_modified_discounts([100, 50, 30, 15]) == pytest.approx(
        [0, 0.5, 1.1, 2.0]
    )
    assert compute_modified_discounts([5, 0, 0, 0]) == pytest.approx([0, 0.5, 1.0, 1.5])


def test_encodes_words_as_hashes_or_unknown_and_records_shapes():
    encoded = CodedTexts.of(pa.array([" the Öl, 3.14 the the the", "", "the ###"]), 3)
    word_hashes = the, oil, number, marks = hash_words(
        pa.array(["the", "Öl,", "3.14", "###"])
    )
    expected = [the, oil, number, the, the, UNKNOWN, END, END, the, marks, END]
    assert encoded.symbols[encoded.codes[1]].tolist() == expected
    assert encoded.owners.tolist() == [0] * 7 + [1] + [2] * 3
    shapes = encoded.shapes[np.searchsorted(encoded.symbols, word_hashes)]
    assert shapes.tolist() == hash_words(pa.array(["x", "Xx,", "9.9", "###"])).tolist()


def test_ngram_codes_wider_than_64_bits_do_not_collide():
    codes = np.random.default_rng(3).integers(0, 50_000, (5, 20_000))
    ngrams, _ = Ngrams.count(np.arange(50_000), np.hstack([codes, codes[:, :100]]))
    ngrams = Ngrams.from_row(ngrams.to_row(0).to_pylist()[0])
    expected = Counter(zip(*codes)) + Counter(zip(*codes[:, :100]))
    assert list(zip(zip(*ngrams.symbols[ngrams.codes]), ngrams.counts)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_perplexities_match_reference_model(spark, many_partitions, order):
    rng = random.Random(order)
    train_texts = [generate_sentence(rng, rng.randrange(1, 60)) for _ in range(80)] + [
        ""
    ]
    eval_texts = (
        [generate_sentence(rng, 400) for _ in range(10)]
        + train_texts[:3]
        + EDGE_CASE_TEXTS[1:8]
    )
    settings = ModelSettings(order, least_shards=1, task_bytes=2_000)
    model = LanguageModel.train(make_documents(spark, enumerate(train_texts)), settings)
    reference = ReferenceKneserNeyModel(train_texts, order)
    context = reference.ngrams(train_texts[0])[1][:-1]
    total_prob = sum(
        reference.probability((*context, symbol)) for symbol in reference.vocabulary
    )
    assert total_prob == pytest.approx(1) and model.shards > 3
    assert model.smoothing.size == len(reference.vocabulary) > 180

    scored_rows = collect_sorted_rows(
        model.perplexities(
            make_documents(spark, enumerate(eval_texts)).toDF("key", "text")
        )
    )
    expected = [reference.perplexity(text) for text in eval_texts]
    assert [perplexity for _, perplexity, _ in scored_rows] == pytest.approx(
        expected, rel=1e-5
    )
    assert [num_words for *_, num_words in scored_rows] == [
        len(text.encode().split()) for text in eval_texts
    ]


def test_skewed_shard_with_half_the_load_gets_a_quarter_of_the_tasks(spark):
    text = " ".join(f"the word{i % 40}" for i in range(400))
    model = LanguageModel.train(
        make_documents(spark, [(1, text)]), ModelSettings(least_shards=500)
    )
    assert model.shards == 500 and model.loads.sum() == 801
    tasks_per_shard = model.lanes(1_000)
    assert tasks_per_shard[hash_words(pa.array(["the"]))[0] % model.shards] >= 250
    assert (
        tasks_per_shard.min() >= 500 // model.shards
        and tasks_per_shard.sum() <= 1_000 + model.shards
    )


def test_applies_per_language_cutoffs_and_classifies_edge_cases(spark):
    rng = random.Random(8)
    varied_rows = [(i, generate_sentence(rng, 80), "varied") for i in range(100)]
    plain_rows = [(i, "One two three. " * (20 + i), "plain") for i in range(100)]
    classifier = QualityClassifier.train(
        frame(spark, SCHEMA, [*varied_rows, *plain_rows, (None,)])
    )
    text = generate_sentence(rng, 80)
    rows = [
        (None, text, "varied", True),
        (1, text, "varied", True),
        (1, text, "varied", True),
        (2, text, "plain", False),
        (3, text, None, True),
        (4, text, "unheard of", True),
        (5, generate_sentence(rng, 50_000), "varied", True),
        (6, "bal " * 80, "varied", False),
        (7, text.upper().replace(" ", "!! "), "varied", False),
        (8, None, "varied", False),
        (9, "", "varied", False),
    ]
    df = with_conflicting_columns(
        frame(spark, SCHEMA, rows), "key", "language", "cutoff"
    )
    classified_df = classifier.classify(df).select(
        "doc_id", "text", "lang", "kept", "key", "language"
    )
    assert collect_sorted_rows(classified_df) == [
        (*row, "key", "language") for row in rows
    ]
    assert classifier.classify(df.limit(0)).collect() == []


def test_vocabulary_grows_with_training_data(spark):
    for num_words in (100, 10_000):
        text = " ".join(f"word{i}" for i in range(num_words))
        model = LanguageModel.train(make_documents(spark, [(1, text)]))
        assert model.lexicon.size == num_words


def test_retains_rare_word_ngrams_in_large_vocabulary(spark):
    words = [f"word{i}" for i in range(70_000)]
    model = LanguageModel.train(make_documents(spark, [(1, " ".join(words))]))
    eval_texts = [
        " ".join(words[50_000:50_100]),
        " ".join(reversed(words[50_000:50_100])),
    ]
    scored_df = model.perplexities(
        make_documents(spark, enumerate(eval_texts)).toDF("key", "text")
    )
    (_, forward_perplexity, _), (_, reversed_perplexity, _) = collect_sorted_rows(
        scored_df
    )
    assert reversed_perplexity > 1_000 * forward_perplexity


def test_rejects_random_letters_formatted_as_prose(spark, sample_dir):
    corpus_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rng = random.Random(21)

    def generate_gibberish_sentence():
        words = ("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(10))
        return " ".join(words).capitalize() + "."

    rows = [
        (i, " ".join(generate_gibberish_sentence() for _ in range(20)), "en")
        for i in range(5)
    ]
    classifier = QualityClassifier.train(filter_trusted_documents(corpus_df, labels_df))
    assert classifier.drop_rejected(frame(spark, SCHEMA, rows)).collect() == []


def test_rejects_low_quality_text_despite_short_training_documents(spark):
    rng = random.Random(22)
    long_rows = [(i, generate_sentence(rng, 200), "en") for i in range(60)]
    short_rows = [(i, "?" * (i + 1), "en") for i in range(12)]
    classifier = QualityClassifier.train(frame(spark, SCHEMA, long_rows + short_rows))
    text = generate_sentence(rng, 400)
    df = frame(spark, SCHEMA, [(1, text, "en"), (2, text.replace("l ", "l# "), "en")])
    assert collect_sorted_rows(classifier.drop_rejected(df).select("doc_id")) == [(1,)]


def test_rejects_normal_length_spam_despite_short_text_tolerance(spark):
    rng = random.Random(23)
    trusted_rows = [(i, generate_sentence(rng, 200), "en") for i in range(100)]
    classifier = QualityClassifier.train(frame(spark, SCHEMA, trusted_rows))
    text = generate_sentence(rng, 100)
    # Synthetic spam: append symbols to every tenth word.
    spam = " ".join(word + "$$$" * (i % 10 == 5) for i, word in enumerate(text.split()))
    classified_df = classifier.classify(
        frame(spark, SCHEMA, [(1, text, "en"), (2, spam, "en")])
    )
    assert collect_sorted_rows(classified_df.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
    ]
    assert classified_df.first().cutoff < 1.25 * classifier.common_cutoff


def test_keeps_all_rows_when_training_set_is_empty(spark):
    df = frame(spark, SCHEMA, [(1, "### ###", "en"), (2, None, None)])
    assert collect_sorted_rows(
        QualityClassifier.train(df.limit(0)).drop_rejected(df)
    ) == collect_sorted_rows(df)


def test_trusts_only_labelled_documents_without_negative_labels(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, 1, None),
        (5, None, 0),
    ]
    labels_df = frame(
        spark, "doc_id bigint, quality int, toxic int", [*label_rows, (None, 1, 0)]
    )
    df = make_documents(spark, [(doc_id, "text") for doc_id in (None, *range(7))])
    assert collect_sorted_rows(filter_trusted_documents(df, labels_df)) == [
        (1, "text"),
        (4, "text"),
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    corpus_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = QualityClassifier.train(
        filter_trusted_documents(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = classifier.classify(corpus_df).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
