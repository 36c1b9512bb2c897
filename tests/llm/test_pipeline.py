"""Test end to end that the packed output reflects every pipeline stage."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from heatrank.llm.pieces import assemble_sequences
from heatrank.llm.queries import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.corpus import make_documents, generate_sentence, with_conflicting_columns
from tests.support import frame, collect_sorted_rows


def run_pipeline(spark, data_dir, rows, labels):
    documents_df = frame(spark, "doc_id bigint, text string, lang string", rows)
    with_conflicting_columns(documents_df, "kept", "key", "ids").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = frame(spark, "doc_id bigint, quality int, toxic int", labels)
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_drops_low_quality_and_duplicate_documents_and_packs_the_rest(spark, tmp_path):
    rng = random.Random(13)
    clean_rows = [(i, generate_sentence(rng, 200), "en") for i in range(80)]
    clean_rows += [
        (80, generate_sentence(rng, 9_000), None),
        (None, generate_sentence(rng, 200), "en"),
    ]
    rows_to_drop = [
        clean_rows[0],
        (100, clean_rows[1][1].replace(" ", " \n"), "en"),
        (101, clean_rows[2][1] + " bal ban.", "en"),
        (102, "BUY!! NOW!! " * 50, "en"),
        (103, None, None),
        (104, "", "en"),
    ]
    packed_df = run_pipeline(
        spark, tmp_path, clean_rows + rows_to_drop, [(i, 1, 0) for i in range(60)]
    )
    first_pieces = collect_sorted_rows(packed_df.filter("piece = 0").select("doc_id"))
    assert first_pieces == [(None,), *zip(range(81))]


def test_stored_sequences_preserve_all_document_tokens(spark, tmp_path):
    rng = random.Random(14)
    texts = [generate_sentence(rng, num_words) for num_words in (5, 300, 700, 9_000)]
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents(spark, enumerate(texts)), ""
    )
    packed_df.write.parquet(str(tmp_path / "packed"))
    stored_df = spark.read.parquet(str(tmp_path / "packed"))
    sequences = dict(
        assemble_sequences(stored_df).select("sequence_id", "ids").collect()
    )
    actual = [[] for _ in texts]
    for piece in stored_df.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        actual[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert actual == [[*token_ids, END_OF_DOCUMENT_ID] for token_ids in encoded]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []
