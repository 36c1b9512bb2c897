"""Test that WARC archives round-trip and records embedded in payloads are not parsed as top-level records."""

import gzip
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce, col

from heatrank.llm.queries import warc_round_trip
from heatrank.llm.warc_reader import read_warc, resolve_revisits
from heatrank.llm.warc_records import format_record
from heatrank.llm.warc_writer import write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"

# Synthetic, well-formed records that only appear inside payloads.
EMBEDDED_RECORD = format_record({"WARC-Type": "forged"}, b"forged")
NESTED_RECORDS_PAYLOAD = b"\r\n\r\n" + EMBEDDED_RECORD * 20


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path, compress):
    rows = [(i, f"http://a/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "http://b", NESTED_RECORDS_PAYLOAD.decode()),
        (21, "http://c", NESTED_RECORDS_PAYLOAD.decode()),
    ] * 2
    pages_df = frame(
        spark, SCHEMA, [*rows, (None, None, "a" * 30_001), (22, "x\r\nY: é", "")]
    )
    archive_dir = str(tmp_path / "an archive")
    manifest_df = write_warc(
        with_conflicting_columns(pages_df, "page", "payload").repartition(2),
        archive_dir,
        compress,
    )
    assert (
        sum(num_records for _, num_records in collect_sorted_rows(manifest_df))
        == len(rows) + 2
    )

    records_df = resolve_revisits(
        read_warc(spark, archive_dir, split_bytes=1_500 if compress else 30_000)
    )
    payload = coalesce("original.payload", "payload").cast("string")
    result_df = records_df.select(
        col("fields")["page-id"].cast("bigint"), "url", payload, "record_type"
    )
    rows += [(None, "about:blank", "a" * 30_001), (22, "x%0D%0AY:%20é", "")]
    record_types = {None: "revisit", 20: "revisit"}
    expected = [
        (page_id, url, html or "", record_types.get(page_id, "response"))
        for page_id, url, html in rows
    ]
    assert_same_rows(result_df, expected)


def test_ignores_embedded_record_chains_even_when_followed_by_real_records(
    spark, tmp_path
):
    # The last embedded record shares the outer record's terminator, so a real record follows it.
    blocks = [
        b"first",
        NESTED_RECORDS_PAYLOAD[:-4],
        b"",
        NESTED_RECORDS_PAYLOAD,
        b"last",
    ]
    records = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    embedded_members = gzip.compress(EMBEDDED_RECORD) * 9
    outer_member = gzip.compress(
        format_record({"WARC-Type": "resource"}, embedded_members), compresslevel=0
    )
    (tmp_path / "stored.warc.gz").write_bytes(outer_member * 2)
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), split_bytes=300).select(
        "record_type", "payload"
    )
    assert_same_rows(
        result_df,
        [
            ("resource", block)
            for block in [*blocks, embedded_members, embedded_members]
        ],
    )


def test_corrupt_file_error_reports_byte_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        EMBEDDED_RECORD + EMBEDDED_RECORD[:-9] + EMBEDDED_RECORD
    )
    with pytest.raises(
        PythonException, match=f"damaged at byte {len(EMBEDDED_RECORD)}"
    ):
        read_warc(spark, str(tmp_path), split_bytes=50).collect()


def test_empty_input_writes_no_records_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    assert write_warc(frame(spark, SCHEMA, []), archive_dir).collect() == []
    assert resolve_revisits(read_warc(spark, archive_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(frame(spark, SCHEMA, []), archive_dir)


def test_query_writes_revisit_records_only_for_large_payloads(
    spark, sample_dir, tmp_path, tight_broadcasts
):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    pages += [
        (i, None, html) for i, html in enumerate(["é" * 500, "e" * 999] * 3, 10_000)
    ]
    frame(spark, SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    max_id_by_html = {html: page_id for page_id, _, html in sorted(pages)}

    def build_expected_row(page_id, html):
        payload = html.encode()
        is_revisit = len(payload) >= 1_000 and page_id != max_id_by_html[html]
        type_and_original_id = (
            ("revisit", max_id_by_html[html]) if is_revisit else ("response", None)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_original_id

    expected = [build_expected_row(page_id, html) for page_id, _, html in pages]
    assert_same_rows(warc_round_trip(spark, str(tmp_path)), expected)
