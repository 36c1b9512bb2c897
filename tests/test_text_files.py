"""Tests for reading and parsing text files. The malformed lines are synthetic."""

import gzip

import pandas as pd
import pytest

from heatrank.jobs.raw_lines import scan_delimited
from heatrank.sources.inference import scan_with_header
from heatrank.sources.lines import read_lines, read_numbered_lines
from heatrank.sources.weather_files import parse_observations
from tests.support import (
    assert_same_rows,
    make_lines_df,
    make_line_rows,
    collect_sorted_rows,
    setting,
    write_dataset,
)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"zeile {line_number} ä" for line_number in range(1, 2001)]
    (tmp_path / "plain text.txt").write_text("\r\n".join(lines), encoding="utf-8")
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "packed.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        result_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(result_df.drop("file_name"), [*enumerate(lines, 1)] * 2)


def test_large_and_small_gzip_files_are_each_read_once(spark, tmp_path):
    lines = [str(i) for i in range(5000)]
    (tmp_path / "large.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "small.gz").write_bytes(gzip.compress(b"small"))
    result_df = read_lines(spark, str(tmp_path / "*.gz"))
    assert_same_rows(result_df.select("line"), [(line,) for line in [*lines, "small"]])


@pytest.mark.parametrize(
    ("encoding", "expected"), [("ISO-8859-1", "Köln"), ("UTF-8", "K\ufffdln")]
)
def test_lines_are_decoded(spark, tmp_path, encoding, expected):
    (tmp_path / "latin.txt").write_bytes("Köln".encode("latin-1"))
    assert_same_rows(
        read_lines(spark, str(tmp_path), encoding).select("line"), [(expected,)]
    )


def test_reads_lines_from_remote_source(spark, tmp_path, monkeypatch):
    path = tmp_path / "2020.csv.gz"
    path.write_bytes(gzip.compress("a\r\n\nä".encode()))
    monkeypatch.setattr("heatrank.sources.lines.is_web_address", lambda _source: True)
    expected = make_line_rows({path.as_uri(): ["a", "", "ä"]})
    assert_same_rows(read_numbered_lines(spark, path.as_uri()), expected)
    assert read_lines(spark, path.as_uri()).columns == ["file_name", "line"]


def test_assigns_first_matching_reject_reason(spark):
    expected_reasons = {
        "A,20200101,TMAX,5,,,E,0700": None,
        "A,20200101": None,
        ",20200101,,-1.5": None,
        "A,bad,TMAX,bad,,,E,,": "too_many_fields",
        "A,20200230,TMAX,bad": "bad_date",
        "A,,TMAX,5": "bad_date",
        " ": "bad_date",
        "A,20200101,TMAX,NaN": "bad_value",
    }
    parsed_df = parse_observations(make_lines_df(spark, year=[*expected_reasons, ""]))
    assert (
        dict(collect_sorted_rows(parsed_df.select("line", "reject_reason")))
        == expected_reasons
    )


def test_delimited_text_round_trips_with_inferred_schema(spark, tmp_path):
    expected = [(1.5, 7, 'Bad "Alt"'), (None, -2, "007"), (3.0, None, None)]
    lines = [
        "area\tcount\tname",
        '1.5\t7\t"Bad ""Alt"""',
        "\t-2\t007",
        "3",
        "",
        "1\t2\t3\t4",
    ]
    data_dir = write_dataset(
        tmp_path, gazetteer_lines=make_line_rows({"places.tab": lines})
    )
    result_df = scan_delimited(spark, data_dir)
    assert result_df.dtypes == [
        ("area", "double"),
        ("count", "bigint"),
        ("name", "string"),
    ]
    assert_same_rows(result_df, expected)


def test_irregular_headers_preserve_all_rows_and_column_order(spark):
    header = "zone,reject_reason,line,name,NAME,name,name_2,,a.b,_fields"
    lines_df = make_lines_df(
        spark, first=[header, "1,2,3,a,b,c,d,e,f,g"], second=["zone,other", "4,h"]
    )
    result_df = scan_with_header(lines_df)
    assert result_df.columns == [
        *(
            "zone",
            "other",
            "reject_reason",
            "line",
            "name",
            "NAME_3",
            "name_4",
            "name_2",
        ),
        *("unnamed", "a.b", "_fields"),
    ]
    assert collect_sorted_rows(result_df) == [
        (1, None, 2, 3, *"abcdefg"),
        (4, "h", *[None] * 9),
    ]
