"""Tests for file downloads, using fake URLs and synthetic corrupt payloads."""

import gzip
import io
import urllib.error

import pytest
from pyspark.sql.functions import col

from heatrank.jobs.ingest import load_urls
from tests.support import assert_same_rows, frame

LARGE_FILE_LINES = [f"line {i} €" for i in range(90_000)]
LARGE_FILE_GZIP = gzip.compress("\r\n".join(LARGE_FILE_LINES).encode())

# (file name in the URL, response payload, expected lines or error code)
FILES = [
    ("endings.csv", b"a\r\n\nb\rc\r\r\nlast\r", ["a", "", "b\rc\r", "last\r"]),
    ("latin.csv", b"K\xf6ln\n", ["K�ln"]),
    ("empty.csv", b"", []),
    ("empty.gz", gzip.compress(b""), []),
    ("members.gz", gzip.compress(b"a\nb") + gzip.compress(b"c\n"), ["a", "bc"]),
    ("long.gz", LARGE_FILE_GZIP, LARGE_FILE_LINES),
    ("cut-after-many-lines.gz", LARGE_FILE_GZIP[:-4], "corrupt"),
    ("page.gz", b"<html>Not here</html>", "corrupt"),
    ("missing.csv", None, "not_found"),
    (None, b"unreachable without a url", "no_url"),
]


@pytest.fixture
def manifest(spark, tmp_path):
    entries = []
    for file_id, (file_name, payload, _) in enumerate(FILES):
        path = tmp_path / str(file_id)
        if payload is not None:
            path.write_bytes(payload)
        entries.append(
            (file_id, file_name and f"https://files.invalid/{file_name}", path.as_uri())
        )
    return frame(spark, "file_id bigint, url string, mirror string", entries)


def test_load_urls_returns_all_lines_or_one_error_per_file(manifest, warehouse):
    expected = []
    for file_id, (_, _, lines_or_error) in enumerate(FILES):
        if isinstance(lines_or_error, str):
            expected.append((file_id, 0, None, lines_or_error))
        else:
            expected += [
                (file_id, line_number, line, None)
                for line_number, line in enumerate(lines_or_error, 1)
            ]
    assert_same_rows(
        load_urls(warehouse, manifest, address=col("mirror")).drop("url"), expected
    )


class FakeResponse(io.BytesIO):
    """Fake HTTP response whose body is missing ``length`` bytes."""

    def __init__(self, body, length=0, content_encoding="identity"):
        super().__init__(body)
        self.headers = {"Content-Encoding": content_encoding}
        self.length = length


def make_http_error(status_code):
    return urllib.error.HTTPError("https://files.invalid", status_code, "", None, None)
