"""Lenient URL parsing functions that accept any string."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    translate,
)

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Return an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_host_labels(host: Column) -> Column:
    """Split a host into its dot-separated labels."""
    return split(host, r"\.")


def extract_domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, keeping those with at most ``max_labels`` labels."""
    lengths = sequence(lit(1), least(size(split_host_labels(host)), lit(max_labels)))
    return transform(
        lengths, lambda n: array_join(F.slice(split_host_labels(host), -n, n), ".")
    )
