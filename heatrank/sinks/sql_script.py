"""Run user-supplied SQL scripts against stored tables."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heatrank.sinks.catalog import CatalogSchema
from heatrank.sinks.names import checked_name

Script = str | Path | Iterable[str]

# Matches a raw string, string, quoted identifier, line comment, block comment start or other token.
TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*|\w+|\S""",
    re.DOTALL,
)
COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def split_statements(script: Script) -> Iterator[str]:
    """Yield the SQL statements from a string, a file or an iterable of statements.

    Semicolons inside strings, quoted identifiers and comments do not terminate a statement.
    Comment-only fragments are skipped.
    """
    text = script.read_text(encoding="utf-8") if isinstance(script, Path) else script
    if not isinstance(text, str):
        yield from text
        return
    start = position = comment_depth = 0
    has_code = False
    while token := (
        COMMENT_DELIMITER_PATTERN if comment_depth else TOKEN_PATTERN
    ).search(text, position):
        position = token.end()
        if token[0] in ("/*", "*/"):
            comment_depth += 1 if token[0] == "/*" else -1
        elif token[0] == ";":
            if has_code:
                yield text[start : token.start()].strip()
            start, has_code = position, False
        else:
            has_code |= not token[0].startswith("--")
    if has_code or comment_depth:
        yield text[start:].strip()


def run_statements(
    spark: SparkSession, script: Script, parameters: Mapping[str, object] | None = None
) -> DataFrame | None:
    """Run a script's statements in order and return the last result, or ``None`` if it is empty.

    Each parameter is bound to a typed SQL variable of the same name, which temporary views can also
    reference. Values are never interpolated into the SQL text.
    """
    for name, value in (parameters or {}).items():
        variable = checked_name(name, "parameter")
        spark.sql(
            f"DECLARE OR REPLACE VARIABLE {variable} DEFAULT :value", {"value": value}
        )
    result = None
    for statement in split_statements(script):
        result = spark.sql(statement)
    return result


def run_script(
    schema: CatalogSchema,
    script: Script,
    inputs: Mapping[str, str | DataFrame] | None = None,
    parameters: Mapping[str, object] | None = None,
) -> None:
    """Run a script in ``schema`` with ``inputs`` (DataFrames or Parquet paths) as temporary views.

    The script runs through :func:`run_statements` in an isolated session. Its views and variables
    neither shadow the caller's nor outlive the script, even on failure; only its tables persist.
    """
    session = _clone_session(schema.spark)
    session.catalog.setCurrentDatabase(schema.name)
    for name, source in (inputs or {}).items():
        _load_into_session(session, source).createTempView(checked_name(name, "input"))
    run_statements(session, script, parameters)
    for table in schema.spark.catalog.listTables(schema.name):
        if not table.isTemporary:
            schema.spark.catalog.refreshTable(f"{schema.name}.{table.name}")


def _load_into_session(session: SparkSession, source: str | DataFrame) -> DataFrame:
    """Load a Parquet path, or another session's DataFrame via a short-lived global temp view."""
    if isinstance(source, str):
        return session.read.parquet(source)
    view_name = f"input_{uuid.uuid4().hex}"
    source.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
