"""Fixed-width parser for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring, trim

from heatrank.functions.parsing import Converter, empty_to_null
from heatrank.sources.fields import Field, convert_fields


def parse_fixed_width(
    lines: DataFrame,
    fields: Sequence[Field],
    converters: Mapping[str, Converter] | None = None,
) -> DataFrame:
    """Parse non-blank lines, adding a column for each of ``fields`` and a ``reject_reason``.

    Each value is extracted from the field's character span and trimmed, even if the line ends
    partway through the span. Empty values become null.
    """
    if missing_spans := [field.name for field in fields if field.span is None]:
        raise ValueError(f"these fields have no span: {missing_spans}")
    spans = (field.span for field in fields)
    raw_values = [
        empty_to_null(trim(substring("line", start, end - start + 1)))
        for start, end in spans
    ]
    return convert_fields(
        lines.filter(trim("line") != ""), fields, raw_values, converters
    )
