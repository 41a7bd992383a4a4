"""Parse records and fields from a CSV file stored as a single string value.

Spark's CSV reader requires one schema for all files and does not report per-record field counts.
Downloads have varying headers and may have ragged rows, so these expressions parse them instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

SEPARATOR = ";"
LINE_END = "\r\n"
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep the regex engine from overflowing the stack on long records.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?'
# A quote opens a quoted field only at the start of a field. Anywhere else it is a literal.
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^{SEPARATOR}\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
)
_RECORD_BYTES_REGEX = re.compile(_RECORD_PATTERN.encode())
_FIELD_PATTERN = rf"{SEPARATOR}((?:{_QUOTED_FIELD_PATTERN})?[^{SEPARATOR}]*)"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    has_bom = content.startswith(BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(2))).otherwise(content)


def split_records(content: Column) -> Column:
    """Split CSV content into records, preserving order and quoting and skipping empty lines."""
    return regexp_extract_all(strip_byte_order_mark(content), lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(lit(SEPARATOR), record), lit(_FIELD_PATTERN), 1)
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, SEPARATOR))


def format_record(*columns: str) -> Column:
    """Format columns as a terminated CSV record, quoting as needed. Nulls become empty fields."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(f'["{SEPARATOR}{LINE_END}]'), quoted).otherwise(text)

    return concat(concat_ws(SEPARATOR, *map(format_field, columns)), lit(LINE_END))


def find_record_starts(chunk: bytes, in_quotes: bool) -> tuple[list[int], bool]:
    """Return record start offsets in a chunk of complete lines, and whether it ends inside quotes.

    ``in_quotes`` indicates that the chunk starts inside a quoted field. This is the only parser
    state carried over from earlier chunks.
    """
    if not chunk:
        return [], in_quotes
    text = b'"' * in_quotes + chunk
    starts = []
    end = 0
    for record in _RECORD_BYTES_REGEX.finditer(text):
        start, end = record.span()
        starts.append(start - in_quotes)
    return starts[in_quotes:], end == len(text)


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    text = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), text).otherwise(field)
