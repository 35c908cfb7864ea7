"""Split CSV text into lines and cells when the schema is not known in advance.

Spark's CSV reader applies one schema to all files, but these files each have their own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CELL_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(content, r"\r?\n"), "")


def first_line(text: Column) -> Column:
    """Return the first ``split_lines`` entry without splitting the rest, or null if there is none."""
    pattern = rf"^{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def cells(line: Column) -> Column:
    """Split a line into cells on commas outside double quotes, preserving the quotes."""
    quoted = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape doubled quotes."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner = substring(cell, 2, length(cell) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def quote(text: Column) -> Column:
    """Format text as a CSV cell, quoting and escaping it only when required."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
