"""Normalize vendor column headers and encode series folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    sha1,
    substr,
    substring,
    try_url_decode,
    unhex,
    when,
)

# Vendor columns excluded from analysis, matched by substring and by exact name respectively.
DROPPED_HEADER_SUBSTRING = "Adj Close"
DROPPED_HEADER = "Change %"

# Vendor header keyword -> canonical header. The first match takes precedence.
HEADER_KEYWORDS = {
    "Close": "Close",
    "High": "High",
    "Low": "Low",
    "Open": "Open",
    "Volume": "Volume",
    "Vol.": "Volume",
    "Price": "Close",
    "Date": "Date",
}

# File systems allow 255 bytes per name; leave room for the partition column prefix.
_MAX_NAME_BYTES = 230
# Printable ASCII that cannot be confused with an encoded value or Spark's default partition name.
_SAFE_VALUE_PATTERN = r"^(?!~|__HIVE)\p{Print}+\z"
# Escape sequences for names in a raw tree. The first makes "", "." and ".." representable.
_RAW_ESCAPES = {"%--": "", "%2F": "/", "%00": "\0", "%25": "%"}


def is_dropped_header(header: Column) -> Column:
    return header.contains(DROPPED_HEADER_SUBSTRING) | (header == DROPPED_HEADER)


def normalize_header(header: Column) -> Column:
    """Map a vendor header to its canonical name, or null if it is dropped or unknown."""
    matches = [
        when(header.contains(keyword), name)
        for keyword, name in HEADER_KEYWORDS.items()
    ]
    return when(~is_dropped_header(header), coalesce(*matches))


def folder_name(display_name: Column) -> Column:
    """Replace spaces with underscores and lowercase the name, independent of the JVM locale."""
    underscored = replace(display_name, lit(" "), lit("_"))
    return collate(lower(collate(underscored, "UNICODE")), "UTF8_BINARY")


def sanitize_folder_name(name: Column) -> Column:
    """Return a folder name valid in any file system and locale after Spark escapes its punctuation.

    Short, printable ASCII names are unchanged. Others become a sanitized prefix plus a SHA-1 hash.
    """
    printable = regexp_replace(name, r"\P{Print}", "-")
    escaped_length = length(name) + 2 * regexp_count(name, lit(r"[\p{Punct}&&[^_]]"))
    hashed_name = concat(substring(printable, 1, 40), lit("~"), sha1(name))
    is_safe = (printable == name) & (escaped_length <= _MAX_NAME_BYTES)
    return when(is_safe, name).otherwise(hashed_name)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI or partition folder name, leaving malformed text unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def to_partition_value(ticker: Column) -> Column:
    """Return the ticker if it is safe in any locale, otherwise ``~`` plus its hex-encoded UTF-8."""
    return when(ticker.rlike(_SAFE_VALUE_PATTERN), ticker).otherwise(
        concat(lit("~"), F.hex(ticker))
    )


def from_partition_value(folder: Column, column: str) -> Column:
    """Decode the value of a ``<column>=<value>`` folder name; return other names unchanged."""
    value = percent_decode(substr(folder, lit(len(column) + 2)))
    if column == "ticker":
        hex_decoded = when(value.startswith("~"), unhex(substr(value, lit(2))))
        value = coalesce(hex_decoded.cast("string"), value)
    return when(folder.startswith(f"{column}="), value).otherwise(folder)


def to_raw_name(name: Column) -> Column:
    """Encode a ticker or file name for a raw tree path, escaping only where necessary."""
    percent_escaped = regexp_replace(name, f"(?={'|'.join(_RAW_ESCAPES)})%", "%25")
    escaped = regexp_replace(
        regexp_replace(percent_escaped, "/", "%2F"), r"\x00", "%00"
    )
    return regexp_replace(escaped, r"^(?=\.{0,2}\z|ticker=)", "%--")


def from_raw_name(name: Column) -> Column:
    """Decode a name encoded by ``to_raw_name``."""
    for escape, text in _RAW_ESCAPES.items():
        name = replace(name, lit(escape), lit(text))
    return name
