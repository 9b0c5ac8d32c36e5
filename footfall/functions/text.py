"""Text expressions: URL encoding, redaction, name tokenization and strict number parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "***"

# Replacements that convert Spark's form encoding to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def quote_path(text: Column) -> Column:
    """Percent-encode UTF-8 text for a URL path, keeping ASCII letters, digits and ``_.-~/``."""
    encoded = F.url_encode(text)
    for form_encoded, path_encoded in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def unquote_path(text: Column) -> Column:
    """Decode a percent-encoded URL path, such as a file name reported by Spark."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def redact(text: Column, secret_pattern: str) -> Column:
    """Replace every match of a regular expression with ``REDACTED``."""
    return F.regexp_replace(text, secret_pattern, REDACTED)


def tokenize_name(name: Column, stop_words: Sequence[str] = ()) -> Column:
    """Split a name into sorted, distinct, lower-case alphanumeric tokens, excluding stop words."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(
        F.array_except(tokens, F.lit(list(stop_words)).cast("array<string>"))
    )


def parse_count(text: Column) -> Column:
    """Parse a count consisting only of ASCII digits; return null for anything else or on bigint overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number; return null for anything else, such as ``-`` or ``NaN``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def join_distinct_names(names: Column) -> Column:
    """Join an array's distinct names with commas, in ascending order; null if there are none."""
    return F.when(
        F.size(names) > 0, F.array_join(F.sort_array(F.array_distinct(names)), ", ")
    )
