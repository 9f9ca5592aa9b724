"""Regex helpers that parse CSV line by line, so a malformed line cannot corrupt the next one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, replace

# A field is either fully quoted with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def build_record_pattern(*field_patterns: str) -> str:
    """Build a regex matching a full line of exactly these fields, with one capture group each."""
    return r"\A" + ",".join(f"({pattern})" for pattern in field_patterns) + r"\z"


def strip_carriage_return(line_col: str) -> Column:
    """The line without the one carriage return that a Windows line ending leaves behind."""
    return regexp_replace(line_col, r"\r\z", "")


def extract_field(line_col: str, pattern: str, position: int) -> Column:
    """Extract and unquote a field by 1-based position; null if empty or the line does not match."""
    field = regexp_extract(line_col, pattern, position)
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))
