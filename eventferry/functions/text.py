"""Locale-independent text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, translate


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
