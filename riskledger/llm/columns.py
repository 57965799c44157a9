"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and no other letter."""
    # lower() is many times faster and does the same where all bytes are ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
