"""Column expressions over text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of running text: everything between ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"
# Words of lower-cased text made of a-z, 0-9 and every non-ASCII character.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.  Pure ASCII text takes the fast path."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words_between(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between separators; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators, -1), "")
