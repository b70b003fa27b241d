"""Text normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space character, in Java regular-expression syntax.
WHITE_SPACE = r"\p{IsWhite_Space}"


def text_key(value: Column) -> Column:
    """Trim white space, collapse inner runs of it to one space, and lower-case.

    Accents and every other character are kept, so 'Åsby' and 'Asby' stay apart
    while ' åsby ' and 'ÅSBY' meet.
    """
    trimmed = F.regexp_replace(value, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{WHITE_SPACE}+", " "))
