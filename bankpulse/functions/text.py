"""String expressions over customer names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean_surname(surname="Surname") -> Column:
    """Delete every '?' (a letter lost in a character-set conversion).

    Everything else is kept: apostrophes, commas, hyphens, blanks, case and
    non-ASCII letters. '??' becomes the empty string; NULL stays NULL. The
    expression is idempotent.
    """
    return F.translate(_col(surname), "?", "")


def normalized_surname(surname="Surname") -> Column:
    """Trim leading and trailing spaces and lower-case (Unicode default rules)."""
    return F.lower(F.btrim(_col(surname), F.lit(" ")))
