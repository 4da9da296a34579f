"""Text cleaning for feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts the feeds use for a missing value, compared after trimming.
MISSING_MARKERS = ("", "NA")

WHITE_SPACE = " \t\n\r\v\f"


def trimmed_text(c: Column | str) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim outer white space and turn the feeds' missing markers into null.

    Inner spaces and case are kept, so names such as
    ``"Harborview  Regional ..."`` (two spaces) still join exactly.
    """
    trimmed = trimmed_text(c)
    return F.when(~trimmed.isin(*MISSING_MARKERS), trimmed)
