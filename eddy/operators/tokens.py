"""Line tokenizing: one row per piece of a line, with the piece's position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import java_split


def tokenize(
    df: DataFrame,
    text: str,
    sep: str,
    keep: Sequence[str] = (),
    token: str = "token",
    position: str | None = "position",
) -> DataFrame:
    """One row per piece of ``text`` split with the legacy rules (see ``java_split``).

    Null texts give no rows.  ``keep`` columns are carried along; ``position`` is the
    0-based index of the piece.  A narrow operator: no shuffle, stays in the scan's stage.
    """
    pieces = java_split(F.col(text), sep)
    if position:
        return df.select(*keep, F.posexplode(pieces).alias(position, token))
    return df.select(*keep, F.explode(pieces).alias(token))
