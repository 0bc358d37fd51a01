"""Building blocks for the reference SQL kept beside the jobs.

The jobs are checked against plain SQL (DuckDB dialect) over the same tables.  These
helpers write the legacy split rule in that dialect, so each reference query states it the
same way: split at every separator, drop trailing empty pieces, an empty text gives one
empty piece.
"""

from __future__ import annotations


def split_sql(text: str, sep: str) -> str:
    """SQL list of the pieces of ``text`` split at the one-character SQL string ``sep``."""
    pieces = f"string_split({text}, {sep})"
    trailing = f"(length({text}) - length(rtrim({text}, {sep})))"
    return (
        f"CASE WHEN {text} = '' THEN [''] "
        f"WHEN rtrim({text}, {sep}) = '' THEN []::VARCHAR[] "
        f"ELSE list_slice({pieces}, 1, len({pieces}) - {trailing}) END"
    )


def tokens_sql(feed: str, sep: str, keep: str = "line_id, batch_no, arrived_at", where: str = "") -> str:
    """A CTE chain ending in ``tokens(<keep>, position, word)`` for one feed of raw_lines."""
    extra = f" AND ({where})" if where else ""
    return f"""lines AS (
    SELECT {keep}, line FROM raw_lines WHERE feed = '{feed}' AND line IS NOT NULL{extra}
), split_lines AS (
    SELECT {keep}, {split_sql('line', sep)} AS pieces FROM lines
), tokens AS (
    SELECT {keep}, generate_subscripts(pieces, 1) - 1 AS position, unnest(pieces) AS word FROM split_lines
)"""


SPACE_SQL = "' '"
COMMA_SQL = "','"
TAB_SQL = "chr(9)"
AT_SQL = "'@'"
