"""Text expressions: Unicode-aware trimming and search highlighting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space.  Spark's trim() only
# removes the ASCII space, so a tab or a no-break space would survive it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The markers the catalog wraps around the first search hit.
HIGHLIGHT_OPEN = "<span style='background-color: #ff9d00; color: black;'>"
HIGHLIGHT_CLOSE = "</span>"


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def search_needle(text: str | None) -> str:
    """The search text as the catalog uses it: stripped, then lower-cased."""
    return (text or "").strip().lower()


def first_hit_columns(name: Column, text: str | None,
                      open_tag: str = HIGHLIGHT_OPEN,
                      close_tag: str = HIGHLIGHT_CLOSE) -> dict[str, Column]:
    """Search marks for a literal, case-insensitive search of ``text`` in ``name``.

    Returns the columns ``is_match``, ``match_start`` (0-based character
    offset in the lower-cased name), ``match_end`` (exclusive) and
    ``highlighted_name`` (the name with the first hit wrapped in the markers,
    original case kept).  An empty needle matches nothing; '%' and '_' are
    ordinary characters.
    """
    needle = search_needle(text)
    if not needle:
        return {
            "is_match": F.lit(False),
            "match_start": F.lit(None).cast("int"),
            "match_end": F.lit(None).cast("int"),
            "highlighted_name": name,
        }
    position = F.instr(F.lower(name), needle)
    hit = position > 0
    start = (position - 1).cast("int")
    end = (start + F.lit(len(needle))).cast("int")
    highlighted = F.concat(
        name.substr(F.lit(1), start),
        F.lit(open_tag),
        name.substr(start + 1, F.lit(len(needle))),
        F.lit(close_tag),
        name.substr(end + 1, F.length(name) + 1),
    )
    return {
        "is_match": F.coalesce(hit, F.lit(False)),
        "match_start": F.when(hit, start),
        "match_end": F.when(hit, end),
        "highlighted_name": F.when(hit, highlighted).otherwise(name),
    }
