"""Line-level clean-up shared by every feed.

Feeds are re-extracted now and then, so a line can arrive more than once as
an exact copy with the same ``line_id``.  Every sum over lines first keeps
one copy per ``line_id``.  The dedup shuffles on a hash of the whole line,
``line_id`` included -- a key with no hot values -- so it spreads evenly
even when one distributor owns a third of the lines; the later grouping by
business keys then sees a single copy.
Filters and projections are applied before the dedup so the scan prunes
columns and row groups and the shuffle carries only what is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``; valid because rows sharing the key are exact copies.

    Because copies agree on every column, ``distinct()`` over the projected
    columns (which must include ``key``) removes exactly the copies.  It is
    planned as a hash aggregate keyed on all columns -- combined map-side,
    no sort -- whereas ``dropDuplicates([key])`` keeps ``first()`` buffers
    for string columns and falls back to a sort-based aggregate.
    """
    if key not in df.columns:
        raise ValueError(f"distinct_lines needs the key column {key!r} in the projection")
    return df.distinct()


def distinct_whole_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """``distinct_lines`` for lines with all their columns.

    Lines are shuffled before copies are looked for.  Few lines have copies,
    so looking in each piece of the input first would remove next to nothing,
    yet hold the piece in memory, however large it is.
    """
    return distinct_lines(df.repartition(*df.columns), key)


def optional_filter(df: DataFrame, predicates: dict[str, Column | None]) -> DataFrame:
    """AND together only the supplied predicates; a ``None`` one does not filter.

    Building the condition from the criteria that are present (instead of
    ``col = :p OR :p IS NULL``) keeps every remaining predicate a plain
    comparison that Catalyst can push into the scan.
    """
    present = [p for p in predicates.values() if p is not None]
    if not present:
        return df
    return df.where(reduce(lambda a, b: a & b, present))


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack frames of equal columns, each tagged with its name."""
    tagged = [f.select(F.lit(name).alias(tag_col), *f.columns) for name, f in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
