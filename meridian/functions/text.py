"""Text that people typed in: compared without regard to case."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ignoring_case(text: Column) -> Column:
    """The text as it is, but equal to every spelling that differs in case only.

    Filters, joins, groupings and sorts on the result all follow this rule;
    the text itself keeps its spelling.  Null stays null.
    """
    return F.collate(text, "UTF8_LCASE")


def like_any(text: Column, patterns: Sequence[str]) -> Column:
    """True where the text fits one of the patterns (``%`` any text, ``_`` one character) in any case; false for null."""
    return F.coalesce(reduce(Column.__or__, [text.ilike(p) for p in patterns], F.lit(False)), F.lit(False))
