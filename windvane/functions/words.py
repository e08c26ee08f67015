"""Word splitting of the streaming word count.

A line splits at every single space. Leading and inner empty words are kept and trailing empty
words dropped, so ``'a  b'`` gives ``a, '', b``; an empty line gives one empty word and a line of
spaces only gives none. Tabs and other white space do not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """The words of ``line`` as ``array<string>``, by the single-space rule."""
    without_trailing = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(without_trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, " ", -1))
    )
