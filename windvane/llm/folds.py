"""A fixed split of the documents into those that models learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
