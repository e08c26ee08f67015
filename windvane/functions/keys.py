"""Department-name cleaning steps.

The feeder can clean department names before choosing one: trim white space, remove spaces and
apostrophes, normalise to NFKC and drop non-ASCII characters, in that order. Every step but NFKC is
a JVM built-in. NFKC has no Spark built-in, so it is an Arrow UDF that normalises
each distinct value of a batch once; callers apply it after aggregating, to distinct keys only.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space is the Unicode White_Space property ((?U)\s in Java) plus U+001C to U+001F, the
# separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def trim_white_space(name: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    return F.regexp_replace(name, _EDGE_SPACE, "")


def strip_spaces_and_apostrophes(name: Column) -> Column:
    """Remove every U+0020 space and U+0027 apostrophe; tabs and curly apostrophes stay."""
    return F.translate(name, " '", "")


@F.arrow_udf(T.StringType())
def _nfkc(names: pa.Array) -> pa.Array:
    coded = names.dictionary_encode()
    normal = [unicodedata.normalize("NFKC", name) for name in coded.dictionary.to_pylist()]
    return pa.array(normal, pa.string()).take(coded.indices)


def nfkc(name: Column) -> Column:
    """Unicode compatibility composition (NFKC)."""
    return _nfkc(name)


def ascii_only(name: Column) -> Column:
    """Drop every character above U+007F and keep the others in order."""
    return F.regexp_replace(name, r"[^\x00-\x7F]", "")


def clean_key(name: Column) -> Column:
    """The full cleaning: trim, strip spaces and apostrophes, NFKC, then ASCII only."""
    return ascii_only(nfkc(strip_spaces_and_apostrophes(trim_white_space(name))))
