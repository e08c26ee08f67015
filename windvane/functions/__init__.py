"""Column expressions: message codec, key cleaning and word splitting."""

from windvane.functions.keys import (
    ascii_only,
    clean_key,
    nfkc,
    strip_spaces_and_apostrophes,
    trim_white_space,
)
from windvane.functions.messages import (
    decode_payload,
    encode_payload,
    json_string_literal,
    reading_text,
    shortest_decimal,
)
from windvane.functions.words import split_words

__all__ = [
    "ascii_only",
    "clean_key",
    "decode_payload",
    "encode_payload",
    "json_string_literal",
    "nfkc",
    "reading_text",
    "shortest_decimal",
    "split_words",
    "strip_spaces_and_apostrophes",
    "trim_white_space",
]
