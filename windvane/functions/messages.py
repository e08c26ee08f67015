"""Column expressions for the reading message format.

A reading travels as the text ``<department>,<kelvin>``. The feeder wraps that text in a JSON
string literal (quotes included) and sends its UTF-8 bytes; the statistics job undoes it by
splitting at commas and stripping quotes, which is not JSON decoding. Everything here is a plain
``Column`` built from Spark built-ins, so it runs inside whole-stage codegen on any table or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number field, once trimmed of blanks: a decimal with optional sign and exponent, or one of the
# spellings of not-a-number and infinity. Quantifiers are possessive so that a multi-kilobyte junk
# field is rejected in linear time.
NUMBER_TEXT = (
    r"^\s*+(?:[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
    r"|[+-]?+(?i:inf(?:inity)?+)|[+-]?+NaN|(?i:nan))\s*+$"
)

# A double has at most 17 significant digits; below 1 (down to 1e-4) they start up to four places
# after the point, so 21 decimals always suffice in the plain range.
MAX_SCALE = 21

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"

# Control characters that Spark's JSON writer escapes with upper-case hex digits (\u000B); the
# feeder's encoder writes lower-case ones.
_UPPER_HEX_CONTROLS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def decode_payload(df: DataFrame, value: str = "value", missing_as_zero: bool = True) -> DataFrame:
    """``df`` plus ``dep, temp, status, missing`` parsed from the payload column ``value``.

    Field 1 (before the first comma) is the department, field 2 the number; later fields are
    ignored. Every double quote is removed from both fields. In the number field each lower-case
    ``nan`` becomes ``0`` (a missing reading), unless ``missing_as_zero`` is false, in which case
    the reading is NULL but the record stays well formed. A NULL payload, a missing second field or
    a number field that is not a number makes the record malformed, with NULL department, reading
    and ``missing``.

    The steps are separate projections so that each intermediate value is computed once per row.
    """
    fields = df.withColumn("_fields", F.split(F.col(value).cast("string"), ",", -1))
    cleaned = fields.withColumn("_key", F.replace(F.get("_fields", 0), F.lit('"'), F.lit(""))).withColumn(
        "_number", F.replace(F.get("_fields", 1), F.lit('"'), F.lit(""))
    )
    number_text = F.replace(F.col("_number"), F.lit("nan"), F.lit("0"))
    parsed = cleaned.withColumn(
        "_parsed", F.when(number_text.rlike(NUMBER_TEXT), number_text.try_cast("double"))
    ).withColumn("_missing", F.col("_number").contains("nan"))
    ok = F.col("_parsed").isNotNull()
    temp = F.col("_parsed") if missing_as_zero else F.when(~F.col("_missing"), F.col("_parsed"))
    return parsed.withColumns(
        {
            "dep": F.when(ok, F.col("_key")),
            "temp": F.when(ok, temp),
            "status": F.when(ok, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_MALFORMED)),
            "missing": F.when(ok, F.col("_missing")),
        }
    ).drop("_fields", "_key", "_number", "_parsed", "_missing")


def well_formed(rows: DataFrame) -> DataFrame:
    """The rows of :func:`decode_payload` that are well formed.

    A filter on the status would be pushed below the projections together with the whole parser,
    which would then run twice. A generator of no row or one keeps each payload parsed once.
    """
    once = F.when(F.col("status") == STATUS_OK, F.array(F.lit(1))).otherwise(F.array())
    return rows.select("*", F.explode(once).alias("_kept")).drop("_kept")


def json_string_literal(text: Column) -> Column:
    """Quote ``text`` as a JSON string literal, keeping non-ASCII characters as they are.

    Only the double quote, the backslash and the control characters U+0000 to U+001F are escaped:
    ``\\b \\f \\n \\r \\t`` in short form and the others as ``\\u00xx`` with lower-case hex digits.
    """
    quoted = F.to_json(text.cast("variant"))
    lowered = quoted
    for code in _UPPER_HEX_CONTROLS:
        # An even number of backslashes before it means that the text itself holds these characters.
        escape = rf"(?<!\\)((?:\\\\)*)\\u{code:04X}"
        lowered = F.regexp_replace(lowered, F.lit(escape), F.lit(rf"$1\\u{code:04x}"))
    return F.when(text.rlike(r"[\x0b\x0e\x0f\x1a-\x1f]"), lowered).otherwise(quoted)


def shortest_decimal(x: Column) -> Column:
    """Write a double as the shortest decimal that reads back to it, always with a decimal point.

    ``290.0``, ``282.65``, ``0.001``. The number of decimals is the smallest scale at which
    rounding leaves the value unchanged, and the value is printed at that scale. Values outside
    [1e-4, 1e16), and infinities, fall back to Spark's double-to-text conversion (``1.0E-5``,
    ``Infinity``), which also reads back exactly. NULL and NaN give NULL.
    """
    plain_range = (F.abs(x) >= F.lit(1e-4)) & (F.abs(x) < F.lit(1e16))
    scale = F.coalesce(*[F.when(F.round(x, k) == x, F.lit(str(k))) for k in range(1, MAX_SCALE + 1)])
    plain = F.call_function("format_string", F.concat(F.lit("%."), scale, F.lit("f")), x)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x == 0, x.cast("string"))
        .when(plain_range, plain)
        .otherwise(x.cast("string"))
    )


def reading_text(x: Column) -> Column:
    """The reading as the feeder writes it: :func:`shortest_decimal`, or ``nan`` when absent."""
    return F.coalesce(shortest_decimal(x), F.lit("nan"))


def encode_payload(dep_text: Column, reading: Column) -> Column:
    """The message text: a JSON string literal of department, comma and reading text.

    A NULL department is written ``nan``, as the feeder's string conversion of a missing cell does.
    ``reading`` is already text (see :func:`reading_text`).
    """
    return json_string_literal(F.concat(F.coalesce(dep_text, F.lit("nan")), F.lit(","), reading))
