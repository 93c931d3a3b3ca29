"""Parsing of messy feed text into typed values, as column expressions.

Every function here returns a ``Column`` built from Spark's built-in
functions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict ingest rule: unsigned number, optional suffix (case ignored).
# Suffix multipliers: k = thousand; m, mio, million = million.
STRICT_AMOUNT_PATTERN = r"^([0-9]+(\.[0-9]+)?)\s*(k|m|mio|million)?$"
STRICT_SUFFIX_MULTIPLIERS = {"k": 1_000.0, "m": 1_000_000.0, "mio": 1_000_000.0, "million": 1_000_000.0}

# Lenient reporting rule: after removing commas and spaces and mapping
# MIO and MN to M, a trailing K or M scales a signed decimal number.
LENIENT_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Promotion start-date layouts, tried in this order.
MIXED_DATE_LAYOUTS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
]

# ISO 8601 date, or date-time with optional fraction and offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space, as the strict rule strips it from both ends.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs too)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def _strict_parts(c):
    """(text, number text, suffix) of the strict rule, with a single regex pass.

    The number is extracted once (empty when the text does not match); the
    suffix is what follows it, compared literally, so the hot path costs one
    regular-expression evaluation per value.
    """
    text = F.lower(F.replace(strip_ws(c), F.lit(","), F.lit("")))
    number = F.regexp_extract(text, STRICT_AMOUNT_PATTERN, 1)
    suffix = F.btrim(F.substr(text, F.length(number) + 1), F.lit(WHITESPACE))
    return text, number, suffix


def strict_amount(c) -> Column:
    """Money text to double under the strict ingest rule; null when unreadable.

    Written without conditional branches so whole-stage code generation can
    share the parsed parts instead of re-running the regular expression.
    """
    _, number, suffix = _strict_parts(c)
    multipliers = F.create_map(*[F.lit(x) for kv in [("", 1.0), *STRICT_SUFFIX_MULTIPLIERS.items()] for x in kv])
    return number.try_cast("double") * F.try_element_at(multipliers, suffix)


def strict_amount_rejected(c) -> Column:
    """True when non-empty text fails the strict rule (null stays null)."""
    text, number, _ = _strict_parts(c)
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise((text != "") & (number == ""))


def _lenient_parts(c):
    """(number text, multiplier) of the lenient rule; the number is empty when unreadable.

    Only one regular expression per value, as they take most of the time that reports spend on amounts.
    """
    text = F.translate(F.upper(_col(c)), ", \t\n\x0b\f\r", "")
    text = F.replace(F.replace(text, F.lit("MIO"), F.lit("M")), F.lit("MN"), F.lit("M"))
    number = F.regexp_extract(text, "^(" + LENIENT_NUMBER_PATTERN.strip("^$") + ")[KM]?$", 1)
    mult = F.try_element_at(F.create_map(F.lit("K"), F.lit(1_000.0), F.lit("M"), F.lit(1_000_000.0)), F.substring(text, -1, 1))
    return number, F.coalesce(mult, F.lit(1.0))


def lenient_amount(c) -> Column:
    """Money text to double under the lenient reporting rule.

    Null is 0; rejected text is null (see ``lenient_amount_rejected``).
    """
    number, mult = _lenient_parts(c)
    return F.when(_col(c).isNull(), F.lit(0.0)).otherwise(number.try_cast("double") * mult)


def lenient_amount_rejected(c) -> Column:
    """True when non-null text fails the lenient rule."""
    number, _ = _lenient_parts(c)
    return _col(c).isNotNull() & (number == "")


def to_money(c) -> Column:
    """Double to decimal(18,2), rounding half up; null if it doesn't fit."""
    return F.round(_col(c), 2).try_cast("decimal(18,2)")


def whole_json(text: Column) -> Column:
    """Variant of a text that is one JSON value and nothing else; null otherwise.

    The parser stops after the first value, so the text is parsed as the first
    of two items, of which the second is the text's own hash: it is found in its
    place only if the text before it was one value.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # A function over a list of one item, as that parses the text only once.
    found = F.transform(F.array(listed), lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(found, F.lit(0))


def iso_timestamp(c) -> Column:
    """ISO 8601 date (midnight UTC) or date-time (UTC without offset); else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def mixed_date(c) -> Column:
    """First layout of ``MIXED_DATE_LAYOUTS`` that reads the whole text."""
    text = _col(c)
    parsed = [F.when(text.rlike(rx), F.try_to_timestamp(text, F.lit(fmt))) for fmt, rx in MIXED_DATE_LAYOUTS]
    return F.coalesce(*parsed)


def mixed_date_format(c) -> Column:
    """Name of the layout that ``mixed_date`` used, or null."""
    text = _col(c)
    out = F.lit(None).cast("string")
    for fmt, rx in reversed(MIXED_DATE_LAYOUTS):
        out = F.when(text.rlike(rx) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.lit(fmt)).otherwise(out)
    return out


def calendar_months(end, start) -> Column:
    """Calendar months between two timestamps (31-day fractions, 8 places)."""
    return F.months_between(_col(end), _col(start), True)


def hash_bucket(salt: str, key) -> Column:
    """First 8 hex digits of md5('salt:key') as a non-negative integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))), 1, 8), 16, 10).cast("bigint")


def whole_days(end, start) -> Column:
    """Whole days between two timestamps, rounded toward minus infinity."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(86_400_000_000)).cast("bigint")


def nan_to_null(c) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def pearson(x, y) -> Column:
    """Pearson correlation as an aggregate; null when either side is constant or empty.

    Built from population covariance and deviations so that a constant
    column yields null instead of a division error under ANSI mode.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.covar_pop(xc, yc), F.stddev_pop(xc) * F.stddev_pop(yc))
