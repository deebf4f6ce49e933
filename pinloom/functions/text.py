"""Column expressions for cleaning text values: trimming, placeholders,
pincode grammars and area labels. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinloom import config

# Python-style white space (Unicode aware), used for trimming.
_WS = r"(?U)^\s+|\s+$"

# A number as a plain decimal or in exponent form, or nan / inf spelled out.
NUMBER_RE = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"

# Source-field pincode: six digits, optionally a dash (hyphen or en dash) and any text.
SOURCE_PINCODE_RE = r"^\s*([0-9]{6})(?:\s*[-–]\s*.*)?\s*$"

# A free-standing run of six digits anywhere in a label.
LOOSE_PINCODE_RE = r"(?U)(?<!\w)([0-9]{6})(?!\w)"

# Report pincode: the first six digits of a value that starts with them.
REPORT_PINCODE_RE = r"^\s*([0-9]{6})"

# Leading six digits and an optional dash, removed from area names.
NAME_PREFIX_RE = r"^[0-9]{6}\s*[-–]?\s*"


def trim_ws(c: Column) -> Column:
    """Trim white space of any kind from both ends."""
    return F.regexp_replace(c, _WS, "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def is_placeholder(c: Column) -> Column:
    """True when the trimmed, lower-cased value is a placeholder."""
    return F.lower(trim_ws(c)).isin(*config.PLACEHOLDERS)


def let(value: Column, fn) -> Column:
    """fn applied to `value`, which is evaluated once however often fn uses it."""
    return F.try_element_at(F.transform(F.array(value), fn), F.lit(1))


def nonblank(c: Column) -> Column:
    """`c` with empty strings as null, evaluating `c` once."""
    return let(c, blank_to_null)


def clean_name_field(c: Column) -> Column:
    """District, state or address: trimmed text, null for placeholders."""
    return let(trim_ws(c), lambda t: F.when(~F.lower(t).isin(*config.PLACEHOLDERS), t))


def clean_pincode(c: Column) -> Column:
    """The six digits of a strict source pincode, else null."""
    return nonblank(F.regexp_extract(c, SOURCE_PINCODE_RE, 1))


def label_pincode(c: Column) -> Column:
    """Pincode of an area label: strict form first, else a free-standing
    run of six digits anywhere in the trimmed label."""
    return let(trim_ws(c), lambda t: F.coalesce(
        nonblank(F.regexp_extract(t, SOURCE_PINCODE_RE, 1)),
        nonblank(F.regexp_extract(t, LOOSE_PINCODE_RE, 1)),
    ))


def clean_area_name(c: Column) -> Column:
    """Area name without a leading pincode and dash; empty gives null."""
    return nonblank(trim_ws(F.regexp_replace(trim_ws(c), NAME_PREFIX_RE, "")))


def report_pincode(c: Column) -> Column:
    return nonblank(F.regexp_extract(c, REPORT_PINCODE_RE, 1))


def parse_number(c: Column) -> Column:
    """A text value read as a double, or null when it is not a number."""
    return let(c, lambda v: F.when(v.rlike(NUMBER_RE), v.try_cast("double")))
