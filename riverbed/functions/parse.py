"""Strict parsing of numbers, times, addresses, URLs and JSON as column expressions.

Every helper returns null for input it does not accept instead of failing the
task, so malformed records can be filtered or sent to a quarantine.  All of
them are built-in Spark expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import _col, split_keep_inner, strip_control

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN and Infinity are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal integer: optional sign, digits (leading zeros allowed).
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
# A dotted IPv4 address: exactly four groups of one to three decimal digits.
IPV4_SHAPE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
# English month abbreviations, in calendar order, as used in access logs.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def finite_double(text, *, strip: bool = True) -> Column:
    """Parse a finite decimal number (exponent allowed) to double, else null."""
    text = _col(text)
    if strip:
        text = strip_control(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def exact_decimal(text, *, strip: bool = True, scale: int = 12) -> Column:
    """Parse a decimal number exactly to ``decimal(38, scale)`` for money sums."""
    text = _col(text)
    if strip:
        text = strip_control(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(f"decimal(38,{scale})"))


def integer_of(text, type_: str = "int") -> Column:
    """Parse a decimal integer (sign and leading zeros allowed, no spaces), else null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast(type_))


def parse_time(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a UTC time written with ``pattern``, else null.

    The text is read as UTC whatever the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_time_with_fraction(text) -> Column:
    """Parse UTC ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to 9 digits."""
    return parse_time(text, "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]")


def parse_zoned_time(text, zone, pattern: str = "dd/MMM/yyyy:HH:mm:ss") -> Column:
    """Parse a local time with a ``+hhmm``/``-hhmm`` zone into an instant."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" "), _col(zone)), F.lit(pattern + " Z"))


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_time(epoch_millis) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.timestamp_millis(_col(epoch_millis)), "yyyy-MM-dd HH:mm:ss")


def ipv4_to_long(text) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for exactly four octets 0..255, else null.

    The shape is checked by one regex match; the octets come from one split.
    """
    text = _col(text)
    parts = F.split(text, r"\.", -1)
    octets = [F.get(parts, F.lit(i)).try_cast("long") for i in range(4)]
    valid = text.rlike(IPV4_SHAPE)
    for o in octets:
        valid = valid & (o <= 255)
    number = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
              + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(valid, number)


def url_course_and_name(line) -> tuple[Column, Column, Column]:
    """(kept, course, name) of a course URL ``scheme://course.domain/name/...``.

    A line is kept when it contains ``/``, ``//`` and ``.`` and the text after the
    first ``//`` has at least two ``/``-separated pieces (trailing empty pieces
    dropped).  ``course`` is the first piece up to its first ``.``; ``name`` is the
    second piece exactly as written.
    """
    line = _col(line)
    after = F.substr(line, F.instr(line, "//") + F.lit(2))
    parts = split_keep_inner(after, "/")
    kept = (line.contains("/") & line.contains("//") & line.contains(".")
            & (F.size(parts) >= 2))
    course = F.substring_index(F.get(parts, F.lit(0)), ".", 1)
    name = F.get(parts, F.lit(1))
    return kept, course, name


# --- JSON -----------------------------------------------------------------

def json_object_ok(text) -> Column:
    """True when ``text`` is exactly one JSON object (no trailing content).

    An object that repeats a key has no single value for it and isn't accepted.
    """
    text = _col(text)
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    stripped = strip_control(text)
    return F.coalesce(
        stripped.startswith("{") & stripped.endswith("}")
        & (F.json_array_length(wrapped) == 1)
        # strict syntax; as a value, so that nothing can follow the object
        & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull(),
        F.lit(False))


def json_variant(text) -> Column:
    """Parse ``text`` into a VARIANT when it is exactly one JSON object, else null."""
    text = _col(text)
    return F.when(json_object_ok(text), F.try_parse_json(text))


def _vtype(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def json_string(variant: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(_vtype(variant, path) == "STRING",
                  F.try_variant_get(variant, path, "string"))


def _is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL") | (t == "FLOAT")


def json_number(variant: Column, path: str, *, strings: bool = True) -> Column:
    """The value at ``path`` as double when it is a JSON number, or (when
    ``strings``) a JSON string holding a decimal number; else null."""
    t = _vtype(variant, path)
    as_number = F.when(_is_number_type(t), F.try_variant_get(variant, path, "double"))
    if not strings:
        return as_number
    as_text = F.when(t == "STRING",
                     finite_double(F.try_variant_get(variant, path, "string"), strip=False))
    return F.coalesce(as_number, as_text)


def json_decimal(variant: Column, path: str, *, scale: int = 12) -> Column:
    """Like :func:`json_number` but exact, as ``decimal(38, scale)``."""
    t = _vtype(variant, path)
    as_number = F.when(_is_number_type(t),
                       F.try_variant_get(variant, path, "string").try_cast(f"decimal(38,{scale})"))
    as_text = F.when(t == "STRING",
                     exact_decimal(F.try_variant_get(variant, path, "string"), strip=False,
                                   scale=scale))
    return F.coalesce(as_number, as_text)


def json_integer(variant: Column, path: str, *, strings: bool = False,
                 type_: str = "int") -> Column:
    """The value at ``path`` when it is a JSON integer in range of ``type_``,
    or (when ``strings``) a JSON string holding a decimal integer; else null."""
    t = _vtype(variant, path)
    as_int = F.when(t == "BIGINT", F.try_variant_get(variant, path, type_))
    if not strings:
        return as_int
    as_text = F.when(t == "STRING",
                     integer_of(F.try_variant_get(variant, path, "string"), type_))
    return F.coalesce(as_int, as_text)


def json_text(text, path: str) -> Column:
    """Text of the field at ``path``: a string's content or a number's value
    (fractional numbers written as doubles), null when absent or invalid."""
    text = _col(text)
    return F.when(json_object_ok(text), F.get_json_object(text, path))
