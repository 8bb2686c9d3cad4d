"""Text column expressions with the string rules of line-oriented log jobs.

Splitting follows the convention of ``java.lang.String.split``: pieces between
separators are kept, including leading and inner empty ones, trailing empty
pieces are dropped, and an empty input gives one empty piece.  Spark's ``split``
keeps trailing pieces, so these helpers remove them with plain expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that Java's String.trim removes.
CONTROL_AND_SPACE = r"[\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c) -> Column:
    """Remove characters U+0000..U+0020 from both ends (``F.trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), rf"^{CONTROL_AND_SPACE}+|{CONTROL_AND_SPACE}+\z", "")


def strip_chars(c, pattern: str) -> Column:
    """Delete every character matching ``pattern`` (for example ``[^a-zA-Z0-9]``)."""
    return F.regexp_replace(_col(c), pattern, "")


def is_blank_after_strip(c) -> Column:
    """True when the text is empty once U+0000..U+0020 are removed from its ends."""
    return F.length(strip_control(c)) == 0


def has_no_text_but_spaces(c) -> Column:
    """True when the text is empty once every U+0020 space is removed."""
    return F.length(F.replace(_col(c), F.lit(" "), F.lit(""))) == 0


def split_keep_inner(c, sep: str, *, regex: bool = False) -> Column:
    """Split like ``String.split``: trailing empty pieces dropped, ``""`` gives ``[""]``.

    ``sep`` is a literal separator unless ``regex`` is true.  For a literal of
    one character, or a regex that matches whole runs (such as ``\\s+``), the
    trailing separators are cut from the text before splitting.  For longer
    literals the trailing empty pieces are cut from the array instead, which
    keeps Java's left-to-right matching exact (``'a:::'`` on ``'::'`` gives
    ``['a', ':']``).
    """
    c = _col(c)
    pattern = sep if regex else re.escape(sep)
    if regex or len(sep) == 1:
        run = pattern if regex else f"(?:{pattern})+"
        cut = F.regexp_replace(c, rf"(?:{run})\z", "")
        return (F.when(c == "", F.array(F.lit("")))
                .when(cut == "", F.array().cast("array<string>"))
                .otherwise(F.split(cut, pattern, -1)))
    parts = F.split(c, pattern, -1)
    first_filled_from_end = F.array_position(
        F.transform(F.reverse(parts), lambda x: x != ""), True)
    keep = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - first_filled_from_end + 1)
    return (F.when(c == "", F.array(F.lit("")))
            .otherwise(F.slice(parts, F.lit(1), keep)))


def piece(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based; negative counts from the end) or null when absent."""
    if index >= 0:
        return F.get(parts, F.lit(index))
    return F.try_element_at(parts, F.lit(index))


# Tokenizer presets for word counting.  Each preset names which lines are
# dropped, whether the line's ends are stripped, and which characters are
# removed from every token.  All presets split on a single space.
TOKENIZERS = {
    # drop lines empty without spaces; strip ends; keep ASCII letters and digits
    "alnum": {"drop": "spaces_only", "strip": True, "remove": "[^a-zA-Z0-9]"},
    # drop lines empty without spaces; no strip; keep ASCII letters
    "alpha": {"drop": "spaces_only", "strip": False, "remove": "[^a-zA-Z]"},
    # drop null lines only; tokens unchanged
    "raw": {"drop": "null", "strip": False, "remove": None},
    # drop lines blank after stripping; strip ends; tokens unchanged
    "trimmed": {"drop": "blank", "strip": True, "remove": None},
}


def keep_line(line, preset: str) -> Column:
    """Predicate selecting the lines that ``preset`` tokenizes."""
    line = _col(line)
    drop = TOKENIZERS[preset]["drop"]
    if drop == "null":
        return line.isNotNull()
    if drop == "spaces_only":
        return line.isNotNull() & ~has_no_text_but_spaces(line)
    return line.isNotNull() & ~is_blank_after_strip(line)


def line_tokens(line, preset: str) -> Column:
    """Array of the raw (not yet cleaned) tokens of ``line`` for ``preset``."""
    line = _col(line)
    if TOKENIZERS[preset]["strip"]:
        line = strip_control(line)
    return split_keep_inner(line, " ")


def clean_token(token, preset: str) -> Column:
    """Apply the preset's character removal to one token."""
    remove = TOKENIZERS[preset]["remove"]
    token = _col(token)
    return token if remove is None else strip_chars(token, remove)


def first_field(line) -> Column:
    """Text before the first U+0020 space, the whole line without one.

    A line made only of spaces has no first field (null).
    """
    line = _col(line)
    return F.when(F.length(F.replace(line, F.lit(" "), F.lit(""))) == 0,
                  F.when(line == "", F.lit("")).otherwise(F.lit(None).cast("string"))
                  ).otherwise(F.substring_index(line, " ", 1))
