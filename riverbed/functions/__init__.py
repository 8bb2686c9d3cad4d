"""Column expressions shared by the jobs: text splitting and strict parsing."""

from riverbed.functions.parse import (
    DECIMAL_INTEGER,
    DECIMAL_NUMBER,
    MONTHS,
    exact_decimal,
    finite_double,
    format_time,
    integer_of,
    ipv4_to_long,
    json_decimal,
    json_integer,
    json_number,
    json_object_ok,
    json_string,
    json_text,
    json_variant,
    parse_time,
    parse_time_with_fraction,
    parse_zoned_time,
    url_course_and_name,
    utc_day,
)
from riverbed.functions.text import (
    TOKENIZERS,
    clean_token,
    first_field,
    has_no_text_but_spaces,
    is_blank_after_strip,
    keep_line,
    line_tokens,
    piece,
    split_keep_inner,
    strip_chars,
    strip_control,
)

__all__ = [
    "DECIMAL_INTEGER", "DECIMAL_NUMBER", "MONTHS", "TOKENIZERS",
    "clean_token", "exact_decimal", "finite_double", "first_field", "format_time",
    "has_no_text_but_spaces", "integer_of", "ipv4_to_long", "is_blank_after_strip",
    "json_decimal", "json_integer", "json_number", "json_object_ok", "json_string",
    "json_text", "json_variant", "keep_line", "line_tokens", "parse_time",
    "parse_time_with_fraction", "parse_zoned_time", "piece", "split_keep_inner", "strip_chars",
    "strip_control", "url_course_and_name", "utc_day",
]
