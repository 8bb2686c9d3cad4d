"""Building blocks for the DuckDB reference queries that the tests compare jobs with.

Each job module keeps, beside its code, a ``*_SQL`` constant stating the
job's result in DuckDB SQL over the tables registered as views under their
own names.  These snippets spell out the shared string rules once.
"""

from __future__ import annotations

# Characters U+0000..U+0020 at both ends of a string.
_ENDS = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
# A finite decimal number with optional exponent, matched against the whole text.
NUMBER_FULL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def strip(expr: str) -> str:
    """``expr`` without U+0000..U+0020 at its ends."""
    return f"regexp_replace({expr}, {_ENDS}, '', 'g')"


def jsplit(expr: str, sep: str) -> str:
    """Split on a one-character separator, trailing empty pieces dropped, '' -> ['']."""
    esc = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    cut = f"regexp_replace({expr}, '({esc})+$', '')"
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN {cut} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({cut}, '{sep}') END)")


def jsplit_multi(expr: str, sep: str) -> str:
    """Split on a multi-character separator, trailing empty pieces dropped."""
    sp = f"string_split({expr}, '{sep}')"
    trailing = f"coalesce(list_position(list_transform(list_reverse({sp}), lambda x: x <> ''), true) - 1, len({sp}))"
    return f"(CASE WHEN {expr} = '' THEN [''] ELSE {sp}[1 : len({sp}) - {trailing}] END)"


def number(expr: str, do_strip: bool = True) -> str:
    """Finite decimal number as DOUBLE, else NULL."""
    e = strip(expr) if do_strip else expr
    return (f"(CASE WHEN regexp_full_match({e}, {NUMBER_FULL}) "
            f"AND isfinite(TRY_CAST({e} AS DOUBLE)) THEN TRY_CAST({e} AS DOUBLE) END)")


def exact(expr: str, do_strip: bool = True) -> str:
    """Decimal number as DECIMAL(38,12), else NULL (exponents through DOUBLE)."""
    e = strip(expr) if do_strip else expr
    return (f"(CASE WHEN NOT regexp_full_match({e}, {NUMBER_FULL}) THEN NULL "
            f"WHEN regexp_matches({e}, '[eE]') THEN TRY_CAST(TRY_CAST({e} AS DOUBLE) AS DECIMAL(38,12)) "
            f"ELSE TRY_CAST({e} AS DECIMAL(38,12)) END)")


def integer(expr: str, type_: str = "INTEGER") -> str:
    """Decimal integer (sign, leading zeros) as ``type_``, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS {type_}) END)")


def valid_json(expr: str) -> str:
    """``expr`` when it is valid JSON, else NULL (so JSON functions never see bad input)."""
    return f"(CASE WHEN coalesce(json_valid({expr}), false) THEN {expr} END)"


def json_object(expr: str) -> str:
    """True when ``expr`` is one JSON object."""
    return f"(coalesce(json_valid({expr}) AND json_type({expr}) = 'OBJECT', false))"


def json_str(expr: str, path: str) -> str:
    return f"(CASE WHEN json_type({expr}, '{path}') = 'VARCHAR' THEN {expr} ->> '{path}' END)"


def json_num(expr: str, path: str) -> str:
    """JSON number, or a string holding a decimal number, as DOUBLE."""
    t = f"json_type({expr}, '{path}')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({expr} ->> '{path}' AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' THEN {number(f'({expr} ->> {chr(39)}{path}{chr(39)})', False)} END)")


def json_int(expr: str, path: str, strings: bool = False) -> str:
    """JSON integer in INTEGER range (or a string holding one when ``strings``)."""
    t = f"json_type({expr}, '{path}')"
    s = (f" WHEN {t} = 'VARCHAR' THEN {integer(f'({expr} ->> {chr(39)}{path}{chr(39)})')}"
         if strings else "")
    return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({expr} ->> '{path}' AS INTEGER){s} END)"


def utc_time(expr: str, fraction: bool = False) -> str:
    """``yyyy-MM-dd HH:mm:ss`` (optional fraction) as a UTC TIMESTAMPTZ, else NULL."""
    digits = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    if not fraction:
        return (f"(CASE WHEN regexp_full_match({expr}, '{digits}') "
                f"THEN try_strptime(({expr}) || ' +0000', '%Y-%m-%d %H:%M:%S %z') END)")
    # fractions beyond microseconds are cut to six digits before parsing
    cut = f"regexp_replace({expr}, '(\\.[0-9]{{1,6}})[0-9]*$', '\\1')"
    return (f"(CASE WHEN regexp_full_match({expr}, '{digits}(\\.[0-9]{{1,9}})?') "
            f"THEN try_strptime(({cut}) || ' +0000', "
            "['%Y-%m-%d %H:%M:%S.%f %z', '%Y-%m-%d %H:%M:%S %z']) END)")


def ipv4(expr: str) -> str:
    """Address number of exactly four octets 0..255, else NULL."""
    octet = [f"TRY_CAST(regexp_extract({expr}, '^([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})$', {i}) AS BIGINT)"
             for i in range(1, 5)]
    ok = " AND ".join(f"{o} <= 255" for o in octet)
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
            f"AND {ok} THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END)")


def first_field(expr: str) -> str:
    """Text before the first space; NULL for a line of spaces only."""
    return (f"(CASE WHEN {expr} = '' THEN '' WHEN replace({expr}, ' ', '') = '' THEN NULL "
            f"ELSE split_part({expr}, ' ', 1) END)")


def records(topic: str) -> str:
    """Each record of ``topic`` once, value decoded as text."""
    return (f"(SELECT DISTINCT topic, \"partition\", \"offset\", decode(value) AS v "
            f"FROM topic_records WHERE topic = '{topic}')")
