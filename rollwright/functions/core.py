"""Column expressions for cleansing legacy values.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKED_DATE = "^[0-9]{8}$"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_year(c: str | Column) -> Column:
    """Text year such as ``' 2023'`` to an integer; null when it does not parse."""
    return F.trim(col(c)).try_cast("int")


def blank_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string as null."""
    t = F.trim(col(c))
    return F.when(t != F.lit(""), t)


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def any_case(c: str | Column) -> Column:
    """Trimmed text that keeps its spelling but compares, groups and joins whatever its case; accents count."""
    return F.collate(F.trim(col(c)), "UTF8_LCASE")


def normalise_text(c: str | Column) -> Column:
    """Trimmed, upper-cased text with inner white space collapsed; blank is null."""
    t = F.trim(F.regexp_replace(F.upper(col(c)), r"\s+", " "))
    return F.when(t != F.lit(""), t)


def is_yes(c: str | Column) -> Column:
    """True only for a ``Y`` flag (any case, padded); null and anything else are false."""
    return F.coalesce(upper_trim(c) == F.lit("Y"), F.lit(False))


def tri_flag(c: str | Column) -> Column:
    """``Y`` true, ``N`` false, anything else null."""
    t = upper_trim(c)
    return F.when(t == F.lit("Y"), F.lit(True)).when(t == F.lit("N"), F.lit(False))


def not_blank(c: str | Column) -> Column:
    return F.coalesce(F.trim(col(c)) != F.lit(""), F.lit(False))


def packed_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; ``'0'``, blank, malformed or impossible dates give null."""
    t = F.trim(col(c))
    return F.when(t.rlike(PACKED_DATE), F.try_to_date(t, "yyyyMMdd"))


def clean_date(c: str | Column, sentinels: tuple[str, ...] = ("19000101",)) -> Column:
    """Packed date that also treats sentinel dates such as 1 January 1900 as missing."""
    t = F.trim(col(c))
    return F.when(~t.isin(*sentinels), packed_date(t))


def plain_number(c: str | Column, dtype: str) -> Column:
    """Text to a number only when it is a plain decimal numeral (no exponent, no separators)."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(dtype))


def share_fraction(c: str | Column) -> Column:
    """Owner share text such as ``'0.500000'`` or ``'1,000000'`` as a number.

    Spaces are ignored. A single comma in a text without a point is a decimal
    comma; other commas separate thousands and are ignored too.
    """
    t = F.regexp_replace(col(c), "[ \\t" + NBSP + "]", "")
    return plain_number(F.when(t.rlike("^[^,.]*,[^,.]*$"), F.translate(t, ",", ".")).otherwise(F.translate(t, ",", "")),
                        "decimal(18,6)")


def hmm_timestamp(day: Column, hmm: Column) -> Column:
    """A date plus an ``Hmm`` integer time (``930`` is 09:30); null when the time is 0 or missing."""
    text = F.lpad(hmm.cast("string"), 4, "0")
    hour = F.substring(text, 1, 2).try_cast("int")
    minute = F.substring(text, 3, 2).try_cast("int")
    ok = day.isNotNull() & hmm.isNotNull() & (hmm != F.lit(0))
    return F.when(ok, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0)))


def six_digit_hash(c: Column) -> Column:
    """First 8 hex digits of the MD5 as a number, modulo 1,000,000, zero-padded to 6 digits."""
    number = F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long")
    return F.lpad(F.pmod(number, F.lit(1000000)).cast("string"), 6, "0")


def cut(c: Column, width: int) -> Column:
    return F.substring(c, 1, width)


def decode(c: str | Column, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Code lookup as a CASE expression (no join, no Python); unlisted values give ``default``."""
    v = col(c)
    out = default if default is not None else F.lit(None).cast("string")
    for src, dst in reversed(list(mapping.items())):
        out = F.when(v == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def first_letter_type(prop_type: str | Column, usage: str | Column) -> Column:
    """Target property type from the first letter of the legacy type.

    R is real property (``MH`` when the usage is ``M3``, a mobile home), I or P
    is business personal property, M is minerals; anything else is null.
    """
    first = F.substring(F.trim(col(prop_type)), 1, 1)
    return (F.when(first == F.lit("R"), F.when(F.trim(col(usage)) == F.lit("M3"), F.lit("MH")).otherwise(F.lit("R")))
            .when(first.isin("I", "P"), F.lit("P"))
            .when(first == F.lit("M"), F.lit("MN")))


def build_json(fields: dict[str, Column]) -> Column:
    """A JSON object of named members that keeps null members (keys may hold spaces or '&')."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]), {"ignoreNullFields": "false"})


def extract_json(c: str | Column, path: str) -> Column:
    """Unquoted value at a JSON path such as ``$.kind``."""
    return F.get_json_object(col(c), path)


def patch_json(c: str | Column, key: str, value: Column) -> Column:
    """Replace a top-level member's value only when the member exists; others keep their value and type.

    Numbers may be written differently afterwards (``2.50`` as ``2.5``). Text that is no JSON object gives null.
    """
    members = F.from_json(col(c), "map<string,variant>")
    patched = F.transform_values(members, lambda k, v: F.when(k == F.lit(key), value.cast("variant")).otherwise(v))
    return F.to_json(patched, {"ignoreNullFields": "false"})


def year_start(year: Column) -> Column:
    """1 January of a year; null for a year outside 1..9999, which no tax year is (and which ANSI date
    construction would reject, failing the whole job)."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
