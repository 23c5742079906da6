"""Column expressions for cleansing legacy values (dates, numbers, flags, text, hashes, JSON)."""

from rollwright.functions.core import (
    any_case,
    blank_null,
    build_json,
    clean_date,
    cut,
    decode,
    extract_json,
    first_letter_type,
    hmm_timestamp,
    is_yes,
    normalise_text,
    not_blank,
    packed_date,
    parse_year,
    patch_json,
    plain_number,
    share_fraction,
    six_digit_hash,
    tri_flag,
    upper_trim,
    year_start,
)

__all__ = [
    "any_case",
    "blank_null",
    "build_json",
    "clean_date",
    "cut",
    "decode",
    "extract_json",
    "first_letter_type",
    "hmm_timestamp",
    "is_yes",
    "normalise_text",
    "not_blank",
    "packed_date",
    "parse_year",
    "patch_json",
    "plain_number",
    "share_fraction",
    "six_digit_hash",
    "tri_flag",
    "upper_trim",
    "year_start",
]
