"""Parsing, recoding and splitting of imported text. All string comparisons are exact."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.numeric import as_column

_INT_DIGITS = 9


def parse_count(text: Column | str, max_digits: int) -> Column:
    """Parse a count such as `12`, ` -3 ` or `12.0`, returning null for any other format.

    The result is an int if every `max_digits`-digit value fits in one, and a bigint otherwise.
    """
    is_valid = as_column(text).rlike(rf"\A *-?[0-9]{{1,{max_digits}}}(?:\.0)? *\z")
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        is_valid,
        integer_part.try_cast("int" if max_digits <= _INT_DIGITS else "bigint"),
    )


def recode(value: Column | str, replacements: Mapping[str, str]) -> Column:
    """Map values using `replacements`, leaving unmapped values and nulls unchanged."""
    recoded = original = as_column(value)
    for old, new in replacements.items():
        recoded = F.when(original == old, new).otherwise(recoded)
    return recoded


def split_at_first(text: Column | str, separator: str) -> tuple[Column, Column]:
    """Split at the first separator without trimming. Return the full text and null if there is no separator."""
    position = F.instr(text, separator)
    return F.substring_index(text, separator, 1), F.when(
        position > 0, F.substr(text, position + len(separator))
    )


def split_last_parts(
    text: Column | str, n_parts: int, cut_pattern: str, max_pieces: int
) -> list[Column]:
    """Split on `cut_pattern` and return the last `n_parts` parts, untrimmed and in their original order.

    Missing or empty parts are null. Text with more than `max_pieces` parts is treated as malformed,
    so all of its parts are null.
    """
    parts = F.split(text, cut_pattern)
    last_parts = [
        F.try_element_at(parts, F.lit(-offset)) for offset in range(n_parts, 0, -1)
    ]
    return [
        F.when((F.size(parts) <= max_pieces) & (part != ""), part)
        for part in last_parts
    ]


def to_signed_label(label: Column | str, positive_label: str) -> Column:
    """Encode the positive label as +1 and all other labels as -1, preserving nulls."""
    return (as_column(label) == positive_label).cast("int") * 2 - 1
