"""Text normalization, matching and label lookups that follow the source systems' conventions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbooks.functions.logic import any_of


def fold(text: Column | str) -> Column:
    """Normalize a key for comparison: uppercase it and strip trailing spaces."""
    return F.upper(F.rtrim(text))


def tidy(text: Column | str) -> Column:
    """Normalize a manually entered value: trim and uppercase it, returning null if blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.upper(trimmed))


def is_longer_than(text: Column | str, max_chars: int) -> Column:
    """Check whether `text` exceeds `max_chars` characters, testing byte length first as a cheap upper bound."""
    return (F.octet_length(text) > max_chars) & (F.length(text) > max_chars)


def drop_last_character(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)


def lookup_label(key: Column, labels: Mapping[str, str]) -> Column:
    """Return the label for `key`, or null if it has none."""
    if not labels:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in labels.items() for item in pair]), key
    )


def starts_with_any(text: Column, prefixes: Collection[str]) -> Column:
    """Check for any of the prefixes, using one set lookup per length instead of one comparison per prefix."""
    return any_of(
        F.substring(text, 1, length).isin(
            sorted(prefix for prefix in prefixes if len(prefix) == length)
        )
        for length in sorted({len(prefix) for prefix in prefixes})
    )


def lookup_label_by_longest_prefix(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the longest matching prefix of `text`, or null if none matches."""
    lengths = sorted({len(prefix) for prefix in labels}, reverse=True) or [0]
    return F.coalesce(
        *[lookup_label(F.substring(text, 1, length), labels) for length in lengths]
    )


def words(text: Column | str, min_length: int = 4) -> Column:
    """Extract the distinct uppercased words of a narrative, skipping those too short to be informative."""
    matches = F.regexp_extract_all(
        F.upper(F.coalesce(text, F.lit(""))), F.lit(rf"\p{{L}}{{{min_length},}}"), 0
    )
    return F.array_distinct(matches)
