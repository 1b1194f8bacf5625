"""Label, distance and text expressions used across the measurement queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label rewrite rules applied in order: every occurrence of the pattern becomes the
# replacement, case-sensitive and left to right without overlap.
DEFAULT_LABEL_RULES: tuple[tuple[str, str], ...] = (("METER_ENDURANCE", "METER"),)

# The five exercise types a device reports when nothing went wrong.
CLEAN_LABELS: tuple[str, ...] = ("METER_ENDURANCE", "METER", "TIME", "TIME_ENDURANCE", "INTERVAL")

# A distance is usable when it lies in (0, 100000] metres; NULL, zero, negative values
# and the 1e9 sentinel are ignored in sums.
MAX_VALID_DISTANCE_M = 100_000.0

# Unicode white space: ASCII white space, the separators U+001C..U+001F and U+0085,
# and every space, line and paragraph separator (no-break spaces included).
_UNICODE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(label: str | Column, rules: tuple[tuple[str, str], ...] = DEFAULT_LABEL_RULES) -> Column:
    """Apply literal replacement rules to a label; NULL stays NULL."""
    c = _col(label)
    for pattern, replacement in rules:
        c = F.replace(c, F.lit(pattern), F.lit(replacement))
    return c


def valid_distance(distance: str | Column = "distance_m") -> Column:
    """The distance when it is usable for sums, else NULL."""
    d = _col(distance)
    return F.when((d > 0) & (d <= MAX_VALID_DISTANCE_M), d)


def positive(value: str | Column) -> Column:
    """The value when it is greater than zero, else NULL."""
    v = _col(value)
    return F.when(v > 0, v)


def unicode_trim(text: str | Column) -> Column:
    """Strip leading and trailing Unicode white space, no-break spaces included."""
    return F.regexp_replace(_col(text), rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")


def tag_set(tags: str | Column = "tags") -> Column:
    """The different tags of a list, folding case and surrounding white space; null without a list."""
    folded = F.transform(_col(tags), lambda t: F.lower(unicode_trim(t)))
    return F.array_distinct(F.filter(folded, lambda t: t.isNotNull() & (t != "")))


def split_words(text: str | Column) -> Column:
    """Split text on runs of Unicode white space into an array of non-empty pieces."""
    trimmed = unicode_trim(text)
    return F.filter(F.split(trimmed, rf"{_UNICODE_SPACE}+"), lambda w: w != "")
