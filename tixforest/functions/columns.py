"""Column expressions: repeatable row hashes and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a whole: optional sign, digits with an optional fraction, optional exponent.
# Words such as NaN or Infinity, hex and anything with inner spaces are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(key: Column | str, seed: int = 12345) -> Column:
    """First 32 bits of ``md5('<seed>:<key>')`` as an unsigned number (0 .. 2**32-1).

    The key is rendered as text first, so a bigint key hashes its decimal digits. The value
    depends only on the key, never on partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column | str, k: int = 8, seed: int = 12345) -> Column:
    """Cross-validation fold ``row_hash(key) mod k``; every row of one key lands in one fold."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return F.pmod(row_hash(key, seed), F.lit(k)).cast("int")


def holdout_part(key: Column | str, train_fraction: float = 0.7, seed: int = 12345) -> Column:
    """'train' when ``row_hash(key) / 2**32 < train_fraction``, else 'test'."""
    if not 0.0 < train_fraction < 1.0:
        raise ValueError("train_fraction must lie strictly between 0 and 1")
    u = row_hash(key, seed).cast("double") / F.lit(float(2**32))
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


# White space trimmed from the ends of text: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number as a whole; null input gives false."""
    return F.coalesce(trim_space(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column | str, default: float | None = -1.0) -> Column:
    """The trimmed text as a double, or ``default`` for null, empty or non-numeric text."""
    trimmed = trim_space(c)
    parsed = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))
