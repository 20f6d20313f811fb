"""Column expressions shared by the operators. All are built-in Spark SQL expressions, so they
stay inside whole-stage code generation."""

from tixforest.functions.columns import (
    DECIMAL_PATTERN,
    fold_of,
    holdout_part,
    parse_decimal,
    row_hash,
    strict_decimal,
    trim_space,
)

__all__ = [
    "DECIMAL_PATTERN",
    "fold_of",
    "holdout_part",
    "parse_decimal",
    "row_hash",
    "strict_decimal",
    "trim_space",
]
