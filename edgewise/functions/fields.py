"""Column expressions that validate and parse comma-separated text fields.

All checks are built-in Spark expressions (regex match plus ``try_cast``), so parsing stays inside
whole-stage code generation and needs no Python on the executors.

Field rules:

* integer field -- an optional ``+`` or ``-`` followed by one or more ASCII digits, nothing else
  (no spaces), whose value fits a signed 64-bit integer;
* value field   -- an optional sign, ASCII digits with at most one decimal point and at least one
  digit, an optional exponent (``e``/``E``, optional sign, digits), and a finite value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns; [0-9] matches ASCII digits only, so full-width digits fail, and \z is the very
# end of a field, so a trailing line break fails too.
INTEGER_FIELD_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_FIELD_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line, trailing empty fields kept (``"5,"`` has two fields)."""
    return F.split(line, sep, -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or NULL when the line has fewer fields."""
    return F.get(fields, index)


def int64_or_null(text: Column) -> Column:
    """Parse a strict integer field; NULL when missing, malformed or outside 64 bits."""
    return F.when(text.rlike(INTEGER_FIELD_PATTERN), text.try_cast("bigint"))


def finite_double_or_null(text: Column) -> Column:
    """Parse a strict decimal field; NULL when missing, malformed, NaN or infinite."""
    parsed = text.try_cast("double")
    finite = parsed.isNotNull() & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_FIELD_PATTERN) & finite, parsed)


def follow_line_reason(line: Column) -> Column:
    """First reason a ``user_id,follower_id`` line is invalid, NULL when the line is valid."""
    fields = split_fields(line)
    return (
        F.when(line == "", F.lit("empty"))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
        .when(int64_or_null(field(fields, 0)).isNull(), F.lit("bad_user_id"))
        .when(int64_or_null(field(fields, 1)).isNull(), F.lit("bad_follower_id"))
    )


def matrix_line_reason(line: Column) -> Column:
    """First reason an ``i,j,value`` line is invalid, NULL when the line is valid."""
    fields = split_fields(line)
    return (
        F.when(line == "", F.lit("empty"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(int64_or_null(field(fields, 0)).isNull(), F.lit("bad_i"))
        .when(int64_or_null(field(fields, 1)).isNull(), F.lit("bad_j"))
        .when(finite_double_or_null(field(fields, 2)).isNull(), F.lit("bad_value"))
    )


def follow_fields(line: Column) -> tuple[Column, Column]:
    """``(user_id, follower_id)`` parsed leniently: each invalid or missing field is NULL."""
    fields = split_fields(line)
    return int64_or_null(field(fields, 0)), int64_or_null(field(fields, 1))


def cell_fields(line: Column) -> tuple[Column, Column, Column]:
    """``(i, j, value)`` parsed leniently: each invalid or missing field is NULL."""
    fields = split_fields(line)
    return (
        int64_or_null(field(fields, 0)),
        int64_or_null(field(fields, 1)),
        finite_double_or_null(field(fields, 2)),
    )


def fail_unless_valid(reason: Column, description: Column) -> Column:
    """A predicate that is true for valid rows and raises a job error naming any invalid row.

    Used as a filter condition: the optimiser never prunes a filter, so the check runs even
    when later steps only count rows.
    """
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid line ("), reason, F.lit("): "), description))
    )
