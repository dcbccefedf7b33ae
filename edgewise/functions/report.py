"""Text renderings of result rows, evaluated as Spark expressions.

Three report styles exist: ``tuple`` renders ``(a,b)``, ``bracket`` renders ``[a,b]`` and ``rank``
renders an id right-aligned in twelve characters, a tab and a rank with six decimals
(``%12d\\t%.6f``, Java formatting, rounding half up).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_STYLES = ("tuple", "bracket", "rank")


def _plain(c: Column) -> Column:
    return c.cast("string")


def report_line(style: str, key: Column, value: Column) -> Column:
    if style == "tuple":
        return F.concat(F.lit("("), _plain(key), F.lit(","), _plain(value), F.lit(")"))
    if style == "bracket":
        return F.concat(F.lit("["), _plain(key), F.lit(","), _plain(value), F.lit("]"))
    if style == "rank":
        return F.format_string("%12d\t%.6f", key, value)
    raise ValueError(f"unknown report style {style!r}; expected one of {REPORT_STYLES}")


def format_report(df: DataFrame, style: str, key: str, value: str) -> DataFrame:
    """Render each row of ``df`` as one ``line``; row order is kept."""
    return df.select(report_line(style, F.col(key), F.col(value)).alias("line"))


def tab_line(*cols: Column) -> Column:
    """Headerless ``a<TAB>b`` text with every value in plain decimal."""
    return F.concat_ws("\t", *[_plain(c) for c in cols])
