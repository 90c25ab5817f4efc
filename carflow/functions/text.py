"""Text forms the service's logs use.

Totals, minima and maxima are printed as Java doubles: below ten million the
integer and ``.0`` (``9999999.0``), from there on ``d.dddEn`` (``1.0E7``).
Spark's double-to-string cast follows the same rules, so no UDF is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double(col: Column | str) -> Column:
    """A number printed as a Java double (``4.294967294E9``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("string")


def int_text(col: Column | str) -> Column:
    """An integer as plain decimal digits (``-5``, ``2147483647``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def joined_key(*cols: Column | str) -> Column:
    """Fields joined with ``:`` unescaped; null if any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)


def brand_year_key() -> Column:
    return joined_key("brand", "year")


def brand_model_year_key() -> Column:
    return joined_key("brand", "model", "year")


def total_value(n: Column | str, total: Column | str) -> Column:
    """``count:total`` as the total cost log holds it."""
    return F.concat_ws(":", int_text(n), java_double(total))


def min_max_value(n, total, lo, hi) -> Column:
    """``count:total:min:max`` as the min/max cost log holds it."""
    return F.concat_ws(":", int_text(n), java_double(total), java_double(lo), java_double(hi))


def report_line(prefix: str, key: Column | str, value: Column | str) -> Column:
    """``<prefix><key> => <value>``, a null part printed as ``null`` like Java string concatenation."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), F.coalesce(k, F.lit("null")), F.lit(" => "), F.coalesce(v, F.lit("null")))


def utf8(col: Column | str) -> Column:
    """Binary message bytes decoded as UTF-8 text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
