"""Column expressions shared by the stages.

All are native Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit import config

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_strip_prefix(url: ColumnLike, prefix: str = config.TRACK_URL_PREFIX) -> Column:
    """The URL without its first ``len(prefix)`` characters; the prefix is not checked."""
    return F.substring(_col(url), len(prefix) + 1, 2_147_483_647)


def url_last_segment(url: ColumnLike) -> Column:
    """Text after the last ``/`` of the URL; empty when the URL ends with ``/``."""
    return F.substring_index(_col(url), "/", -1)


def md5_key(name: ColumnLike) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a name, untrimmed and case kept."""
    return F.md5(_col(name))


def list_column(text: ColumnLike) -> Column:
    """Parse list text such as ``['a', 'b']`` into an array of strings.

    Two characters are dropped at each end and the rest is split on the exact
    separator ``', '``; empty elements are dropped and repeats kept. There is
    no other quote handling, so an element beside a double-quoted one stays
    glued to it. ``[]`` gives an empty array and NULL stays NULL.
    """
    t = _col(text)
    inner = F.when(F.length(t) > 4, t.substr(F.lit(3), F.length(t) - 4)).otherwise(F.lit(""))
    parts = F.split(inner, "', '")
    return F.when(t.isNull(), F.lit(None)).otherwise(F.filter(parts, lambda x: x != F.lit("")))


def band_labels(z: ColumnLike, inner: float = config.BAND_INNER, outer: float = config.BAND_OUTER) -> Column:
    """Five bands of a z-score; NULL and the middle band read ``AVERAGE``.

    ``z < -outer`` is VERY LOW, ``-outer <= z < -inner`` LOW, ``inner < z <= outer``
    HIGH and ``z > outer`` VERY HIGH.
    """
    z = _col(z)
    return (
        F.when(z < -outer, "VERY LOW")
        .when(z < -inner, "LOW")
        .when(z > outer, "VERY HIGH")
        .when(z > inner, "HIGH")
        .otherwise("AVERAGE")
    )


def scaled_ratio(num: ColumnLike, den: ColumnLike, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double, NULL when ``den`` is 0 or NULL."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(float(scale))


def format_fixed(c: ColumnLike, digits: int = 2) -> Column:
    """Text with exactly ``digits`` decimals, rounded half away from zero.

    Rounding works on the exact binary value of the double, so 1.005 (stored
    as 1.00499...) gives ``1.00``. ``format_number`` does the same but for true
    ties, which it rounds to even; those move a little away from zero first.
    A value that rounds to zero from below keeps its sign (``-0.00``).
    """
    v = _col(c).cast("double")
    tie = F.abs(v * 2.0 ** (digits + 1)) % 2 == 1
    moved = F.when(tie, v + F.signum(v) * 0.1 * 10.0 ** -digits).otherwise(v)
    return F.when(~F.isnan(v), F.call_function("format_number", moved, F.lit("0." + "0" * digits)))


def calendar_month(date: ColumnLike) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(date), "month")
