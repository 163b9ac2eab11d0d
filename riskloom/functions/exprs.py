"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# English month abbreviations and names, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(key: Column | str, tag: str, seed: int = SEED) -> Column:
    """Repeatable uniform in [0, 1): first 8 hex digits of md5('<seed>:<tag>:<key>') / 2^32.

    Unlike ``rand`` it does not depend on partitioning, so a rerun, a retried
    task or another engine draws the same value for the same key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def month_number(text: Column | str, names: Sequence[str] = MONTH_ABBREVIATIONS) -> Column:
    """1..12 for a month name (case ignored), null otherwise."""
    lookup = F.create_map(*[x for i, n in enumerate(names, start=1) for x in (F.lit(n), F.lit(i))])
    return F.element_at(lookup, F.lower(col_(text)))


def parse_month_year(text: Column | str) -> Column:
    """First day of the month named by 'Mon-YYYY' (English, case ignored); null if unparsable."""
    t = col_(text)
    pattern = r"^([A-Za-z]{3})-([0-9]{4})$"
    mon = month_number(F.regexp_extract(t, pattern, 1))
    year = F.regexp_extract(t, pattern, 2)
    return F.when(
        t.rlike(pattern) & mon.isNotNull(),
        F.make_date(year.cast("int"), mon, F.lit(1)),
    )


def first_digit_run(text: Column | str, default: int | None = None) -> Column:
    """Integer value of the first run of digits, or ``default`` when there is none."""
    raw = F.regexp_extract(col_(text), r"([0-9]+)", 1)
    value = F.when(raw != "", raw.cast("int"))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def percent_number(text: Column | str) -> Column:
    """Number in a percent text such as ' 13.56%': white space and '%' removed; null if not a number."""
    cleaned = F.regexp_replace(col_(text), r"[\s%]", "")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), cleaned.cast("double"))


def blank_as_null(c: Column | str) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def clip(c: Column | str, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Clip to [lo, hi] keeping nulls null (``least``/``greatest`` would turn null into a bound)."""
    x = col_(c)
    out = x
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        out = F.when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        out = F.when(out > hi_c, hi_c).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def bin_right_closed(
    c: Column | str,
    edges: Sequence[float],
    labels: Sequence | None = None,
    include_lowest: bool = False,
) -> Column:
    """Index (1-based) or label of the right-closed bin (a, b] holding the value; null outside.

    With ``include_lowest`` the lowest edge belongs to the first bin.
    """
    x = col_(c)
    labels = list(labels) if labels is not None else list(range(1, len(edges)))
    out = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        if i == 0 and include_lowest:
            cond = (x >= F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(labels[i])) if out is None else out.when(cond, F.lit(labels[i]))
    return out


def bin_left_closed(c: Column | str, edges: Sequence[float], close_last: bool = True) -> Column:
    """1-based index of the left-closed bin [a, b); the last bin includes its top edge if ``close_last``."""
    x = col_(c)
    out = None
    n = len(edges) - 1
    for i in range(n):
        lo, hi = edges[i], edges[i + 1]
        upper = (x <= F.lit(hi)) if (close_last and i == n - 1) else (x < F.lit(hi))
        cond = (x >= F.lit(lo)) & upper
        out = F.when(cond, F.lit(i + 1)) if out is None else out.when(cond, F.lit(i + 1))
    return out


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` when the denominator is 0 or null."""
    q = F.try_divide(num, den)
    return F.when((den == 0) | den.isNull(), F.lit(zero)).otherwise(q) if zero is not None else q


def any_not_null(cols: Sequence[str]) -> Column:
    """True when some of the columns is non-null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols], F.lit(False))


def grid_index_below(value: Column, scale: int) -> Column:
    """Smallest integer i with value < i / scale, robust to rounding in value * scale."""
    c = F.floor(value * F.lit(float(scale))).cast("int") + F.lit(1)
    c = F.when((c - 1) / F.lit(float(scale)) > value, c - 1).otherwise(c)
    return F.when(c / F.lit(float(scale)) <= value, c + 1).otherwise(c)


def grid_index_at_or_below(value: Column, scale: int) -> Column:
    """Smallest integer i with value <= i / scale."""
    c = F.ceil(value * F.lit(float(scale))).cast("int")
    c = F.when((c - 1) / F.lit(float(scale)) >= value, c - 1).otherwise(c)
    return F.when(c / F.lit(float(scale)) < value, c + 1).otherwise(c)


def draw_uniform(key: Column | str, stream: Column | int, tag: str, seed: int = SEED) -> Column:
    """Repeatable uniform in [0, 1) per (key, stream), from a 64-bit JVM-side hash.

    Meant for many draws per row (one per bootstrap replicate or repeat),
    where hashing text per draw would dominate the cost.
    """
    s = F.lit(stream) if isinstance(stream, int) else stream
    h = F.xxhash64(F.lit(f"{seed}:{tag}"), col_(key), s)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def poisson_one(u: Column, kmax: int = 20) -> Column:
    """Poisson(1) count by inverting its distribution function at the uniform ``u``.

    The cumulative probabilities e^-1 * sum_{j<=k} 1/j! are computed here;
    beyond ``kmax`` the tail is below the resolution of ``u``.
    """
    import math

    term, cum, expr = math.exp(-1.0), 0.0, None
    for k in range(kmax):
        cum += term
        term /= k + 1
        expr = F.when(u < cum, F.lit(k)) if expr is None else expr.when(u < cum, F.lit(k))
    return expr.otherwise(F.lit(kmax))
