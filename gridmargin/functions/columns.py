"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.  They settle once the
numeric and text details that change compliance figures:

* NaN is treated as missing (``NULL``), because Spark orders NaN above every
  number and would otherwise count ``NaN >= 0.7`` as compliant.
* Division never raises: ``x / 0`` is a signed infinity and ``0 / 0`` is
  ``NULL``, which is what a floating-point analysis expects.
* Zone codes are trimmed of Unicode white space (tab and no-break space
  included), which Spark's ``trim`` does not do.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits, optional dot with digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Accepted timestamp layouts. Text without an offset is read as UTC (the
# session time zone is pinned to UTC by every job); an offset is converted.
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd'T'HH:mm[XXX]",
)

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail before planning when required columns are absent, naming all of them."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"Missing required {what} columns: {missing}")


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so it can never compare as compliant or binding."""
    return F.nanvl(col_of(c).cast("double"), F.lit(None).cast("double"))


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(col_of(c).cast("string"), F.lit(UNICODE_WHITE_SPACE))


def coerce_number(c: str | Column) -> Column:
    """Any value to double; text must look like a plain decimal number.

    Spark would accept ``1d`` when casting; only the plain pattern is
    allowed here, after trimming white space.  NaN becomes NULL.
    """
    as_text = strip_space(c)
    parsed = F.when(as_text.rlike(NUMBER_PATTERN), as_text.try_cast("double"))
    return nan_to_null(parsed)


def decimal_comma_number(c: str | Column) -> Column:
    """Price text with a decimal comma or dot to double.

    Every comma becomes a dot first, so a thousands separator such as
    ``1.520,00`` turns into ``1.520.00`` and is rejected.
    """
    return coerce_number(F.translate(col_of(c), ",", "."))


def coerce_timestamp(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Text to a UTC timestamp using the first layout that fits; NULL otherwise."""
    text = strip_space(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def trim_zone(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; an empty result is NULL."""
    return F.nullif(strip_space(c), F.lit(""))


def zone_from_name(c: str | Column, zones: Sequence[str] = ("DK1", "DK2")) -> Column:
    """First whole-word zone code in a constraint name, else NULL.

    Letters of any script, digits and underscore are word characters, so
    ``DK1_GB_EXP`` and ``DK1Ø`` hold no zone.
    """
    alternatives = "|".join(zones)
    pattern = rf"(?U)(?<![\w])({alternatives})(?![\w])"
    return F.nullif(F.regexp_extract(col_of(c), pattern, 1), F.lit(""))


def null_as_zero(c: str | Column) -> Column:
    """NULL or NaN as 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Floating division: ``x/0`` is signed infinity by the sign of x, ``0/0`` and NaN are NULL."""
    # Spark orders NaN above every number (NaN > 0 is true), so NaN operands
    # are made NULL before the sign test.
    a, b = nan_to_null(a), nan_to_null(b)
    by_zero = (
        F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF))
    )
    return nan_to_null(F.when(b == 0, by_zero).otherwise(a / b))


def margin_ratio(ram: str | Column = "ram", aac: str | Column = "aac",
                 fmax: str | Column = "fmax", extra: str | Column | None = None) -> Column:
    """MACZT ratio ``(ram + aac [+ extra]) / fmax``; any missing or NaN operand gives NULL.

    A NaN operand makes the sum NaN, which ``safe_divide`` turns into NULL
    before dividing, so the operands need no guard of their own.
    """
    total = col_of(ram) + col_of(aac)
    if extra is not None:
        total = total + col_of(extra)
    return safe_divide(total, fmax)


# MACZT bands of the band report: left-closed edges and their labels.
DEFAULT_BAND_EDGES = (float("-inf"), 0.2, 0.5, 0.7, float("inf"))
DEFAULT_BAND_LABELS = ("MACZT < 20%", "20% ≤ MACZT < 50%", "50% ≤ MACZT < 70%", "MACZT ≥ 70%")


def band_index(c: str | Column, edges: Sequence[float] = DEFAULT_BAND_EDGES) -> Column:
    """0-based index of the left-closed band ``[edges[i], edges[i+1])``; NULL outside all bands."""
    c = col_of(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (c >= F.lit(float(edges[i]))) & (c < F.lit(float(edges[i + 1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def zone_list(zones: str | Sequence[str] | None) -> list[str] | None:
    """Zones given as a list or as a comma-separated string, each trimmed."""
    if zones is None:
        return None
    if isinstance(zones, str):
        zones = zones.split(",")
    return [z.strip() for z in zones if z.strip()]
