"""Column-level cleaning rules used on load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical education levels of the earnings survey, in order.
EDUCATION_LEVELS = [
    "1. No Diploma",
    "2. Secondary",
    "3. Some Tertiary",
    "4. Bachelor",
    "5. Postgraduate",
]

# Democracy labels: regimes counted as democracies, and the two class labels
# in level order (the first level is the event for class metrics).
DEMOCRATIC_REGIMES = ["Full Democracy", "Flawed Democracy"]
DEMOCRACY_LEVELS = ["Democracy", "Other"]

# Continent labels in code order (code 1 is Africa ... code 5 is Oceania).
CONTINENT_LABELS = ["Africa", "Americas", "Asia", "Europe", "Oceania"]


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping names."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def democracy_label(regime: Column | str) -> Column:
    """'Democracy' for an exact democratic regime, 'Other' for any other text,
    NULL when the regime is NULL (no ``otherwise``, so NULL never becomes Other)."""
    r = F.col(regime) if isinstance(regime, str) else regime
    is_dem = r.isin(*DEMOCRATIC_REGIMES)
    return F.when(is_dem, F.lit("Democracy")).when(~is_dem, F.lit("Other"))


def canonical_education(c: Column | str) -> Column:
    """Trim, then give a known level its canonical case ('2. secondary' ->
    '2. Secondary'); anything else stays as trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    expr = None
    for level in EDUCATION_LEVELS:
        cond = F.lower(t) == F.lit(level.lower())
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(t)


def education_digit(c: Column | str) -> Column:
    """Leading digit of the trimmed education text, NULL without one."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.regexp_extract(F.trim(c), r"^([0-9])", 1)
    return F.when(d != "", d.cast("int"))


def positive_log10(c: Column | str) -> Column:
    """log10 of a positive value; NULL for NULL, NaN, zero or negative input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c > 0) & ~F.isnan(c), F.log10(c))
