"""Scalar expressions. All but the spelling key are built from Spark's own
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_capita(total: Column | str, population: Column | str) -> Column:
    """``total / population`` as an unrounded double; NULL when either side is
    NULL or the population is 0 (instead of an error under ANSI mode)."""
    return F.try_divide(_col(total).cast("double"), _col(population).cast("double"))


def linear_radius(value: Column | str, factor: float) -> Column:
    """A circle radius proportional to ``value``: the double product."""
    return _col(value).cast("double") * F.lit(float(factor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Integer division rounding towards negative infinity, exact for any
    BIGINT (``-1 // 50 == -1``)."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    v = _col(value)
    whole = F.call_function("div", v, F.lit(divisor))
    return F.when((v < 0) & (v % divisor != 0), whole - 1).otherwise(whole)


def stepped_radius(value: Column | str, bucket: int = 50, step: int = 45) -> Column:
    """``step`` times the number of whole ``bucket``s in ``value`` (floor
    division), as a double; values under one bucket give 0."""
    return (floor_div(value, bucket) * F.lit(step)).cast("double")


def fixed_decimals(value: Column | str, digits: int = 6) -> Column:
    """``value`` rounded half away from zero and written with exactly ``digits``
    decimals, never in exponent notation (1/128 gives ``0.007813``)."""
    return _col(value).cast(f"decimal(38,{digits})").cast("string")


def marker_label(*parts: Column | str, sep: str, suffix: str = "") -> Column:
    """The parts joined by ``sep`` plus ``suffix``; a NULL part leaves its
    place empty rather than voiding the label."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.concat(F.concat_ws(sep, *texts), F.lit(suffix))


def _composition_udf():
    """Unicode canonical composition as an Arrow-batched UDF.

    The function is defined inside this factory so it is shipped to the
    Python workers by value. The UDF is marked nondeterministic so the
    optimizer never infers or moves a predicate that contains it: the key
    must stay on the distinct values it is applied to, not be pushed through
    a join onto raw rows.
    """

    def compose(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))

    return F.pandas_udf(compose, T.StringType()).asNondeterministic()


_nfc = _composition_udf()


def spelling_key(value: Column | str, fold: str = "upper") -> Column:
    """A comparison key that ignores spelling noise: Unicode canonical
    composition (NFC, so ``E`` + combining acute equals ``É``), leading and
    trailing spaces, runs of inner white space and letter case.

    Composition has no Spark built-in, so it runs as an Arrow-batched pandas
    UDF; apply the key to distinct values (after aggregation), not to raw rows.
    """
    spaced = F.trim(F.regexp_replace(_nfc(_col(value)), r"\s+", " "))
    return F.upper(spaced) if fold == "upper" else F.lower(spaced)
