"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import CODE_KEY, FENCE_SIGMAS, KEY, NO_COST_CENTER

# Six digits yyyyMM, month 01 to 12, year 0001 or later.
_MONTH_PATTERN = r"^(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(raw: str | Column) -> Column:
    """``yyyyMM`` text to the first day of that month; NULL unless exactly six
    digits with a month from 01 to 12 (spaces, separators and long text fail;
    so does year 0000, which no calendar date has)."""
    raw = col(raw)
    return F.when(raw.rlike(_MONTH_PATTERN), F.try_to_date(raw, "yyyyMM"))


def recode_cost_center(
    entity: str | Column, profit_center: str | Column, token: str = NO_COST_CENTER
) -> Column:
    """The token when the entity equals the profit center (both non-null),
    otherwise the entity itself, so a NULL entity stays NULL."""
    entity, profit_center = col(entity), col(profit_center)
    return F.when(entity == profit_center, F.lit(token)).otherwise(entity)


def is_finite(amount: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double; false otherwise.

    Spark orders NaN above +infinity, so one comparison excludes both."""
    return F.coalesce(F.abs(col(amount)) < F.lit(float("inf")), F.lit(False))


def is_non_finite(amount: str | Column) -> Column:
    """True for NaN or an infinity; false for NULL and finite values."""
    a = col(amount)
    return F.coalesce(a.isNotNull() & ~(F.abs(a) < F.lit(float("inf"))), F.lit(False))


def all_present(columns: Iterable[str] = KEY) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_missing(columns: Iterable[str] = KEY) -> Column:
    return ~all_present(columns)


def finite_sum(amount: str | Column) -> Column:
    """Sum of the finite values; NULL when there is none."""
    a = col(amount)
    return F.sum(F.when(is_finite(a), a))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds, as a long."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def fence_stats(amount: str | Column = "amount", sigmas: int = FENCE_SIGMAS) -> list[Column]:
    """Aggregates of the outlier fence over the finite amounts: their count,
    mean and sample standard deviation of |amount|, and the fence
    ``mean + sigmas * stddev`` (NULL with fewer than two values)."""
    a = col(amount)
    mag = F.when(is_finite(a), F.abs(a))
    mean = F.avg(mag)
    sd = F.stddev_samp(mag)
    return [
        F.count(mag).alias("n"),
        mean.alias("mean_abs"),
        sd.alias("stddev_abs"),
        (mean + F.lit(sigmas) * sd).alias("fence"),
    ]


def reject_reason(fence: Column, missing_amounts: bool = False) -> Column:
    """The reason codes that apply to a staged row, joined with ``', '``:
    ``invalid_month``, ``missing_<column>`` in key order, ``non_finite`` and
    ``outlier`` (a finite |amount| above the fence), then ``missing_amount`` if
    ``missing_amounts`` asks for that rule.  Empty when none applies;
    ``concat_ws`` skips the NULLs of the rules that hold."""
    rules = [F.when(F.col("month").isNull(), F.lit("invalid_month"))]
    rules += [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in CODE_KEY]
    rules.append(F.when(is_non_finite("amount"), F.lit("non_finite")))
    rules.append(
        F.when(is_finite("amount") & (F.abs(F.col("amount")) > fence), F.lit("outlier"))
    )
    if missing_amounts:
        rules.append(F.when(F.col("amount").isNull(), F.lit("missing_amount")))
    return F.concat_ws(", ", *rules)


def key_window(key: Iterable[str] = KEY, *extra: str) -> list[Column]:
    """Partition columns for a window over ledger keys: a 64-bit hash of the
    key first, then the key itself (so equal hashes never merge two keys).
    The sort behind the window then decides almost every comparison on the
    hash alone instead of comparing eight strings."""
    key = list(key)
    return [F.xxhash64(*[F.col(c) for c in key]).alias("_key_hash"), *[F.col(c) for c in [*key, *extra]]]


def version_order() -> list[Column]:
    """Order that puts the version of a key that wins first: latest load, then
    greatest source file, amount and period type, NULLs last."""
    return [
        F.col("_ingested_at").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("period_type").desc_nulls_last(),
    ]


def same_amount(a: str | Column, b: str | Column) -> Column:
    """Equality of two amounts where two NULLs, or two NaN, count as equal.

    Spark's ``<=>`` already treats NaN as equal to NaN."""
    return col(a).eqNullSafe(col(b))


def rounded_percent(num: str | Column, den: str | Column, digits: int) -> Column:
    """``100 * num / den`` rounded half away from zero to ``digits`` decimals,
    NULL when ``den`` is zero or NULL.

    Computed in exact integer arithmetic on the two counts, so no binary
    fraction ever decides a rounding."""
    num, den = col(num).cast("long"), col(den).cast("long")
    scale = 10**digits
    twice = F.abs(num) * (200 * scale) + F.abs(den)
    steps = (twice - twice % (F.abs(den) * 2)) / (F.abs(den) * 2)
    return F.when(den != 0, F.signum(num) * F.signum(den) * steps / F.lit(float(scale)))
