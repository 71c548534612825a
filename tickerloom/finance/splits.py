"""Finding share splits and restating the prices before them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.finance.prices import price_window
from tickerloom.functions.categories import first_matching_condition
from tickerloom.tables import DAY_KEY, QUOTE_COLUMNS

# How far, in logarithms, the change in the implied share count may be from a whole ratio.
SHARE_COUNT_TOLERANCE = 0.02

# Two providers' closes and market caps disagree by a few percent on their own.
SHARE_COUNT_NOISE = 0.045

# A share count that changes by more than this factor comes from a market cap in the wrong unit.
MAX_SPLIT_RATIO = 150

# How far the price move may be from a ratio without a share count: about one day's limit move.
PRICE_TOLERANCE = 0.1

# Besides whole numbers, the ratios that a price move can tell apart.
FRACTIONAL_SPLIT_RATIOS = (4 / 3, 3 / 2, 5 / 3, 5 / 2)

# After a longer pause in trading, a price move proves nothing.
MAX_TRADING_GAP_DAYS = 10

# The rows on either side of a jump whose volumes are compared.
VOLUME_WINDOW_DAYS = 20


def with_split_ratios(price: DataFrame) -> DataFrame:
    """Add ``split_ratio``, new shares per old share, on the first day after a split.

    Where market caps exist on both sides, the ratio is the change in the share count that they
    imply, and the price must move the other way; a crash or a share issue moves only one of them.
    Otherwise the price must move overnight by a small fraction and the usual volume the other way,
    which it does not in a crash. Either way the change must last, which a bad quote does not.

    ``evidence`` is ``share_count`` or ``volume``, or ``unexplained`` for a lasting jump of that
    size which is not taken for a split, although no steady share count refutes one.
    ``price_ratio`` is the previous close over the day's.
    """

    def quote(shift: str, steps: int) -> Column:
        return F.expr(f"{shift}(_now, {steps}) IGNORE NULLS").over(price_window())

    # In logarithms, a split and a reverse split differ only in sign.
    level = F.log("close").alias("level")
    shares = (F.log("market_cap") - F.log("close")).alias("shares")
    quotes = price.withColumn(
        "_now", F.when(F.col("close") > 0, F.struct("date", level, shares))
    )
    quotes = quotes.withColumns(
        {
            "_before": quote("lag", 2),
            "_last": quote("lag", 1),
            "_next": quote("lead", 1),
            "_old_volume": _log_volume_stats(-VOLUME_WINDOW_DAYS, -1),
            "_new_volume": _log_volume_stats(1, VOLUME_WINDOW_DAYS),
        }
    )
    before, last, now, following = map(F.col, ("_before", "_last", "_now", "_next"))

    def lasts(field: str) -> Column:
        def strays(own: Column, other: Column, outer: Column) -> Column:
            return F.abs(outer[field] - own[field]) >= F.abs(
                outer[field] - other[field]
            )

        return ~(strays(now, last, following) | strays(last, now, before)).eqNullSafe(
            True
        )

    drop = last["level"] - now["level"]
    dilution = now["shares"] - last["shares"]
    counted = F.abs(dilution) < math.log(MAX_SPLIT_RATIO)
    measured = F.exp(F.abs(F.when(counted, dilution).otherwise(drop)))
    size = F.when(counted, _round_to_simple_fraction(F.col("_size"))).otherwise(
        _nearest_small_ratio(F.col("_size"))
    )
    step = F.signum(drop) * F.log("_size")

    count_changes = F.abs(dilution) > SHARE_COUNT_NOISE
    price_follows = F.abs(drop - dilution) < F.abs(drop)
    overnight = (
        F.datediff(now["date"], last["date"]) <= MAX_TRADING_GAP_DAYS
    ) & following.isNotNull()
    is_jump = overnight & (
        F.abs(drop) > math.log(min(FRACTIONAL_SPLIT_RATIOS)) - PRICE_TOLERANCE
    )
    evidence = first_matching_condition(
        {
            "share_count": counted & count_changes & price_follows & lasts("shares"),
            "volume": ~counted.eqNullSafe(True)
            & is_jump
            & (F.abs(drop - step) < PRICE_TOLERANCE)
            & _volume_shift_matches(step),
            "unexplained": is_jump & ~count_changes.eqNullSafe(False),
        }
    )
    is_split = F.col("evidence") != "unexplained"
    return (
        quotes.withColumn("_size", measured)
        .withColumn("_size", size)
        .withColumn("evidence", F.when(lasts("level"), evidence))
        .select(
            *price.columns,
            F.when(is_split, F.pow("_size", F.signum(drop))).alias("split_ratio"),
            "evidence",
            F.exp(drop).alias("price_ratio"),
        )
    )


def _round_to_simple_fraction(ratio: Column) -> Column:
    """The simplest fraction that a measured ratio rounds to, or else the ratio itself."""
    fractions = ((F.rint(ratio * below) / below, below) for below in range(1, 11))
    close_enough = (
        F.when(
            F.abs(F.log(fraction / ratio)) < SHARE_COUNT_TOLERANCE / below**2, fraction
        )
        for fraction, below in fractions
    )
    return F.coalesce(*close_enough, ratio)


def _nearest_small_ratio(ratio: Column) -> Column:
    choices = [
        F.greatest(F.rint(ratio), F.lit(2.0)),
        *map(F.lit, FRACTIONAL_SPLIT_RATIOS),
    ]
    misses = (
        F.struct(F.abs(F.log(x / ratio)).alias("miss"), x.alias("ratio"))
        for x in choices
    )
    return F.least(*misses)["ratio"]


def _log_volume_stats(first: int, last: int) -> Column:
    """The ``mean`` logarithm of the volumes in these rows, and its squared standard ``error``."""
    rows = price_window().rowsBetween(first, last)
    volume = F.log("volume")
    error = F.zeroifnull(
        F.try_divide(F.var_samp(volume).over(rows), F.count(volume).over(rows))
    )
    return F.struct(F.avg(volume).over(rows).alias("mean"), error.alias("error"))


def _volume_shift_matches(step: Column) -> Column:
    """Whether the usual volume changes beyond its noise, and by about this logarithm."""
    old = F.col("_old_volume")
    new = F.col("_new_volume")
    change = (new["mean"] - old["mean"]) * F.signum(step)
    noise = 2 * F.sqrt(old["error"] + new["error"])
    return change.between(
        F.greatest(F.abs(step) / 2, noise), F.abs(step) * 3 / 2 + noise
    )


def cumulative_split_factor() -> Column:
    """The product of the company's ``split_ratio`` after the current day; 1 without any."""
    # Newest first, so that the later rows form a growing frame, which costs one step per row.
    later_rows = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.product("split_ratio").over(later_rows), F.lit(1.0))


def adjust_for_splits(price: DataFrame) -> DataFrame:
    """Restate every row in the company's latest shares. Market cap and traded value do not change.

    ``adjustment_factor`` is the product of all later split ratios. Prices are divided by it and
    volumes multiplied.
    """
    factor = F.col("adjustment_factor")
    return (
        with_split_ratios(price)
        .withColumn("adjustment_factor", cumulative_split_factor())
        .select(
            *DAY_KEY,
            *(F.try_divide(name, factor).alias(name) for name in QUOTE_COLUMNS),
            F.rint(F.col("volume") * factor).try_cast("bigint").alias("volume"),
            "market_cap",
            F.col("close").alias("unadjusted_close"),
            "split_ratio",
            factor,
        )
    )
