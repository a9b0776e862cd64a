"""Summary statistics as distributed aggregations.

``describe`` reproduces a frame ``describe()``: count, mean, sample standard
deviation, min, quartiles and max. Spark's exact ``percentile`` keeps every
distinct value of a group in one aggregation buffer, which does not scale; the
exact quantiles here instead use a quantile sketch to find, per quantile, a
narrow value window that must contain the answer, and only rank the distinct
values inside that window. Every pass is a partial-then-final aggregation, so
a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions.fields import round_half_even

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")

# Sketch accuracy for locating exact quantiles: the rank error is n / accuracy.
SKETCH_ACCURACY = 10_000
# Groups of up to this many times the accuracy are ranked whole. Above it, asking the
# sketch for q -/+ 3/accuracy leaves at least 2n/accuracy >= 20 ranks of slack beyond
# the sketch's own error, more than the two ranks by which the interpolation points
# floor(q(n-1)) and floor(q(n-1)) + 1 can sit from q*n, so the window must hold them.
SMALL_GROUP_FACTOR = 10


def _sketch_aggregates(value: str, probs: list[float], accuracy: int) -> list[Column]:
    """One pass: count, min, max, mean, sample std and sketch bounds around each quantile."""
    margin = 3.0 / accuracy
    lo_ps = [max(0.0, p - margin) for p in probs]
    hi_ps = [min(1.0, p + margin) for p in probs]
    return [
        F.count(value).alias("_n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_std"),
        F.percentile_approx(value, lo_ps + hi_ps, accuracy).alias("_bounds"),
    ]


def _computed(stats: DataFrame) -> DataFrame:
    """The few rows of ``stats`` as a local table, so that its two uses cost one pass over the values."""
    return stats.sparkSession.createDataFrame(stats.collect(), stats.schema)


def _windows(stat, probs: list[float], accuracy: int) -> list[tuple[Column, Column]]:
    """(lo, hi) value window per quantile; the whole range for groups small enough to rank whole."""
    small = stat("_n") <= SMALL_GROUP_FACTOR * accuracy
    return [
        (
            F.when(small, stat("_min")).otherwise(stat("_bounds")[i]),
            F.when(small, stat("_max")).otherwise(stat("_bounds")[len(probs) + i]),
        )
        for i in range(len(probs))
    ]


def _rank_in_windows(rows: DataFrame, keys: list[str], value: str, n: Column, windows, probs: list[float]) -> DataFrame:
    """(keys..., quantile_index, quantile) from the values inside each quantile's window.

    Each value counts as "below" a window, falls inside it, or is dropped; only
    distinct in-window values (with counts) and one below-count per task reach
    the ranking window.
    """
    v = F.col(value)
    slots = F.array(*[
        F.when(
            v <= hi,
            F.struct(
                F.lit(i).alias("qi"),
                F.lit(p).alias("p"),
                (v < lo).alias("below"),
                F.when(v >= lo, v).alias("v"),
            ),
        )
        for i, ((lo, hi), p) in enumerate(zip(windows, probs))
    ])
    placed = rows.select(*keys, n.alias("_n"), F.explode(F.array_compact(slots)).alias("w")).select(
        *keys, "_n", "w.qi", "w.p", "w.below", "w.v"
    )
    counted = placed.groupBy(*keys, "_n", "qi", "p", "below", "v").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys, "qi").orderBy(F.col("below").desc(), F.col("v").asc())
    ranked = counted.withColumn("_end", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))
    pos = F.col("p") * (F.col("_n") - 1)
    t0 = F.floor(pos)
    t1 = F.least(t0 + 1, F.col("_n") - 1)
    picked = (
        ranked.where(~F.col("below"))
        .withColumn("_pos", pos)
        .groupBy(*keys, "qi")
        .agg(
            F.max(F.when((F.col("_start") <= t0) & (t0 < F.col("_end")), F.col("v"))).alias("_v0"),
            F.max(F.when((F.col("_start") <= t1) & (t1 < F.col("_end")), F.col("v"))).alias("_v1"),
            F.max(F.col("_pos") - t0).alias("_frac"),
        )
    )
    quantile = F.when(F.col("_frac") == 0, F.col("_v0")).otherwise(
        F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))
    )
    return picked.select(*keys, F.col("qi").alias("quantile_index"), quantile.alias("quantile"))


def _moments_of(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.select(
        *keys,
        F.col("_n").cast("double").alias("count"),
        F.col("_mean").alias("mean"),
        F.col("_std").alias("std"),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
    )


def exact_quantiles(
    values: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float] = QUARTILES,
    accuracy: int = SKETCH_ACCURACY,
    with_moments: bool = False,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Exact quantiles per key: (key, quantile_index, quantile).

    Quantile q is the value at position q * (n - 1) of the ascending non-null
    values (0-based), interpolating linearly between neighbours.
    ``values`` must hold no null in ``value``; the number of keys must be small, since
    their statistics, one row per key, are computed at once and broadcast. With
    ``with_moments`` the sketch pass also yields count, mean, sample std, min and
    max per key, returned as (quantiles, moments), sharing that one pass.
    """
    probs = [float(p) for p in probs]
    stats = _computed(values.groupBy(key).agg(*_sketch_aggregates(value, probs, accuracy)))
    bounds = stats.select(key, "_n", *[
        c for i, (lo, hi) in enumerate(_windows(F.col, probs, accuracy))
        for c in (lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"))
    ])
    rows = values.select(key, value).join(F.broadcast(bounds), key)
    windows = [(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i in range(len(probs))]
    quantiles = _rank_in_windows(rows, [key], value, F.col("_n"), windows, probs)
    return (quantiles, _moments_of(stats, [key])) if with_moments else quantiles


def exact_quantiles_global(
    values: DataFrame,
    value: str,
    probs: Sequence[float] = QUARTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> tuple[DataFrame, DataFrame]:
    """Exact quantiles of one whole column: ((quantile_index, quantile), one-row moments).

    The one-row statistics are computed at once and reach the ranking pass as a scalar
    subquery, so no join is needed. The moments row has count 0 and nulls when there are no values.
    """
    probs = [float(p) for p in probs]
    stats = _computed(values.agg(*_sketch_aggregates(value, probs, accuracy)))
    packed = stats.select(F.struct(*stats.columns)).scalar()

    def stat(name: str) -> Column:
        return packed.getField(name)

    quantiles = _rank_in_windows(
        values.select(value), [], value, stat("_n"), _windows(stat, probs, accuracy), probs
    )
    return quantiles, _moments_of(stats, [])


def describe(
    long_values: DataFrame,
    keys: DataFrame,
    key: str,
    value: str = "value",
    exact: bool = True,
    accuracy: int | None = None,
    digits: int | None = None,
) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max per key, as (key, statistic, value) rows.

    ``long_values`` holds (key, value) pairs; nulls are skipped. ``keys`` lists every
    key to report (a small, local frame), so a key with no values still gets
    count 0 and null statistics. ``exact=False`` uses the quantile sketch directly
    (rank error n / accuracy). ``digits`` rounds every statistic half to even.
    """
    vals = long_values.select(key, F.col(value).cast("double").alias("_value")).where(
        F.col("_value").isNotNull()
    )
    if exact:
        quantiles, moments = exact_quantiles(
            vals, key, "_value", QUARTILES, accuracy or SKETCH_ACCURACY, with_moments=True
        )
    else:
        one_pass = vals.groupBy(key).agg(
            F.count("_value").cast("double").alias("count"),
            F.avg("_value").alias("mean"),
            F.stddev_samp("_value").alias("std"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
            F.percentile_approx("_value", list(QUARTILES), accuracy or 1_000).alias("_q"),
        )
        moments = one_pass.drop("_q")
        quantiles = one_pass.select(key, F.posexplode("_q").alias("quantile_index", "quantile"))
    key_list = keys.select(key)
    moment_rows = (
        key_list.join(F.broadcast(moments), key, "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0.0)))
        .unpivot(key, ["count", "mean", "std", "min", "max"], "statistic", "value")
    )
    names = F.array(*[F.lit(n) for n in ("25%", "50%", "75%")])
    slots = key_list.select(key, F.posexplode(names).alias("quantile_index", "statistic"))
    quantile_rows = slots.join(quantiles, [key, "quantile_index"], "left").select(
        key, "statistic", F.col("quantile").alias("value")
    )
    stat = F.col("value")
    if digits is not None:
        stat = round_half_even(stat, digits)
    return moment_rows.unionByName(quantile_rows).select(key, "statistic", stat.alias("value"))


def describe_columns(
    df: DataFrame, columns: Sequence[str], key: str = "column", **kwargs
) -> DataFrame:
    """``describe`` of several numeric columns of one table, one key per column."""
    spark = df.sparkSession
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias("value"))
                for c in columns
            ])
        ).alias("_kv")
    ).select(f"_kv.{key}", "_kv.value")
    keys = spark.createDataFrame([(c,) for c in columns], f"{key} string")
    return describe(stacked, keys, key, "value", **kwargs)


def moments(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """mean_<c>, variance_<c> (sample) and numNulls_<c> aggregate expressions."""
    out = []
    for c in columns:
        out += [
            F.avg(c).alias(f"mean_{c}"),
            F.var_samp(c).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    return out


def missing_percent(df: DataFrame, table_name: str, nan_is_missing: bool = True) -> DataFrame:
    """(table_name, column_name, percent_missing) for every column, in one pass.

    Missing means null, or NaN in a floating-point column; percentages are
    rounded to 2 decimals, halves to even, and null for an empty table.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if nan_is_missing and field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"_m{i}"))
        names.append(field.name)
    counts = df.agg(*exprs)
    long = counts.select(
        "_rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                for i, name in enumerate(names)
            ])
        ).alias("_m"),
    )
    pct = round_half_even(F.try_divide(F.col("_m.missing") * 100.0, F.col("_rows")), 2)
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("_m.column_name").alias("column_name"),
        pct.alias("percent_missing"),
    )


def grouped_pearson(groups: DataFrame, n: str, mean_x: str, m2_x: str, y: str, range_x: tuple[str, str] | None = None) -> DataFrame:
    """Pearson correlation of (x, y) pairs given per-group summaries, where y is constant per group.

    Each group holds ``n`` pairs with x-mean ``mean_x``, x sum of squared deviations
    ``m2_x`` and a single y. Combining group moments (Chan et al.) is numerically
    stable and lets the caller aggregate before joining, so hot groups never skew a
    join. ``range_x`` names each group's smallest and largest x; with it, a constant x is told by
    its values, which rounding in means cannot blur. Returns one row: pairs, correlation (null
    when undefined).
    """
    totals = groups.agg(
        F.sum(n).alias("_N"),
        F.try_divide(F.sum(F.col(n) * F.col(mean_x)), F.sum(n)).alias("_mx"),
        F.try_divide(F.sum(F.col(n) * F.col(y)), F.sum(n)).alias("_my"),
    )
    means = totals.select(F.struct("_mx", "_my")).scalar()
    mx = means.getField("_mx")
    my = means.getField("_my")
    dx = F.col(mean_x) - mx
    dy = F.col(y) - my
    varies = F.min(range_x[0]) < F.max(range_x[1]) if range_x else (F.max(m2_x) > 0) | (F.min(mean_x) < F.max(mean_x))
    sums = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("pairs"),
        F.sum(F.col(n) * dx * dy).alias("_cxy"),
        F.sum(F.col(m2_x) + F.col(n) * dx * dx).alias("_vx"),
        F.sum(F.col(n) * dy * dy).alias("_vy"),
        # rounding can leave a constant side with a tiny spread, so compare the values themselves
        varies.alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    corr = F.when(
        (F.col("pairs") >= 2) & F.col("_x_varies") & F.col("_y_varies") & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")),
    )
    return sums.select("pairs", corr.alias("correlation"))
