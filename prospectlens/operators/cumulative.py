"""Exact cumulative counts and global positions, without moving a whole table into one task.

A bare ``cume_dist()`` or ``row_number()`` over an unpartitioned window sends every row to a single task.
Here the work is spread like a distributed sort:

1. Fold rows into one row per distinct (group, value) with their weights (partial aggregation, so a value
   held by a third of all rows ships one row per task).
2. Range-partition the distinct values (Spark samples bounds as for a sort) and pin the partition of each
   value with a reliable checkpoint, so that a retried task sees the same assignment.
3. Take running sums inside each range partition.
4. Add the totals of all earlier partitions of the same group: a table of at most partitions x groups rows.

The result is exact; the sampling only affects balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.session import reliable_checkpoint

# Largest count expanded into positions by one generated array; bigger groups of identical rows are
# expanded in chunks of this size, spread over tasks.
POSITION_CHUNK = 1 << 16


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cumulative_counts(
    values: DataFrame,
    value: str,
    weights: Sequence[str] = (),
    groups: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct non-NULL (groups, value) with, for each weight column w (or a count of rows
    when none is given, named ``n``): ``w`` = sum at that value, ``w_cum`` = sum over values <= it within
    the group, ``w_total`` = sum over the group.
    """
    groups = list(groups)
    src = values.where(F.col(value).isNotNull())
    if not weights:
        src = src.withColumn("n", F.lit(1).cast("long"))
        weights = ["n"]
    weights = list(weights)
    folded = src.groupBy(*groups, value).agg(*[F.sum(w).alias(w) for w in weights])
    ranged = folded.repartitionByRange(_partitions(values), *[F.col(g) for g in groups], F.col(value))
    ranged = reliable_checkpoint(ranged.withColumn("_part", F.spark_partition_id()))

    inside = Window.partitionBy("_part", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(w).over(inside).alias(f"_local_{w}") for w in weights])

    part_totals = ranged.groupBy("_part", *groups).agg(*[F.sum(w).alias(f"_pt_{w}") for w in weights])
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = part_totals.select(
        F.col("_part").alias("_of"),
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)],
        *[F.coalesce(F.sum(f"_pt_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_pt_{w}").over(whole).alias(f"{w}_total") for w in weights],
    )
    same = F.col("_part") == F.col("_of")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group{i}"))
    out = local.join(offsets, same)
    return out.select(
        *groups,
        value,
        *[F.col(w) for w in weights],
        *[(F.col(f"_off_{w}") + F.col(f"_local_{w}")).alias(f"{w}_cum") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )


def share_at_or_below(cum: Column, total: Column) -> Column:
    """100 x share of the population at or below a value, as (100 x cum) / total.

    100 x cum is exact in a double, so the single division gives the correctly rounded share.
    """
    return F.when(total > 0, cum.cast("double") * 100.0 / total.cast("double"))


def _attach(rows: DataFrame, shares: DataFrame, value: str, groups: Sequence[str], out: str) -> DataFrame:
    """Left-join each row to the cumulative share of its (group, value) in ``shares``.

    No task of the join gets all rows of a value that many rows share, or all those without one. ``shares`` says how
    many rows have each value (``_held``) and how many its group has (``_all``). A value that holds more than a
    partition's part of its group is sent to all tasks; a group has fewer of those than there are partitions. Rows
    without a value need no join.
    """
    common = F.col("_held") * _partitions(rows) > F.col("_all")
    few = F.broadcast(shares.where(common))

    def linked(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        cond = F.col(f"_l.{value}") == F.col("_r._v")
        for g in groups:
            cond = cond & F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}"))
        return left.alias("_l").join(right.alias("_r"), cond, how)

    kept = [F.col(f"_l.{c}").alias(c) for c in rows.columns]
    present = rows.where(F.col(value).isNotNull())
    missing = rows.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("double"))
    shared = linked(present, few, "inner").select(*kept, F.col(f"_r.{out}").alias(out))
    others = linked(present, few, "left_anti").select(*rows.columns)
    others = linked(others, shares.where(~common), "left").select(*kept, F.col(f"_r.{out}").alias(out))
    return shared.unionByName(others).unionByName(missing)


def percentile_of_rows(rows: DataFrame, value: str, groups: Sequence[str] = (), out: str = "percentile") -> DataFrame:
    """Each row plus the share (x 100) of rows in its group whose value is non-NULL and <= its own.

    Ties and the row itself count; a NULL value gives a NULL percentile and stays out of every count.
    """
    groups = list(groups)
    cum = cumulative_counts(rows.select(*groups, value), value, groups=groups)
    share = share_at_or_below(F.col("n_cum"), F.col("n_total")).alias(out)
    shares = cum.select(*groups, F.col(value).alias("_v"), share, F.col("n").alias("_held"), F.col("n_total").alias("_all"))
    return _attach(rows, shares, value, groups, out)


def percentile_of_probes(
    population: DataFrame,
    probes: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    out: str = "percentile",
) -> DataFrame:
    """Each probe row plus the share (x 100) of the population in its group with value <= the probe's.

    Probes enter the cumulative counts with weight 0, so they never join the population; a probe below
    the population minimum gets 0 and a NULL probe value gets NULL.
    """
    groups = list(groups)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    pop = population.select(*groups, value, one.alias("_w"), none.alias("_p"))
    prb = probes.select(*groups, value, none.alias("_w"), one.alias("_p"))
    cum = cumulative_counts(pop.unionByName(prb), value, weights=["_w", "_p"], groups=groups)
    share = share_at_or_below(F.col("_w_cum"), F.col("_w_total")).alias(out)
    shares = cum.select(*groups, F.col(value).alias("_v"), share, F.col("_p").alias("_held"), F.col("_p_total").alias("_all"))
    return _attach(probes, shares, value, groups, out)


def order_statistics(cum: DataFrame, targets: DataFrame, value: str, groups: Sequence[str], rank: str = "rank") -> DataFrame:
    """The value at each 1-based ``rank`` of ``targets`` within its group, from ``cumulative_counts`` output.

    A distinct value with count c and cumulative count C holds ranks C - c + 1 .. C. ``targets`` is small, a few
    ranks for each of a few groups, so it is sent to the values: no task gets all values of a group.
    """
    cond = (F.col("_t." + rank) > F.col("_c.n_cum") - F.col("_c.n")) & (F.col("_t." + rank) <= F.col("_c.n_cum"))
    for g in groups:
        cond = cond & (F.col(f"_t.{g}") == F.col(f"_c.{g}"))
    j = F.broadcast(targets).alias("_t").join(cum.alias("_c"), cond, "inner")
    return j.select(*[F.col(f"_t.{c}") for c in targets.columns], F.col(f"_c.{value}").alias("rank_value"))


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """``df`` plus 1-based positions in ``order`` over the whole table, without a single-task window.

    Identical rows are folded first, so no range partition can be swamped by copies of one row; the copies
    get consecutive positions when expanded again.
    """
    cols = df.columns
    keyed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ranged = keyed.repartitionByRange(_partitions(df), *order).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_pt"))
    # At most one row per range partition, so this small window is bounded by the partition count.
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_pt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    placed = local.join(offsets, "_part").withColumn("_start", F.col("_off") + F.col("_before") + 1)
    single = placed.where(F.col("_n") == 1).select(*cols, F.col("_start").alias(out))
    many = placed.where(F.col("_n") > 1)
    chunks = many.select(
        *cols,
        "_start",
        "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / POSITION_CHUNK).cast("long"))).alias("_chunk"),
    ).repartition("_start", "_chunk")
    lo = F.col("_start") + F.col("_chunk") * POSITION_CHUNK
    hi = F.least(lo + POSITION_CHUNK - 1, F.col("_start") + F.col("_n") - 1)
    expanded = chunks.select(*cols, F.explode(F.sequence(lo, hi)).alias(out))
    return single.unionByName(expanded)
