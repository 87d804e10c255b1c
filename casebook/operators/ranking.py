"""Exact positions in a global sort order, without one-partition windows.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here rows are range-partitioned on the full sort key (ties split by
the key columns, so a heavily repeated score still spreads over tasks),
sorted inside each partition, and numbered locally. A small table of
per-partition counts, at most ``partitions x groups`` rows, gives each
partition its offset. The result is the same as ``row_number() - 1`` over
the whole order, and the work grows linearly with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir

_PID = "_rk_pid"
_LOCAL = "_rk_local"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key against a broadcast one-row table: each
    row meets exactly one partner.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order`` inside its ``within`` group.

    ``order`` must make rows unique (end it with a key column) for the result
    to be deterministic. ``within`` columns must have few distinct values
    (classes, labels): the offset table is partitions x groups rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in within] + [_as_col(c) for c in order]
    ranged = df.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols)
    pid = F.spark_partition_id()
    # The partition bounds come from a sample of the input, which need not be
    # the same on a second evaluation of a shuffled input. Writing the numbered
    # rows once fixes them for both uses below and cuts the lineage.
    tagged = (
        ranged.withColumn(_PID, pid)
        .withColumn(
            _LOCAL, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        )
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID, *within).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min(_LOCAL).alias("_rk_first")
    )
    before = Window.partitionBy(*within).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PID).alias("_rk_opid"),
        *[F.col(c).alias(f"_rk_w_{c}") for c in within],
        "_rk_first",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_offset"),
    )
    cond = F.col(_PID) == F.col("_rk_opid")
    for c in within:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rk_w_{c}"))
    # At most partitions x groups rows, so broadcasting it is bounded.
    joined = tagged.join(F.broadcast(offsets), cond)
    return joined.withColumn(
        name, (F.col("_rk_offset") + F.col(_LOCAL) - F.col("_rk_first")).cast("long")
    ).drop(_PID, _LOCAL, "_rk_first", "_rk_offset", "_rk_opid", *[f"_rk_w_{c}" for c in within])


def exact_split(
    df: DataFrame,
    score: Column,
    key: str,
    share: float,
    within: Sequence[str] = (),
    rounding: str = "floor",
    first: str = "train",
    rest: str = "test",
    name: str = "subset",
) -> DataFrame:
    """Label the ``share`` of rows with the smallest ``score`` (ties by ``key``).

    The count is exact: ``floor(share*n)`` or, with ``rounding='half_even'``,
    ``round(share*n)`` with halves to even, per ``within`` group.
    """
    # Only class, score and key are sorted and written. Where each class's split
    # ends is then known, and the rows are labelled where they are read.
    scored = df.select(*within, score.alias("_sp_u"), F.col(key).alias("_sp_key"))
    positioned = with_positions(scored, ["_sp_u", "_sp_key"], within, "_sp_pos")
    sizes = scored.groupBy(*[F.col(c).alias(f"_sp_{i}") for i, c in enumerate(within)]).agg(F.count(F.lit(1)).alias("_sp_n"))
    target = F.col("_sp_n").cast("double") * F.lit(share)
    if rounding == "floor":
        keep = F.floor(target + F.lit(1e-9))
    elif rounding == "half_even":
        keep = F.bround(target, 0)
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    sizes = sizes.withColumn("_sp_last", keep.cast("long") - 1)

    def same_group() -> Column:
        same = F.lit(True)
        for i, c in enumerate(within):
            same = same & F.col(c).eqNullSafe(F.col(f"_sp_{i}"))
        return same

    # One row for each class, here and below.
    ends = positioned.join(F.broadcast(sizes), same_group() & (F.col("_sp_pos") == F.col("_sp_last")))
    ends = ends.select(*[f"_sp_{i}" for i in range(len(within))], F.struct("_sp_u", "_sp_key").alias("_sp_end"))
    here = F.struct(score.alias("_sp_u"), F.col(key).alias("_sp_key"))
    labelled = df.withColumn("_sp_here", here).join(F.broadcast(ends), same_group(), "left")
    inside = F.coalesce(F.col("_sp_here") <= F.col("_sp_end"), F.lit(False))
    return labelled.withColumn(name, F.when(inside, F.lit(first)).otherwise(F.lit(rest))).select(*df.columns, name)


def deciles(
    df: DataFrame,
    order: Sequence[Column | str],
    buckets: int = 10,
    name: str = "decile",
) -> DataFrame:
    """Bucket ``floor(buckets * i / n) + 1`` for the row at position ``i`` of ``order``."""
    positioned = with_positions(df, order, (), "_dc_pos")
    total = df.agg(F.count(F.lit(1)).alias("_dc_n"))
    return (
        attach_scalars(positioned, total)
        .withColumn(
            name,
            (F.floor(F.col("_dc_pos") * F.lit(buckets) / F.col("_dc_n")) + 1).cast("int"),
        )
        .drop("_dc_pos", "_dc_n")
    )


def with_next(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the following row in ``order`` inside ``group``.

    The same as ``lead(c).over(partitionBy(group).orderBy(order))``, but a
    group holding a large share of the rows is not pulled into one task:
    rows get global positions and each row meets its successor through an
    equi-join on a unique position.
    """
    positioned = with_positions(df, [*[F.col(g) for g in group], *order], (), "_nx_pos")
    successor = positioned.select(
        (F.col("_nx_pos") - 1).alias("_nx_pos"),
        *[F.col(g).alias(f"_nx_g_{g}") for g in group],
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    joined = positioned.join(successor, "_nx_pos", "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_nx_g_{g}"))
    for c in columns:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    return joined.drop("_nx_pos", *[f"_nx_g_{g}" for g in group])


def cumulative_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    columns: Sequence[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``columns`` along a global ``order`` (inclusive of the row).

    Rows are range-partitioned on ``order`` (which should be unique), summed
    inside each partition, and shifted by the totals of earlier partitions: a
    small table of one row per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_as_col(c) for c in order]
    tagged = (
        df.repartitionByRange(n_parts, *sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy(_PID).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.select(
        "*", *[F.sum(F.col(c)).over(inside).alias(f"_cs_{c}") for c in columns]
    )
    totals = tagged.groupBy(_PID).agg(*[F.sum(F.col(c)).alias(f"_tot_{c}") for c in columns])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
    )
    # One row per partition.
    joined = local.join(F.broadcast(offsets), _PID)
    for c in columns:
        joined = joined.withColumn(f"{prefix}{c}", F.col(f"_cs_{c}") + F.col(f"_off_{c}"))
    return joined.drop(_PID, *[f"_cs_{c}" for c in columns], *[f"_off_{c}" for c in columns])
