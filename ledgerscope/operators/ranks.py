"""Global positions, chronological splits and rolling windows without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task. The helpers here get the
same answers with a range-partitioned sort: the sorted rows are checkpointed (so that both passes see the
same partitions, also after a lost executor), each partition counts its rows per group, the small table
of counts (one row per partition and group) becomes offsets, and each row's position is its offset plus
its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def global_row_number(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                      name: str = "row_number", count_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order within ``group_by``.

    ``order_by`` must make the order total inside a group (end it with a unique key). ``group_by`` is
    meant for a handful of groups (for example one per measure); the offset table broadcast to the rows
    has at most (partitions + groups) rows. ``count_name`` adds the group's row count as well.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_by = list(group_by)
    ordered = df.orderBy(*_cols(group_by), *_cols(order_by)).checkpoint(eager=True)
    ids = (ordered.withColumn("_mid", F.monotonically_increasing_id())
           .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
           .withColumn("_loc", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)))
    stats = ids.groupBy("_pid", *group_by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if count_name:
        stats = stats.withColumn(count_name, F.sum("_cnt").over(Window.partitionBy(*group_by)))
    stats = stats.drop("_cnt")
    cond = ids["_pid"] == stats["_pid"]
    for g in group_by:
        cond = cond & ids[g].eqNullSafe(stats[g])
    extra = [stats[count_name]] if count_name else []
    joined = ids.join(F.broadcast(stats), cond).select(
        ids["*"], stats["_off"], stats["_first"], *extra)
    return (joined.withColumn(name, F.col("_off") + F.col("_loc") - F.col("_first") + 1)
            .drop("_mid", "_pid", "_loc", "_off", "_first"))


def slices_in_order(df: DataFrame, order_by: Sequence[str], ends: Callable[[Column], Column], name: str,
                    group_by: Sequence[str] = (), coarse: Column | None = None) -> DataFrame:
    """Tag each row with its slice 1, 2, ... in ``order_by`` order within ``group_by``; adds the row count ``n``.

    ``ends`` gives, from ``n``, the array of positions at which each slice but the last ends. ``coarse`` never
    falls as the order rises and has few values, such as the day of a time: rows are counted by it, and only
    those whose ``coarse`` value holds an end are sorted. Without it all rows are. ``df`` is read three times;
    ``order_by`` must make the order total. Nulls come first.
    """
    group_by = list(group_by)
    rows = df.withColumn("_coarse", F.lit(0) if coarse is None else coarse)
    upto = Window.partitionBy(*group_by).orderBy("_coarse").rowsBetween(Window.unboundedPreceding, 0)
    counts = materialize(rows.groupBy(*group_by, "_coarse").agg(F.count(F.lit(1)).alias("_cnt"))
                         .withColumn("_upto", F.sum("_cnt").over(upto))
                         .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*group_by))))
    holding = (counts.withColumn("_end", F.explode(ends(F.col("n"))))
               .where((F.col("_end") <= F.col("_upto")) & (F.col("_end") > F.col("_upto") - F.col("_cnt")))
               .select(*group_by, "_coarse", (F.col("_end") - F.col("_upto") + F.col("_cnt")).alias("_at")))
    keys = [*group_by, "_coarse"]
    near = rows.join(F.broadcast(holding), same_keys(rows, holding, keys), "left_semi").select(*keys, *order_by)
    ranked = global_row_number(near, order_by, keys, name="_pos")
    last = ranked.join(F.broadcast(holding), same_keys(ranked, holding, keys) & (F.col("_pos") == F.col("_at"))).select(
        *[ranked[g] for g in group_by], F.struct(*[ranked[c] for c in order_by]).alias("_last"))
    last = last.groupBy(*group_by).agg(F.collect_list("_last").alias("_lasts"))
    sizes = counts.select(*group_by, "n").distinct()
    cuts = materialize(sizes.join(last, same_keys(sizes, last, group_by), "left").select(
        *[sizes[g] for g in group_by], "n", F.size(ends(F.col("n"))).alias("_ends"),
        F.coalesce("_lasts", F.array().cast(last.schema["_lasts"].dataType)).alias("_lasts")))
    tagged = df.join(F.broadcast(cuts), same_keys(df, cuts, group_by)).select(df["*"], "n", "_ends", "_lasts")
    own = F.struct(*[F.col(c) for c in order_by])
    return tagged.withColumn(name, (F.col("_ends") + 1 - F.size(F.filter("_lasts", lambda last: own <= last))).cast("int")
                             ).drop("_ends", "_lasts")


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: equal ``keys``, where null equals null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def chronological_halves(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                         half_name: str = "half", coarse: Column | None = None) -> DataFrame:
    """Tag rows 1 for the first floor(n/2) rows in order (per group) and 2 for the rest; adds ``n``."""
    return slices_in_order(df, order_by, lambda n: F.array(F.floor(n / 2)), half_name, group_by, coarse)


def tile_ends(n: Column, tiles: int) -> Column:
    """Positions that end each of ``tiles`` consecutive slices of n rows but the last, cut as by ``equal_tiles``."""
    base = F.floor(n / tiles)
    return F.array(*[i * base + F.least(F.lit(i), n - base * tiles) for i in range(1, tiles)])


def equal_tiles(position: Column, n: Column, tiles: int) -> Column:
    """Tile number 1..tiles of a 1-based position when n rows are cut into ``tiles`` consecutive slices
    whose sizes differ by at most one, the first slices larger (as ``ntile``)."""
    base = F.floor(n / tiles)
    rem = n - base * tiles
    i = position - 1
    big = rem * (base + 1)
    return F.when(i < big, F.floor(i / (base + 1)) + 1).otherwise(
        rem + F.floor((i - big) / F.greatest(base, F.lit(1))) + 1).cast("int")


def rolling_over_position(df: DataFrame, position: str, value: str, rows_before: int,
                          block_rows: int = 1 << 20, group_by: Sequence[str] = ()) -> DataFrame:
    """Mean, sample std and count of ``value`` over each row and up to ``rows_before`` preceding rows in
    ``position`` order (1-based, gap-free within each ``group_by`` group), in blocks of ``block_rows``.

    Each block also receives a copy of the last ``rows_before`` rows of the block before it, so the
    window at a block edge is complete while every block is sorted in its own task.
    """
    group_by = list(group_by)
    block_rows = max(int(block_rows), int(rows_before), 1)
    block = F.floor((F.col(position) - 1) / block_rows)
    own = df.withColumn("_block", block).withColumn("_own", F.lit(True))
    tail = (df.where(((F.col(position) - 1) % block_rows) >= block_rows - rows_before)
            .withColumn("_block", block + 1).withColumn("_own", F.lit(False)))
    both = own.unionByName(tail)
    w = Window.partitionBy(*group_by, "_block").orderBy(position).rowsBetween(-rows_before, 0)
    return (both.withColumn("roll_mean", F.avg(value).over(w))
            .withColumn("roll_std", F.stddev_samp(value).over(w))
            .withColumn("roll_n", F.count(value).over(w))
            .where(F.col("_own"))
            .drop("_block", "_own"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the reliable checkpoint folder and return the frame reading it back.

    Used where several passes read one intermediate result: the passes then agree on its rows and
    partitions, and a lost executor re-reads the files instead of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_running_sum(df: DataFrame, order_by: Sequence[str | Column], value: str,
                       position_name: str = "position", sum_name: str = "running_sum",
                       count_name: str | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position and the running sum of ``value`` (nulls as 0) in ``order_by`` order,
    restarting for every ``group_by`` group (``order_by`` must start with the group columns).

    Rows are range-partitioned by the sort and checkpointed; each task sums its own partition in
    order (Arrow batches), and the per-partition totals become offsets on a table with one row per
    partition and group. ``order_by`` must make the order total.
    """
    import pandas as pd
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    group_by = list(group_by)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*_cols(order_by)).checkpoint(eager=True)
    ids = (ordered.withColumn("_mid", F.monotonically_increasing_id())
           .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
           .withColumn("_v", F.coalesce(F.col(value).cast("double"), F.lit(0.0))))
    out_schema = StructType(ids.schema.fields + [StructField("_local_sum", DoubleType()),
                                                 StructField("_local_pos", LongType())])

    def running(batches):
        carry_key, carry_sum, carry_cnt = None, 0.0, 0
        for pdf in batches:
            if not len(pdf):
                yield pdf.assign(_local_sum=pd.Series(dtype="float64"), _local_pos=pd.Series(dtype="int64"))
                continue
            if group_by:
                keys = pdf[group_by]
                new_group = (keys != keys.shift()).any(axis=1)
                new_group.iloc[0] = True
                gid = new_group.cumsum()
                sums = pdf["_v"].groupby(gid).cumsum()
                pos = pdf.groupby(gid).cumcount() + 1
                first_key = tuple(keys.iloc[0])
                if carry_key is not None and first_key == carry_key:
                    head = gid == 1
                    sums = sums.where(~head, sums + carry_sum)
                    pos = pos.where(~head, pos + carry_cnt)
                carry_key = tuple(keys.iloc[-1])
            else:
                sums = pdf["_v"].cumsum() + carry_sum
                pos = pd.Series(range(carry_cnt + 1, carry_cnt + len(pdf) + 1), index=pdf.index)
                carry_key = ()
            carry_sum, carry_cnt = float(sums.iloc[-1]), int(pos.iloc[-1])
            yield pdf.assign(_local_sum=sums.astype("float64"), _local_pos=pos.astype("int64"))

    local = ids.mapInPandas(running, out_schema)
    stats = ids.groupBy("_pid", *group_by).agg(F.sum("_v").alias("_psum"), F.count(F.lit(1)).alias("_pcnt"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_off_sum", F.coalesce(F.sum("_psum").over(before), F.lit(0.0)))
             .withColumn("_off_cnt", F.coalesce(F.sum("_pcnt").over(before), F.lit(0))))
    if count_name:
        stats = stats.withColumn(count_name, F.sum("_pcnt").over(Window.partitionBy(*group_by)))
    keep = ["_pid", *group_by, "_off_sum", "_off_cnt"] + ([count_name] if count_name else [])
    small = stats.select(*keep)
    cond = local["_pid"] == small["_pid"]
    for g in group_by:
        cond = cond & local[g].eqNullSafe(small[g])
    joined = local.join(F.broadcast(small), cond).select(
        local["*"], small["_off_sum"], small["_off_cnt"], *([small[count_name]] if count_name else []))
    return (joined.withColumn(position_name, F.col("_off_cnt") + F.col("_local_pos"))
            .withColumn(sum_name, F.col("_off_sum") + F.col("_local_sum"))
            .drop("_mid", "_pid", "_v", "_local_sum", "_local_pos", "_off_sum", "_off_cnt"))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (elapsed 24-hour units, floored; negative when end is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(86_400_000_000)).cast("long")
