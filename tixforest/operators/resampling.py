"""Error bars by resampling whole clusters of rows, such as all tickets of a vehicle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

CLUSTERS_PER_BLOCK = 50_000
MAX_BLOCKS = 2_000  # beyond this, blocks grow instead of their number


def group_gaps(rows: DataFrame, resamples: int = 1000, seed: int = 12345) -> DataFrame:
    """How much worse each group fares than all rows outside it, with a 95% interval.

    ``rows`` have ``cluster`` (not null), ``group_value`` (null is a group) and ``is_wrong``. Returns
    ``group_value, n_rows, n_vehicles, error, gap, gap_low, gap_high``: the clusters and share of wrong
    rows in each group, the difference to the share outside it (null if nothing is), and the 2.5% and
    97.5% points of that difference over the resamples, null for groups of a single cluster.

    Each resample draws as many clusters as there are, with replacement, each with all its rows. The
    clusters are dealt into blocks; how many draws fall into each block is drawn first, from
    the exact distribution, and the blocks then draw on their own, side by side."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    cells = rows.groupBy(F.xxhash64("cluster").alias("cluster"), "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_wrong").alias("wrong")).checkpoint()
    groups = cells.groupBy("group_value").agg(F.sum("n").alias("n_rows"), F.sum("wrong").alias("n_wrong"),
                                              F.count(F.lit(1)).alias("n_vehicles")).checkpoint()
    total = groups.agg(F.sum("n_rows").alias("n"), F.sum("n_wrong").alias("wrong"), F.sum("n_vehicles").alias("cells")).head()
    gap = F.col("n_wrong") / F.col("n_rows") - F.try_divide(F.lit(total.wrong) - F.col("n_wrong"), F.lit(total.n) - F.col("n_rows"))
    measured = groups.select("group_value", "n_rows", "n_vehicles", (F.col("n_wrong") / F.col("n_rows")).alias("error"), gap.alias("gap"))

    blocks = min(-(-(total.cells or 1) // CLUSTERS_PER_BLOCK), MAX_BLOCKS)
    block = F.pmod(F.xxhash64("cluster", F.lit(seed)), F.lit(blocks)).cast("int")
    several = groups.select(F.col("group_value").alias("of_group"), (F.col("n_vehicles") > 1).alias("several"))
    dealt = cells.join(several, F.col("group_value").eqNullSafe(F.col("of_group"))).drop("of_group").withColumn("block", block)
    sizes = {r.block: r.n for r in cells.groupBy(block.alias("block")).agg(F.count_distinct("cluster").alias("n")).collect()}
    clusters = sum(sizes.values())
    numbers = sorted(sizes)
    shares = np.array([sizes[b] / clusters for b in numbers])
    draws = np.random.default_rng(seed).multinomial(clusters, shares, size=resamples) if numbers else np.zeros((resamples, 0), int)
    of_block = dict(zip(numbers, draws.T))

    drawn = dealt.groupBy("block").applyInArrow(
        lambda t: _resampled(t, of_block[t.column("block")[0].as_py()], seed),
        "resample int, group_value string, is_total boolean, n long, wrong long",
    ).groupBy("resample", "group_value", "is_total").agg(F.sum("n").alias("n"), F.sum("wrong").alias("wrong")).checkpoint()
    totals = drawn.where("is_total").select("resample", F.col("n").alias("n_all"), F.col("wrong").alias("wrong_all"))
    outside = F.try_divide(F.col("wrong_all") - F.col("wrong"), F.col("n_all") - F.col("n"))
    gaps = drawn.where("not is_total").join(F.broadcast(totals), "resample").select(
        F.col("group_value").alias("of_group"), (F.col("wrong") / F.col("n") - outside).alias("gap"))
    ends = gaps.groupBy("of_group").agg(F.percentile("gap", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return measured.join(ends, F.col("group_value").eqNullSafe(F.col("of_group")), "left").select(
        *measured.columns, F.get("ends", F.lit(0)).alias("gap_low"), F.get("ends", F.lit(1)).alias("gap_high"))


def _resampled(cells: pa.Table, draws: np.ndarray, seed: int) -> pa.Table:
    """Rows and wrong rows per group, and in all, in a block's part of each resample."""
    cells = cells.sort_by([("cluster", "ascending"), ("group_value", "ascending")])
    _, cluster = np.unique(cells.column("cluster").to_numpy(), return_inverse=True)
    clusters = cluster[-1] + 1
    rng = np.random.default_rng([seed, cells.column("block")[0].as_py() + 1])
    n, wrong = (cells.column(c).to_numpy().astype(float) for c in ("n", "wrong"))
    # Groups of one cluster get no interval, so only the total needs their rows.
    several = cells.column("several").to_numpy()
    coded = cells.column("group_value").combine_chunks().dictionary_encode(null_encoding="encode")
    code = coded.indices.to_numpy()[several]
    found = []
    for i, size in enumerate(draws):
        times = np.bincount(rng.integers(0, clusters, size), minlength=clusters)[cluster]
        drawn_n, drawn_wrong = times * n, times * wrong
        per_group = np.bincount(code, drawn_n[several], len(coded.dictionary))
        held = np.flatnonzero(per_group)
        found.append((np.full(len(held) + 1, i), np.append(held, -1), np.append(per_group[held], drawn_n.sum()),
                      np.append(np.bincount(code, drawn_wrong[several], len(coded.dictionary))[held], drawn_wrong.sum())))
    resample, group, n, wrong = (np.concatenate(x) for x in zip(*found))
    is_total = group < 0
    return pa.table({
        "resample": pa.array(resample, pa.int32()),
        "group_value": coded.dictionary.take(pa.array(group, mask=is_total)),
        "is_total": pa.array(is_total),
        "n": pa.array(n.astype(np.int64)),
        "wrong": pa.array(wrong.astype(np.int64)),
    })
