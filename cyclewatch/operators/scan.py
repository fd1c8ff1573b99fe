"""Running values along an ordered sequence, split so no group needs one task.

Per-source running counts, sums and maxima are usually written as a window
``partitionBy(source).orderBy(seq)``. That puts every row of a source into one
task, and a single busy source can hold a third of all rows. Here all rows are
sorted by group and order, and cut into chunks of at most ``rows_per_chunk``
rows. The running values are computed inside each chunk. Only the first group
of a chunk can have begun in an earlier one, so each chunk needs at most one
carry: that group's totals over the earlier chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.session import materialize

DEFAULT_ROWS_PER_CHUNK = 1_000_000
#: monotonically_increasing_id counts the rows of each partition in its lowest 33 bits.
_ROW_BITS = (1 << 33) - 1


def ordered_scan(df: DataFrame, by: Sequence[str], order: Sequence[str], *,
                 index: str | None = None,
                 sums: Mapping[str, Column] | None = None,
                 maxes: Mapping[str, Column] | None = None,
                 last: Mapping[str, Column] | None = None,
                 previous: Mapping[str, Column] | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add inclusive running values per group of ``by``, in ``order``.

    ``index`` names a 1-based row number column. The others map new column names
    to expressions: ``sums`` to numeric (or boolean, counted as 0/1) ones whose running
    sum is wanted; ``maxes`` to orderable ones (structs included) whose running
    maximum, NULLs skipped, is wanted; ``last`` to conditions, for the row number of the
    latest row so far that meets them; ``previous`` to orderable expressions
    whose value in the row before is wanted. ``order`` must give each row of a group a
    distinct position.
    """
    by, order = list(by), list(order)
    sums, maxes, last, previous = (dict(x or {}) for x in (sums, maxes, last, previous))
    kinds = dict(df.select(*[e.alias(n) for n, e in sums.items()]).dtypes) if sums else {}

    rows = df.select(
        "*",
        *[(e.cast("int") if kinds[n] == "boolean" else e).alias(f"_s_{n}") for n, e in sums.items()],
        *[e.alias(f"_m_{n}") for n, e in maxes.items()],
        *[e.alias(f"_l_{n}") for n, e in last.items()],
        *[e.alias(f"_p_{n}") for n, e in previous.items()])
    # Stored once: both the totals and the rows need the same cuts.
    rows = materialize(rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                       .withColumn("_at", F.monotonically_increasing_id()))
    place = F.col("_at").bitwiseAND(F.lit(_ROW_BITS))
    rows = rows.withColumn("_chunk", F.col("_at") - place % F.lit(rows_per_chunk))

    totals = rows.groupBy(*by, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_s_{n}").alias(f"_s_{n}") for n in sums],
        *[F.max(f"_m_{n}").alias(f"_m_{n}") for n in maxes],
        *[(F.max(F.when(F.col(f"_l_{n}"), F.col("_at"))) - F.min("_at") + 1).alias(f"_l_{n}")
          for n in last],
        *[F.max(F.struct("_at", f"_p_{n}")).alias(f"_p_{n}") for n in previous])
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.sum("_n").over(earlier))
    carry = totals.select(
        F.col("_chunk"), F.struct(*by).alias("_group"), "_before",
        *[F.sum(f"_s_{n}").over(earlier).alias(f"_cs_{n}") for n in sums],
        *[F.max(f"_m_{n}").over(earlier).alias(f"_cm_{n}") for n in maxes],
        *[F.max(F.coalesce("_before", F.lit(0)) + F.col(f"_l_{n}")).over(earlier).alias(f"_cl_{n}")
          for n in last],
        *[F.max(f"_p_{n}").over(earlier).alias(f"_cp_{n}") for n in previous],
    ).where(F.col("_before").isNotNull())

    joined = rows.join(carry, "_chunk", "left")
    continued = reduce(and_, [F.col(c).eqNullSafe(F.col("_group")[c]) for c in by],
                       F.col("_before").isNotNull())

    def carried(name: str) -> Column:
        return F.when(continued, F.col(name))

    local = Window.partitionBy("_chunk", *by).orderBy("_at")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    before = F.coalesce(carried("_before"), zero)
    out = [F.col(c) for c in df.columns]
    if index:
        out.append((before + F.row_number().over(local)).cast("bigint").alias(index))
    for n in sums:
        out.append((F.coalesce(carried(f"_cs_{n}"), zero)
                    + F.coalesce(F.sum(f"_s_{n}").over(upto), zero)).alias(n))
    for n in maxes:
        out.append(F.greatest(carried(f"_cm_{n}"), F.max(f"_m_{n}").over(upto)).alias(n))
    for n in last:
        here = F.max(F.when(F.col(f"_l_{n}"), F.col("_at"))).over(upto) - F.min("_at").over(upto) + 1
        out.append(F.greatest(carried(f"_cl_{n}"), before + here).alias(n))
    for n in previous:
        out.append(F.when(F.row_number().over(local) == 1, carried(f"_cp_{n}")[f"_p_{n}"])
                   .otherwise(F.lag(f"_p_{n}").over(local)).alias(n))
    return joined.select(*out)


def value_before(df: DataFrame, by: Sequence[str], index: str, steps: int,
                 columns: Mapping[str, str]) -> DataFrame:
    """Attach columns of the row ``steps`` places earlier in the same group.

    ``df`` carries a 1-based ``index`` from :func:`ordered_scan`; ``columns``
    maps a source column to the name it gets. Rows with no such earlier row
    get NULLs. This is an equi-join on (group, index), which spreads evenly
    over the cluster however large one group is.
    """
    by = list(by)
    shifted = df.select(*by, (F.col(index) + F.lit(steps)).alias(index),
                        *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(shifted, by + [index], "left")
