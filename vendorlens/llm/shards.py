"""Sort texts into shards of near equal size by a histogram sort.

Rows are ordered by a hash key in which equal texts lie together. The bytes
below candidate boundaries are counted exactly in all partitions at once; the
intervals that still hold a boundary are probed more finely, until every
boundary is within the tolerance. Only then does one exchange move the rows.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved

N_SHARDS = 24
# Accepted distance of a boundary from its ideal place, as a share of a shard.
TOLERANCE = 0.01
# Low bits of the 63-bit key, taken from the id; those above come from the text.
ID_BITS = 24
# Key bits that each round ignores. Boundaries of the rounds down to ID_BITS never part equal texts.
ROUNDS = (51, 39, 27, ID_BITS, 12, 0)
# Rows numbered in one sorted run.
RUN_ROWS = 1_000_000


def sort_key(text: Column, row_id: Column) -> Column:
    """A 63-bit key: equal texts share the upper bits, ids spread the lower."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1), ID_BITS)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS))


def find_boundaries(rows: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Lower key bounds of shards 1 to ``n_shards - 1`` of ``rows`` (``key``, ``size``).

    Each round collects at most 4,096 counts for each boundary still open.
    """
    shift = ROUNDS[0]
    counts = _histogram(rows, shift)
    total = sum(size for _, size in counts)
    goals = {i: total * i / n_shards for i in range(1, n_shards)}
    accepted = tolerance * total / n_shards
    found: dict[int, int] = {}
    # For each open boundary: the bytes below the interval that holds it.
    parents: dict[int, tuple[int | None, int]] = {i: (None, 0) for i in goals}
    for deeper in (*ROUNDS[1:], None):
        inside: dict[int, tuple[int | None, int]] = {}
        for i, (parent, below) in parents.items():
            for bin_, size in counts:
                if parent is not None and bin_ >> (previous - shift) != parent:
                    continue
                if below + size >= goals[i]:
                    break
                below += size
            else:
                bin_, size = (counts[-1][0] if counts else 0), 0
            if goals[i] - below <= accepted or size == 0:
                found[i] = bin_ << shift
            elif below + size - goals[i] <= accepted:
                found[i] = (bin_ + 1) << shift
            elif deeper is None:
                found[i] = (bin_ + (goals[i] - below > size / 2)) << shift
            else:
                inside[i] = (bin_, below)
        if not inside:
            break
        previous, shift, parents = shift, deeper, inside
        open_bins = sorted({bin_ for bin_, _ in inside.values()})
        counts = _histogram(rows.where(F.shiftright("key", previous).isin(open_bins)), shift)
    return [found[i] for i in sorted(found)]


def _histogram(rows: DataFrame, shift: int) -> list[tuple[int, int]]:
    counts = rows.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size")).collect()
    return sorted((r["bin"], r["size"]) for r in counts)


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Give each row of ``docs`` (``doc_id``, ``text``) a shard and a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 8 more), ``text_crc32``,
    ``shard`` and ``slot``. Shards hold near equal bytes, and equal texts stay
    together unless their group is too large for that. Slots run from 0
    without gaps.

    A null text counts as an empty one. Rows that repeat both id and text are
    all kept and share a shard. A text larger than a shard has one to itself,
    as near as the sizes allow; with fewer rows than shards some stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), sort_key(text, F.col("doc_id")).alias("key")), "sizes")
    boundaries = find_boundaries(rows, n_shards, tolerance)
    shard = reduce(lambda a, b: a + b, [(F.col("key") >= b).cast("int") for b in boundaries], F.lit(0))
    # A shard may exceed a task, so it is numbered in several runs, each behind the rows of those before it.
    runs = max(8, -(-rows.count() // (n_shards * RUN_ROWS)))
    placed = rows.withColumn("shard", shard).withColumn("run", F.pmod(F.xxhash64("key", "size"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "run").count()
              .select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key")) - 1
    # One row for each million input rows.
    return (placed.withColumn("slot", in_run.cast("long")).join(F.broadcast(starts), ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
