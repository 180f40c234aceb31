"""Pack documents into as few training sequences as possible.

Only the number of pieces of each length matters for the packing, so it is
solved on that histogram, whose size the sequence length bounds. First the
dominance reduction of Martello and Toth fixes sets of pieces that no other
filling of their sequence can beat; best fit decreasing packs the rest. The
solution is a short list of runs of equal sequences, and every piece finds its
place from its rank among the pieces of its length. Pieces are ranked where they
are cut, so their ids are neither sorted nor sent to another task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved
from vendorlens.llm.tokens import encoder, read_tokenizer
from vendorlens.llm.words import pieces

SEQUENCE_TOKENS = 2048
SEPARATOR = 0

_PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


@dataclass
class Run:
    """``repeat`` sequences, each holding ``items``: (length, how many), in order."""

    repeat: int
    items: list[tuple[int, int]]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Run]:
    """Fix sets that provably dominate every other set with their largest
    piece, and take their pieces off ``counts``.

    For the largest piece left, with room ``r`` beside it:

    * nothing fits: it stays alone;
    * a piece of exactly ``r`` exists: the pair leaves no room, so any other
      companions could take that piece's place elsewhere;
    * no two pieces fit together: the largest that fits is the best companion;
    * no three pieces fit, and no fitting pair is longer than the largest
      single one: so is it here.
    """
    runs = []
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            room = capacity - length
            counts[length] -= 1  # one piece stands for all; its companions come from the others
            present = sorted(k for k, n in counts.items() if n)
            smallest = [k for k in present[:3] for _ in range(min(counts[k], 3))][:3]
            best = bisect_right(present, room)
            partner = present[best - 1] if best else None
            counts[length] += 1
            if partner is not None and partner != room and sum(smallest[:2]) <= room and len(smallest) > 1:
                if len(smallest) > 2 and sum(smallest) <= room or _longest_pair(present, counts, room) > partner:
                    break
            if partner is None:
                runs.append(Run(counts.pop(length), [(length, 1)]))
            elif partner == length:
                runs.append(Run(counts[length] // 2, [(length, 2)]))
                counts[length] %= 2
            else:
                n = min(counts[length], counts[partner])
                runs.append(Run(n, [(length, 1), (partner, 1)]))
                counts[length] -= n
                counts[partner] -= n
    return runs


def _longest_pair(present: list[int], counts: dict[int, int], room: int) -> int:
    best, low, high = 0, 0, len(present) - 1
    while low <= high:
        total = present[low] + present[high]
        if total > room or low == high and counts[present[low]] < 2:
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best fit decreasing over a histogram: each piece, longest first, goes to
    the fullest sequence that has room for it. Equal sequences move together."""
    open_: dict[int, list[Run]] = defaultdict(list)  # by the room that is left
    rooms: list[int] = []

    def put(room: int, run: Run) -> None:
        if not open_[room]:
            insort(rooms, room)
        open_[room].append(run)

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                run = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, run = capacity, Run(left, [])
            each = min(room // length, left)
            used = min(run.repeat, left // each)
            if used < run.repeat and run.items:
                put(room, Run(run.repeat - used, run.items))
            put(room - each * length, Run(used, [*run.items, (length, each)]))
            left -= used * each
    return [run for runs in open_.values() for run in runs]


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Runs of sequences that hold every piece of a histogram of lengths."""
    left = dict(counts)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many equal values came before each, those counted in ``seen`` included; adds to ``seen``."""
    order = np.argsort(values, kind="stable")
    found = np.bincount(values, minlength=len(seen))
    nth = np.empty(len(values), np.int64)
    nth[order] = np.arange(len(values)) - (np.cumsum(found) - found)[values[order]]
    nth += seen[values]
    seen += found
    return nth


def _cut(definition: str, capacity: int, separator: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for piece in pieces(batches):
            ids, offsets = encoder(definition)(piece.column("text"), separator)
            sizes = np.diff(offsets)
            parts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(piece)), parts)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = number * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            ends = np.append(0, np.cumsum(length)).astype(np.int32)  # pieces follow each other without gaps
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32))),
                "nth": pa.array(ranks(length, seen))})

    return cut


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR,
                 tokenizer: str | None = None) -> DataFrame:
    """Each document's ids and a separator, cut only where they exceed a sequence.

    ``nth`` counts the pieces of equal length that the same ``task`` cut before. Both
    hold for one run of the plan, so save the rows before using them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = texts.mapInArrow(_cut(read_tokenizer(tokenizer), capacity, separator), _PIECES + ", nth long")
    return cut.withColumn("task", F.spark_partition_id())


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Saved rows of :func:`token_pieces` with their ``sequence_id`` and ``offset``.

    The driver sees one count for each length, never the rows. Every task gets, for
    each task that cut pieces, a count by length.
    """
    by_task = saved(cut.groupBy("task", "length").count(), "piece_counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for run in plan_packing(counts, capacity):
        offset = 0
        for length, each in run.items:
            first = taken[length]
            taken[length] += run.repeat * each
            places.append((length, first, taken[length], each, sequence, offset))
            offset += length * each
        sequence += run.repeat
    runs = cut.sparkSession.createDataFrame(
        places, "length long, first long, last long, each long, sequence long, place long")
    # A piece's rank among all of its length: those of earlier tasks, and those before it in its own.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (by_task.select("task", F.col("length").cast("int").alias("length"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("n"))
               .groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "n"))).alias("earlier")))
    ranked = (cut.join(F.broadcast(earlier), "task")
              .withColumn("rank", F.col("nth") + F.col("earlier")[F.col("length").cast("int")]).drop("earlier"))
    # The runs number a few for each length, whatever the number of documents.
    placed = ranked.join(F.broadcast(runs), ["length"]).where("rank >= first AND rank < last")
    nth = F.col("rank") - F.col("first")
    return placed.select(
        *[c for c in cut.columns if c not in ("task", "nth")],
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + F.pmod(nth, F.col("each")) * F.col("length")).alias("offset"))


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR,
               tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids``, ``sequence_id`` and ``offset``. The
    ``ids`` of a sequence's rows, by ``offset``, are the sequence. A null or empty
    text is its separator alone. Rows that repeat are packed once each, and an
    empty table gives no rows. Which of several pieces of one length goes where
    depends on how Spark splits ``docs`` into tasks.
    """
    return pack(saved(token_pieces(docs, capacity, separator, tokenizer), "pieces"), capacity)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column ``ids`` becomes the CRC-32 of its little-endian bytes."""
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        data = memoryview(batch.column(at).flatten().to_numpy().astype("<i4", copy=False)).cast("B")
        ends = 4 * np.cumsum(batch.column("length").to_numpy())
        crc = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends.tolist()], ends.tolist())]
        yield batch.set_column(at, "ids_crc32", pa.array(crc, pa.int64()))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    packed = pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.mapInArrow(_checksums, _PIECES.replace("ids array<int>", "ids_crc32 long") + ", sequence_id long, offset long")
