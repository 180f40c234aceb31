"""Remove blocks of lines that many documents share.

A rolling hash runs over the hashes of neighbouring lines, and its low points are
boundaries. They depend on the lines around them alone, so a block that stands in
two documents has the same boundaries in both, wherever it begins. A chunk reaches
from one boundary to the next. Each chunk is also taken with the line before it and
with the line behind it, so that matches grow to the ends of a shared block. Chunks
that occur again, anywhere, are compared byte by byte; their lines are removed
everywhere but at the first place, if enough of them stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved
from vendorlens.llm.words import Words, mix, pieces, word_hashes

# The least block to remove. Five lines always hold a whole chunk; shorter blocks, and
# blocks of a few characters, are everyday lines such as imports and closing brackets.
MIN_LINES, MIN_CHARS = 5, 100

_CHUNKS = "doc_id long, hash long, first int, last int"


def _split_lines(texts: pa.Array) -> Words:
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    encoded = lines.flatten().dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                 lines.offsets.to_numpy().astype(np.int64), encoded.dictionary)


def _boundaries(rolling: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the rolling hash of a text is lower than a neighbour, and where its
    chunks may grow: upwards and downwards.

    The lower of any two neighbours is a boundary, as are a text's first and last
    pair of lines. ``inside`` tells which pairs lie in one text.
    """
    higher_above, higher_below = np.zeros((2, len(rolling)), bool)
    top, bottom = inside.copy(), inside.copy()
    joined = inside[1:] & inside[:-1]
    higher_above[1:] = joined & (rolling[:-1] > rolling[1:])
    higher_below[:-1] = joined & (rolling[:-1] <= rolling[1:])
    top[1:] &= ~joined
    bottom[:-1] &= ~joined
    return np.flatnonzero(higher_above | higher_below | top | bottom), higher_above, higher_below


def _span_hashes(rolling: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the lines ``first`` to ``last``, from those of their pairs."""
    total = mix(rolling[first] + (last - first).astype(np.uint64))
    for k in range(1, int((last - first).max(initial=0))):
        more = first + k < last
        total[more] = mix(total[more] + rolling[first[more] + k])
    return total


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        lines = _split_lines(piece.column("text"))
        hashes, text_of = word_hashes(lines), lines.text_of
        blank = pc.equal(pc.ascii_trim_whitespace(lines.distinct), "").to_numpy(zero_copy_only=False).astype(bool)[lines.codes]
        worded = np.flatnonzero(~blank)
        # Blank lines count by their distance from the worded line before them.
        before = np.maximum.accumulate(np.where(blank, 0, np.arange(len(hashes))))
        gaps = np.cumsum(np.where(blank, mix(hashes + mix(np.arange(len(hashes)) - before + 1)), np.uint64(0)), dtype=np.uint64)
        above, below = worded[:-1], worded[1:]
        rolling = mix(mix(hashes[above]) + hashes[below] + mix(gaps[below] - gaps[above]))
        border, up, down = _boundaries(rolling, text_of[above] == text_of[below])
        first, last = border[:-1], border[1:] + 1
        whole = text_of[worded[first]] == text_of[worded[last]]
        first, last = first[whole], last[whole]
        up, down = up[first], down[last - 1]
        first, last = (np.concatenate([first, first[up] - 1, first[down]]),
                       np.concatenate([last, last[up], last[down] + 1]))
        total = _span_hashes(rolling, first, last)
        first, last = worded[first], worded[last]
        text = text_of[first]
        yield pa.RecordBatch.from_arrays([
            piece.column("doc_id").take(pa.array(text)), pa.array(total.view(np.int64)),
            pa.array((first - lines.offsets[text]).astype(np.int32)), pa.array((last + 1 - lines.offsets[text]).astype(np.int32))],
            names=["doc_id", "hash", "first", "last"])


def _shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every chunk named in ``chunks``, once for each hash and batch unless texts differ."""
    for piece in pieces(batches, "_text"):
        seen = set()
        for text, chunks in zip(piece.column("_text").to_pylist(), piece.column("_chunks").to_pylist()):
            lines = (text or "").split("\n")
            seen.update((c["hash"], "\n".join(lines[c["first"]:c["last"]])) for c in chunks or ())
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in seen], pa.int64()),
                                          pa.array([t for _, t in seen], pa.string())], names=["hash", "chunk"])


def _repeated_lines(lines: list[str], chunks: list[dict]) -> set[int]:
    """Lines of the runs of repeated chunks that are large enough to go."""
    runs: list[list[int]] = []
    for first, last in sorted((c["first"], c["last"]) for c in chunks if c["later"]):
        # Neighbouring chunks of one block have a pair of lines in common.
        if runs and first <= runs[-1][1] - 2:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    gone: set[int] = set()
    for first, last in runs:
        worded = [line for line in lines[first:last] if line.strip(" \t\r\x0b\x0c")]
        if len(worded) >= MIN_LINES and sum(map(len, worded)) >= MIN_CHARS:
            gone.update(range(first, last))
    return gone


def _without(text_at: int, chunks_at: int):
    """Drop the lines of repeated chunks; the last column becomes their number."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), [0] * len(batch)
            for i, chunks in enumerate(batch.column(chunks_at).to_pylist()):
                if chunks and any(c["later"] for c in chunks):
                    lines = texts[i].split("\n")
                    gone = _repeated_lines(lines, chunks)
                    texts[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
                    removed[i] = len(gone)
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, pa.string())
            columns[chunks_at] = pa.array(removed, pa.int32())
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    return cut


def remove_shared_chunks(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """``docs`` with the repeated chunks taken out of ``text``, and the number of
    lines taken from each in the new column ``removed``.

    Every line goes that lies in a block of ``MIN_LINES`` lines with words and
    ``MIN_CHARS`` characters that stands at an earlier place, in a smaller
    ``doc_id`` or further up. Shorter blocks stay, unless chunks known from
    several earlier places overlap to make up that size.

    A null text stays null, an empty one empty, and a text may become empty. Rows
    without ``doc_id`` stay as they are; an empty table gives no rows. Blank lines
    at a block's ends stay, as do chunks whose hashes agree but not their bytes.
    Other columns are kept, whatever their names. A text is read whole, however
    long it is.
    """
    named = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    id_, text = (f"c{docs.columns.index(c)}" for c in ("doc_id", "text"))
    source = named.select(F.col(id_).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    chunks = saved(source.mapInArrow(_chunk, _CHUNKS), "chunks")
    start = F.struct("doc_id", "first")
    repeated = chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min(start).alias("start")).where("n > 1")
    found = chunks.join(repeated, "hash").select(
        "doc_id", F.struct("hash", "first", "last", (start != F.col("start")).alias("later")).alias("chunk"))
    # A document's own chunks; their number is bounded by its lines.
    by_doc = saved(found.groupBy("doc_id").agg(F.collect_set("chunk").alias("_chunks")), "repeated")

    # Byte comparison: all chunks of a hash are equal if the least and the greatest are.
    texts = (source.join(by_doc.hint("merge"), "doc_id").select(F.col("text").alias("_text"), "_chunks")
             .mapInArrow(_shared_chunks, "hash long, chunk string"))
    unequal = saved(texts.groupBy("hash").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
                    .where("a != b").select("hash"), "unequal")
    if not unequal.isEmpty():
        split = by_doc.select("doc_id", F.explode("_chunks").alias("chunk"))
        by_doc = (split.join(unequal, split["chunk.hash"] == unequal["hash"], "left_anti")
                  .groupBy("doc_id").agg(F.collect_set("chunk").alias("_chunks")))

    joined = named.join(by_doc.hint("merge"), named[id_].cast("long") == by_doc["doc_id"], "left").drop("doc_id")
    fields = [f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema.fields)]
    cut = joined.mapInArrow(_without(named.columns.index(text), len(named.columns)), ", ".join([*fields, "removed int"]))
    return cut.toDF(*docs.columns, removed)


def documents_without_shared_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line chunks that stand in an earlier one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_chunks(docs)
