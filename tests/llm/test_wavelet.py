"""Token files: exact round trip, and the answers of the wavelet matrix."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vendorlens.llm.tokens import TOKENIZER_FILE
from vendorlens.llm.wavelet import WaveletMatrix, document_tokens, matrix_of, read_documents, write_tokens


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (511, 2), (512, 300), (3000, 49408), (5000, 3)])
def test_matrix_answers(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.tokens() == ids).all()
    for i in range(0, n, 97):
        value = int(ids[i])
        assert matrix.access(i) == value
        nth = int((ids[:i] == value).sum())
        assert matrix.rank(value, i) == nth and matrix.select(value, nth) == i
    assert matrix.rank(top + 70_000, n) == 0 and matrix.select(0, n) == -1


def expected(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    start, rows = 0, []
    for doc, text in sorted(texts, key=lambda x: (x[0] is not None, x[0], x[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


def test_small_shards_and_odd_rows(spark, tmp_path):
    texts = [(i * 7 % 50, f"text {i} " * (i % 9)) for i in range(50)]
    texts += [(60, None), (61, ""), (62, "long " * 3000), (None, "no id"), (5, "again"), (5, "again")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS ends")
    write_tokens(frame, str(tmp_path / "a"), shard_tokens=40)
    rows = read_documents(spark, str(tmp_path / "a")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected(texts)
    shards = spark.read.parquet(str(tmp_path / "a"))
    assert shards.count() == len(shards.inputFiles()) > 5
    assert all(matrix_of(r).access(r.n_tokens - 1) == 1 for r in shards.collect())
    write_tokens(frame.limit(0), str(tmp_path / "b"))
    assert read_documents(spark, str(tmp_path / "b")).count() == 0


def test_documents(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = document_tokens(spark, sf001).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected(texts)
