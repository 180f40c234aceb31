"""Embedders: the hashing stand-in, its SQL form, and batch clients."""

from __future__ import annotations

import sys
from hashlib import md5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vendorlens.functions.hashing import TokenHasher
from vendorlens.operators.backends import REPLY_SCHEMA, chat_request, embeddings_request
from vendorlens.operators.embedders import BatchEmbedder, HashingEmbedder, embed_distinct, register_sql_function

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS = ["Supplier#000000001_red anvil", "Supplier 7_Cable mm² – nº 4", "___", "", None, "RED ANVIL"]


def _texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")


def test_hashing_known_value_and_laws(spark):
    rows = {r.i: r.v for r in _texts(spark).select("i", HashingEmbedder().column(F.col("t")).alias("v")).collect()}
    assert rows[0][:3] == [-0.3692626953125, 0.41400146484375, -1.226226806640625]
    assert rows[2] == [0.0] * 16 and rows[3] == [0.0] * 16
    assert rows[4] is None
    red = {r.v for r in spark.createDataFrame([("red anvil",), ("RED  anvil",)], "t string")
           .select(F.array_join(HashingEmbedder().column(F.col("t")).cast("array<string>"), ",").alias("v"))
           .collect()}
    assert len(red) == 1


def test_tokens_are_hashed_once():
    """Vectors by the definition, from one hash for each distinct token and dimension."""
    lists = [["red", "anvil", "red"], None, [], ["anvil"], ["7", "red"]]
    hasher = TokenHasher(4)
    hash_one, hashed = hasher._hashes, []
    hasher._hashes = lambda token: hashed.append(token) or hash_one(token)
    want = [None if tokens is None else
            [sum(int(md5(f"{t}:{j}".encode()).hexdigest()[:4], 16) / 32768 - 1 for t in tokens) for j in range(4)] for tokens in lists]
    column = pa.array(lists, pa.list_(pa.string()))
    assert hasher(column).to_pylist() == want and hasher(column[2:]).to_pylist() == want[2:]
    assert sorted(hashed[:3]) == ["7", "anvil", "red"] and len(hashed) == 6
    assert hasher(column[:0]).to_pylist() == [] and hasher(column[1:3]).to_pylist() == want[1:3]


def test_sql_function_matches_column(spark):
    register_sql_function(spark, "hash_embed", HashingEmbedder())
    _texts(spark).createOrReplaceTempView("texts")
    sql = {r.i: r.v for r in spark.sql("SELECT i, hash_embed(t) AS v FROM texts").collect()}
    col = {r.i: r.v for r in _texts(spark).select("i", HashingEmbedder().column(F.col("t")).alias("v")).collect()}
    assert sql == col
    spark.catalog.dropTempView("texts")


class CountingClient:
    """A made-up embedding service: vector = [len(text), count of 'a']."""

    def __init__(self, acc):
        self.acc = acc

    def __call__(self):
        acc = self.acc

        def embed(texts):
            acc.add(len(texts))
            return [[float(len(t)), float(t.count("a"))] for t in texts]

        return embed


def test_batch_embedder_sends_each_distinct_text_once(spark):
    acc = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([("x", "aa"), ("y", "aa"), ("z", "b"), ("w", None)], "k string, t string")
    out = {r.k: r.v for r in embed_distinct(rows, "t", BatchEmbedder(CountingClient(acc)), "v").collect()}
    assert out == {"x": [2.0, 2.0], "y": [2.0, 2.0], "z": [1.0, 0.0], "w": None}
    assert acc.value == 2


def test_request_bodies():
    body = chat_request("judge-large-a", "prompt text")
    assert body["max_tokens"] == 500 and body["messages"] == [{"role": "user", "content": "prompt text"}]
    assert body["response_format"]["json_schema"]["schema"] == REPLY_SCHEMA
    assert set(REPLY_SCHEMA["required"]) == {"outliers", "reason"}
    assert embeddings_request("embed-large-v1", ["a", "b"]) == {"model": "embed-large-v1", "input": ["a", "b"]}
