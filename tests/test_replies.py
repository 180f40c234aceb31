"""Reply parsing, the reply contract and product-list decoding."""

from __future__ import annotations

import pytest

from vendorlens.functions.lists import decode_product_list, render_prompt
from vendorlens.functions.replies import model_prediction, read_reply, reply_error, reply_problem

# Made-up judge replies covering each shape a model may send.
REPLIES = [
    ('{"outliers":["x"],"is_outlier":1,"reason":"r"}', 1, 1, None),
    ('{"outliers":["x"],"is_outlier":1.0,"reason":"r"}', 1, 1, None),
    ('{"outliers":["x"],"is_outlier":true,"reason":"r"}', 1, 1, "bad_flag"),
    ('{"outliers":["x"],"is_outlier":0.5,"reason":"r"}', None, None, "bad_flag"),
    ('{"outliers":["x"],"is_outlier":null,"reason":"r"}', None, None, "bad_flag"),
    ('{"outliers":[],"is_outlier":0,"reason":"r"}', 0, 0, None),
    ('{"outliers":[],"reason":"r"}', None, 0, None),
    ('{"is_outlier":1}', 1, 1, "missing_outliers"),
    ('{"outliers":["x"],"is_outlier":1,"reas', None, None, "not_json"),
    ('[1]', None, None, "not_object"),
    ('Error: backend timed out', None, None, "not_json"),
    ('Sure! {"outliers":[],"is_outlier":0,"reason":"r"}', None, None, "not_json"),
    ('```json\n{"outliers":[],"is_outlier":0,"reason":"r"}\n```', None, None, "not_json"),
    ('{"outliers":[],"is_outlier":True,"reason":"r"}', None, None, "not_json"),
    ('{"outliers":"x","is_outlier":1,"reason":"r"}', 1, 1, "bad_outliers"),
    ('{"outliers":["x"],"is_outlier":1}', 1, 1, "missing_reason"),
    ('{"outliers":[],"is_outlier":0,"reason":"r"}], [{}', None, None, "not_json"),
    ('{"outliers":[],"is_outlier":0,"reason":"r"}}, {"a":{}', None, None, "not_json"),
    ('{"outliers":[],"is_outlier":0,"reason":"r"}, 1', None, None, "not_json"),
    ("", None, None, "not_json"),
    (None, None, None, "no_response"),
]


def test_reply_table(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(REPLIES)], "i int, response string")
    out = df.select("i", read_reply("response").alias("p"), model_prediction("response").alias("m"),
                    reply_problem("response").alias("problem")).orderBy("i").collect()
    for row, (text, flag, pred, problem) in zip(out, REPLIES):
        assert row.p.is_outlier == flag, text
        assert row.m == pred, text
        assert row.problem == problem, text


def test_parsed_fields_and_errors(spark):
    df = spark.createDataFrame(
        [('{"outliers":[" Kayak "],"is_outlier":1,"reason":"Leisure – not needed"}',),
         ("Error: rate limited",), (None,), ("nonsense",)], "response string")
    rows = df.select(read_reply("response").alias("p"), reply_error("response").alias("e")).collect()
    assert rows[0].p.outliers == [" Kayak "] and rows[0].p.reason == "Leisure – not needed"
    assert rows[0].e is None
    assert [r.e for r in rows[1:]] == ["Error: rate limited", "no response", "unparsable"]
    assert all(r.p.outliers is None for r in rows[1:])


LISTS = [
    ('["a", "b"]', ["a", "b"]),
    ("['a', 'b']", ["a", "b"]),
    ('["a", "a", " b "]', ["a", "a", " b "]),
    ('["caf\\u00e9"]', ["café"]),
    ("[]", []),
    ("('a', 'b')", None),
    ("list(map(str, ['a']))", None),
    ("[a, b]", None),
    ('["a", "b"', None),
    ('["a"] trailing', None),
    ("[1, 2]", None),
    ('["a", null]', None),
    ("['a', true]", None),
    ('[["a"]]', None),
    (None, None),
]


def test_decode_lists(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LISTS)], "i int, t string")
    out = df.select("i", decode_product_list("t").alias("a")).orderBy("i").collect()
    assert [r.a for r in out] == [expected for _, expected in LISTS]


def test_render_prompt(spark):
    template = "Rules {{json}}\nItems:\n{products}\nEnd"
    df = spark.createDataFrame([(["a {x}", None, "b"],), ([],)], "p array<string>")
    out = [r.prompt for r in df.select(render_prompt("p", template).alias("prompt")).collect()]
    assert out == ["Rules {json}\nItems:\na {x}\nb\nEnd", "Rules {json}\nItems:\n\nEnd"]
    with pytest.raises(ValueError):
        df.select(render_prompt("p", "no placeholder"))
