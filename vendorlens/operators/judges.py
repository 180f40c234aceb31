"""Pluggable language-model judges and the batch call.

A judge is a picklable factory returning a callable ``judge(prompt, items)
-> reply text``. A chat model uses the prompt; a stand-in may use the items.
:func:`call_judge` runs it in an iterator pandas UDF, so the backend is set
up once per task and Arrow batches carry the rows. Each call is wrapped: an
exception becomes ``Error: <message>`` in an ``error`` column and the batch
goes on. The UDF is nondeterministic, so Catalyst never duplicates or
reorders calls, and the caller materialises the raw replies before parsing,
so every row is judged exactly once per run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.functions.replies import model_prediction
from vendorlens.operators.joins import estimated_bytes

CALL_RESULT = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

DENY_REASON = "Items named in the deny list do not fit the operator's purchases."
# Largest deny list a stand-in judge carries into every task.
MAX_DENY_BYTES = 16 * 1024 * 1024


def _norm(s: str) -> str:
    """Trimmed of spaces at both ends and lower-cased, as Spark's
    ``lower(trim(s))``."""
    return s.strip(" ").lower()


class DenyListJudge:
    """Stand-in judge: flags the items whose trimmed, lower-cased text is on
    a deny list, and replies with a JSON object as a chat model would."""

    def __init__(self, deny: list[str], raise_on: str | None = None, reason: str = DENY_REASON):
        self.deny = sorted({_norm(d) for d in deny if d is not None})
        self.raise_on = _norm(raise_on) if raise_on is not None else None
        self.reason = reason

    def __call__(self) -> Callable[[str, list], str]:
        deny = frozenset(self.deny)
        raise_on = self.raise_on
        reason = self.reason

        def judge(prompt: str, items: list) -> str:
            items = [i for i in (items if items is not None else []) if i is not None]
            if raise_on is not None and any(_norm(i) == raise_on for i in items):
                raise RuntimeError(f"judge failed on item {raise_on!r}")
            hits = [i for i in items if _norm(i) in deny]
            return json.dumps({"outliers": hits, "is_outlier": 1 if hits else 0, "reason": reason},
                              ensure_ascii=False)

        return judge


def off_domain_names(product_groups: DataFrame, category: str = "off_domain") -> list[str]:
    """Lower-cased names of the catalogue's groups in ``category``.

    The catalogue is a small dimension table; its size is checked before
    the names are brought to the driver to build a stand-in judge.
    """
    names = (product_groups.where(F.col("category") == category)
             .select(F.lower(F.col("psg_name")).alias("name")).where(F.col("name").isNotNull()).distinct())
    size = estimated_bytes(names)
    if size > MAX_DENY_BYTES:
        raise ValueError(f"deny list of {size} bytes is too large for a stand-in judge")
    return [r["name"] for r in names.collect()]


def deny_list_judge(product_groups: DataFrame, raise_on: str | None = None) -> DenyListJudge:
    return DenyListJudge(off_domain_names(product_groups), raise_on=raise_on)


def judge_udf(factory: Callable[[], Callable[[str, list], str]], concurrency: int = 1):
    """Iterator pandas UDF (prompt, items) -> struct<response, error>.

    Within a task at most ``concurrency`` calls are in flight at once, in a
    thread pool; replies keep their rows' order.
    """

    @F.pandas_udf(CALL_RESULT)
    def call(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        judge = factory()

        def one(args):
            prompt, its = args
            try:
                return judge(prompt, list(its) if its is not None else []), None
            except Exception as exc:
                return None, f"Error: {exc}"

        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for prompts, items in batches:
                pairs = list(zip(prompts.tolist(), items.tolist()))
                results = list(pool.map(one, pairs)) if pool else [one(p) for p in pairs]
                yield pd.DataFrame({"response": [r for r, _ in results], "error": [e for _, e in results]})
        finally:
            if pool:
                pool.shutdown()

    return call.asNondeterministic()


def call_judge(rows: DataFrame, factory, prompt: Column, items: Column,
               rows_per_task: int = 64, concurrency: int = 1) -> DataFrame:
    """Append ``response``, ``error`` and ``model_prediction`` to ``rows``.

    Rows are spread over ``ceil(rows / rows_per_task)`` tasks so slow model
    calls run in parallel; the raw replies are materialised once.
    """
    from vendorlens.session import materialize

    n = rows.count()
    parts = max(1, -(-n // rows_per_task))
    called = (rows.repartition(parts)
              .withColumn("_call", judge_udf(factory, concurrency)(prompt, items)))
    called = materialize(called)
    return (called.withColumn("response", F.col("_call.response"))
            .withColumn("error", F.col("_call.error"))
            .withColumn("model_prediction",
                        F.when(F.col("error").isNull(), model_prediction(F.col("response"))))
            .drop("_call"))
