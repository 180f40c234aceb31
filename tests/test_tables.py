"""Catalog steps: create once, add a column once, backfill, overwrite, merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vendorlens.plans import embedding, quality
from vendorlens.operators.embedders import HashingEmbedder
from vendorlens.session import scratch_database
from vendorlens.sources import tables
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import add_column, create_if_absent, overwrite_table


class FailingEmbedder(HashingEmbedder):
    """The hashing embedder, except that it fails on some texts."""

    def __init__(self, texts: set[str]):
        super().__init__()
        self.texts = texts

    def column(self, text):
        failure = F.raise_error(F.concat(F.lit("no vector for "), text)).cast("array<double>")
        return F.when(text.isin(*self.texts), failure).otherwise(super().column(text))


def test_create_if_absent_never_overwrites(spark):
    name = f"{scratch_database(spark)}.t"
    first = spark.createDataFrame([(1, "a")], "id int, s string")
    other = spark.createDataFrame([(2.0,)], "x double")
    assert create_if_absent(spark, name, first).collect() == first.collect()
    again = create_if_absent(spark, name, other)
    assert again.columns == ["id", "s"] and again.collect() == first.collect()


def test_add_column_is_idempotent(spark):
    name = f"{scratch_database(spark)}.t"
    create_if_absent(spark, name, spark.createDataFrame([(1,), (2,)], "id int"))
    out = add_column(spark, name, "v", "array<double>")
    assert out.where(F.col("v").isNull()).count() == 2
    assert add_column(spark, name, "v", "array<double>").columns == ["id", "v"]
    with pytest.raises(ValueError):
        add_column(spark, name, "v", "string")


def test_overwrite_replaces_schema(spark):
    name = f"{scratch_database(spark)}.t"
    overwrite_table(spark.createDataFrame([(1, "a")], "id int, s string"), name)
    out = overwrite_table(spark.createDataFrame([(2.5,)], "x double"), name)
    assert out.columns == ["x"] and [r.x for r in out.collect()] == [2.5]
    # Saving rows read from the table itself.
    again = overwrite_table(spark.table(name).withColumn("y", F.col("x") * 2), name)
    assert [tuple(r) for r in again.collect()] == [(2.5, 5.0)]


def test_embedding_stage_rerun_and_resume(spark, sf0001):
    db = scratch_database(spark)
    full = embedding.embed_purchases(spark, sf0001, f"{db}.full")
    expected = sorted((r.line_id, str(r.extracted_at), r.embedding_input_string,
                       tuple(r.embedding_output) if r.embedding_output else None) for r in full.collect())
    assert len(expected) == read_table(spark, sf0001, "purchase_orders").count()
    rerun = embedding.embed_purchases(spark, sf0001, f"{db}.full")
    assert rerun.count() == len(expected)
    # An interrupted backfill, resumed, equals the uninterrupted one.
    part = f"{db}.part"
    embedding.create_embedded_table(spark, sf0001, part)
    add_column(spark, part, "embedding_output", "array<double>")
    last = spark.table(part).where(embedding.text_chunk(4) == 3).agg(F.min(embedding.TEXT)).first()[0]
    missing = embedding.missing_count(spark, part)
    with pytest.raises(Exception, match="no vector for"):
        embedding.backfill_vectors(spark, part, FailingEmbedder({last}), only_missing=True, chunks=4)
    assert 0 < embedding.missing_count(spark, part) < missing
    resumed = embedding.backfill_vectors(spark, part, only_missing=True)
    got = sorted((r.line_id, str(r.extracted_at), r.embedding_input_string,
                  tuple(r.embedding_output) if r.embedding_output else None) for r in resumed.collect())
    assert got == expected
    # NULL texts keep a NULL vector; others have 16 values.
    assert all((e is None) == (t is None) for _, _, t, e in got)
    assert all(len(e) == 16 for *_, e in got if e is not None)


def test_backfill_reuses_held_vectors(spark):
    """A row keeps its vector, and rows of the same text take it unsent."""
    name = f"{scratch_database(spark)}.t"
    rows = [(1, "a", [7.0]), (2, "a", None), (3, "b", None), (4, None, None), (5, "c", [1.0]), (6, "c", [2.0])]
    create_if_absent(spark, name, spark.createDataFrame(
        rows, f"id int, {embedding.TEXT} string, {embedding.VECTOR} array<double>"))
    out = embedding.backfill_vectors(spark, name, FailingEmbedder({"a", "c"}), only_missing=True)
    got = {r["id"]: r[embedding.VECTOR] for r in out.collect()}
    assert len(got.pop(3)) == 16
    assert got == {1: [7.0], 2: [7.0], 4: None, 5: [1.0], 6: [2.0]}


@pytest.mark.parametrize("step", ["write", "switch", "after"])
def test_stopped_replacement_keeps_all_rows(spark, monkeypatch, step):
    """A merge stopped at any step and started again gives the full table."""
    name = f"{scratch_database(spark)}.t"
    create_if_absent(spark, name, spark.range(10))
    more = spark.table(name).union(spark.range(10, 15))
    switch = tables.point_at

    def stopped(*args):
        if step == "after":
            switch(*args)
        raise KeyboardInterrupt

    if step == "write":
        failing = more.select(F.when(F.col("id") == 14, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
        with pytest.raises(Exception, match="stopped"):
            tables.swap_in(spark, name, failing)
    else:
        monkeypatch.setattr(tables, "point_at", stopped)
        with pytest.raises(KeyboardInterrupt):
            tables.swap_in(spark, name, more)
        monkeypatch.undo()
    assert spark.table(name).count() == (15 if step == "after" else 10)
    again = spark.table(name).union(spark.range(10, 15)).distinct()
    assert sorted(r.id for r in tables.swap_in(spark, name, again).collect()) == list(range(15))


def test_replacements_keep_the_version_before(spark):
    """Frames made before a replacement still read; older versions go."""
    db = scratch_database(spark)
    create_if_absent(spark, f"{db}.t", spark.range(1))
    for n in range(2, 6):
        before = spark.table(f"{db}.t")
        tables.swap_in(spark, f"{db}.t", spark.range(n))
        assert before.count() == n - 1 and spark.table(f"{db}.t").count() == n
    assert len([t for t in spark.catalog.listTables(db) if not t.isTemporary]) == 3
    with pytest.raises(ValueError):
        tables.swap_in(spark, f"{db}.t", spark.range(3).toDF("x"))


def test_merge_order_does_not_matter(spark, sf0001):
    po = read_table(spark, sf0001, "purchase_orders")
    expected = sorted(map(tuple, quality.latest_versions(po).select(*quality.PURCHASE_COLUMNS).collect()), key=repr)
    db = scratch_database(spark)
    late, early = po.where(F.col("extracted_at") >= "2025-01-01"), po.where(F.col("extracted_at") < "2025-01-01")
    for name, order in (("a", [early, late]), ("b", [late, early, late])):
        for extract in order:
            out = quality.merge_extract(spark, f"{db}.{name}", extract)
        assert sorted(map(tuple, out.select(*quality.PURCHASE_COLUMNS).collect()), key=repr) == expected


def test_clean_up_spares_the_files_in_use(spark):
    """After a restart, versions of the earlier run can go without losing a row."""
    db = scratch_database(spark)
    create_if_absent(spark, f"{db}.t", spark.range(1))
    for n in (3, 5):
        tables.swap_in(spark, f"{db}.t", spark.range(n))
    tables._versions.clear()  # as in a new process
    assert len(tables.drop_old_versions(spark, f"{db}.t")) == 1
    assert spark.table(f"{db}.t").count() == 5
    tables.swap_in(spark, f"{db}.t", spark.range(7))
    assert len(tables.drop_old_versions(spark, f"{db}.t")) == 1 and spark.table(f"{db}.t").count() == 7


def test_merge_rewrites_only_the_parts_of_its_keys(spark):
    db = scratch_database(spark)
    name = f"{db}.merged"
    rows = [(i, "old") for i in range(200)] + [(None, "old")]
    tables.merge_by_key(name, spark.createDataFrame(rows, "k long, v string"), ["k"])
    before = set(spark.table(name).inputFiles())
    batch = [(3, "new"), (None, "new"), (500, "new")]
    for _ in range(2):  # a replay changes nothing
        tables.merge_by_key(name, spark.createDataFrame(batch, "k long, v string"), ["k"])
    wanted = {k: v for k, v in rows} | {k: v for k, v in batch}
    found = tables.read_merged(spark, name).collect()
    assert len(found) == len(wanted) and {r.k: r.v for r in found} == wanted
    kept = before & set(spark.table(name).inputFiles())
    assert len(before) - 3 <= len(kept) < len(before)
    with pytest.raises(ValueError, match="partitioned"):
        tables.swap_in(spark, name, spark.table(name))


def test_merge_with_the_distinct_keys_at_hand(spark):
    name = f"{scratch_database(spark)}.merged"
    tables.merge_by_key(name, spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v long"), ["k"])
    rows = spark.createDataFrame([("a", 5), ("a", 6), (None, 7)], "k string, v long")
    tables.merge_by_key(name, rows, ["k"], distinct_keys=rows.select("k").distinct())
    found = {tuple(r) for r in tables.read_merged(spark, name).select("k", "v").collect()}
    assert found == {("a", 5), ("a", 6), ("b", 3), (None, 7)}
