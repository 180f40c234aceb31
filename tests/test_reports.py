"""Reports over the scored table against pandas versions of the same report.

The scored table comes from the Spark screen (itself checked against NumPy
in test_screen); each report is recomputed here from its rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from vendorlens.plans import reports, review
from vendorlens.plans.screen import scored_purchases

V = "VENDOR_NAME"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def scored(spark, odd):
    return scored_purchases(spark, odd).drop("embedding_output").toPandas()


def _rows(df, key):
    out = df.toPandas().sort_values(key).reset_index(drop=True)
    return out


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_summary(spark, odd, scored):
    got = reports.anomaly_summary(spark, odd).first()
    assert got.n_rows == len(scored)
    assert got.n_scored == scored.reconstruction_error.notna().sum()
    assert got.n_flagged == scored.is_anomaly.sum()
    assert got.n_vendors == scored[V].nunique()
    assert got.n_vendors_flagged == scored.loc[scored.is_anomaly, V].nunique()


def test_vendor_rates(spark, odd, scored):
    got = _rows(reports.vendor_anomaly_rates(spark, odd), V)
    for _, r in got.iterrows():
        part = scored[scored[V] == r[V]]
        errs = part.reconstruction_error.dropna().to_numpy()
        assert r.n_rows == len(part) and r.n_scored == len(errs) and r.n_flagged == part.is_anomaly.sum()
        if len(errs):
            assert _close(r.threshold, float(np.percentile(errs, 99)))
            assert _close(r.max_error, float(errs.max()))
        else:
            assert pd.isna(r.threshold) and pd.isna(r.flag_rate)


def test_flagged_vendor_lists(spark, odd, scored):
    lists = {r.vendor: r.products for r in review.vendor_product_lists(spark, odd).collect()}
    flagged = set(scored.loc[scored.is_anomaly, V])
    assert set(lists) == flagged
    for v in flagged:
        expected = sorted(set(scored.loc[(scored[V] == v) & scored.PSG_Description.notna(), "PSG_Description"]))
        assert lists[v] == expected
    report = {r[V]: r for r in reports.vendor_outlier_report(spark, odd).collect()}
    assert set(report) == set(scored[V])
    for v, r in report.items():
        f = scored[(scored[V] == v) & scored.is_anomaly]
        assert r.n_flagged_described == f.PSG_Description.notna().sum()
        assert r.flagged_products == sorted(set(f.PSG_Description.dropna()))
    work = reports.review_workload(spark, odd).first()
    assert work.n_vendors_sent == len(lists) and work.n_vendors_total == scored[V].nunique()
    assert work.n_items == sum(len(p) for p in lists.values())
    assert work.list_chars == sum(len("\n".join(p)) for p in lists.values())


def test_ties_and_top(spark, odd, scored):
    tied = {r[V]: r for r in reports.tied_top_vendors(spark, odd).collect()}
    for v, part in scored.groupby(V):
        errs = part.reconstruction_error.dropna()
        if len(errs) and errs.max() > 0 and not part.is_anomaly.any():
            r = tied.pop(v)
            top = errs.max()
            assert r.n_top == (abs(errs - top) <= 1e-9 * abs(top)).sum()
            assert r.quota == math.ceil(0.01 * (len(errs) - 1))
    assert not tied
    top = reports.top_anomalies_per_vendor(spark, odd, k=3).toPandas()
    s = scored[scored.reconstruction_error.notna()].copy()
    s["rank"] = s.groupby(V).reconstruction_error.rank(method="dense", ascending=False).astype(int)
    expected = s[s["rank"] <= 3]
    assert len(top) == len(expected)
    assert sorted(zip(top[V], top.line_id, top["rank"])) == sorted(zip(expected[V], expected.line_id,
                                                                      expected["rank"]))


def test_money_and_months(spark, odd, scored):
    spend = {(r[V], r.currency): r for r in reports.flagged_spend(spark, odd).collect()}
    s = scored.assign(value=scored.quantity * scored.unit_price)
    for (v, c), part in s.groupby([V, "currency"]):
        if part.is_anomaly.any():
            r = spend.pop((v, c))
            assert r.n_flagged == part.is_anomaly.sum()
            assert _close(r.total_value, part.value.sum(min_count=1))
            assert _close(r.flagged_value, part.loc[part.is_anomaly, "value"].sum(min_count=1))
    assert not spend
    months = {r.month: r for r in reports.monthly_anomaly_trend(spark, odd).collect()}
    s["month"] = pd.to_datetime(s.order_date).dt.to_period("M").dt.to_timestamp().dt.date
    for m, part in s.groupby("month"):
        r = months.pop(m)
        assert (r.n_rows, r.n_scored, r.n_flagged) == (len(part), part.reconstruction_error.notna().sum(),
                                                       part.is_anomaly.sum())
        assert r.n_vendors_flagged == part.loc[part.is_anomaly, V].nunique()
    assert not months
