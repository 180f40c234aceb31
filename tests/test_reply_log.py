"""Reply-log jobs against a row-by-row Python reading of the same replies."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from vendorlens.plans import evaluation, replies


def _strict(text):
    """The reply as a Python value if the whole text is one JSON value."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None


def _flag(obj):
    if "is_outlier" not in obj:
        return None
    v = obj["is_outlier"]
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)) and v in (0, 1):
        return int(v)
    return None


def _expected(text):
    obj = _strict(text)
    if not isinstance(obj, dict):
        return None, None, None, None
    outliers = obj.get("outliers")
    if not (isinstance(outliers, list) and all(isinstance(x, str) for x in outliers)):
        outliers = None
    reason = obj.get("reason") if isinstance(obj.get("reason"), str) else None
    prediction = 0 if "is_outlier" not in obj else _flag(obj)
    return outliers, _flag(obj), reason, prediction


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_predict(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    log = pq.read_table(f"{data_dir}/judge_replies.parquet").to_pandas()
    parsed = {r.reply_id: r for r in replies.parse_responses(spark, data_dir).collect()}
    preds = {r.reply_id: r.model_prediction for r in replies.extract_prediction(spark, data_dir).collect()}
    checks = {r.reply_id: r for r in replies.validate_responses(spark, data_dir).collect()}
    for rid, text in zip(log.reply_id, log.response):
        outliers, flag, reason, prediction = _expected(text)
        p = parsed[rid]
        assert (p.outliers, p.is_outlier, p.reason) == (outliers, flag, reason), text
        assert preds[rid] == prediction, text
        obj = _strict(text)
        valid = (isinstance(obj, dict) and isinstance(obj.get("outliers"), list)
                 and all(isinstance(x, str) for x in obj["outliers"]) and isinstance(obj.get("reason"), str)
                 and ("is_outlier" not in obj or (not isinstance(obj["is_outlier"], bool)
                                                  and obj["is_outlier"] in (0, 1))))
        assert checks[rid].valid == valid, text


def test_eval_rows_and_judges(spark, data_root):
    data_dir = f"{data_root}/odd"
    log = pq.read_table(f"{data_dir}/judge_replies.parquet").to_pandas()
    labels = pq.read_table(f"{data_dir}/labelled_lists.parquet").to_pandas()
    ev = log[(log.request_kind == "eval") & log.list_id.notna()]
    final = ev.sort_values(["request_id", "attempt", "reply_id"], ascending=[True, False, True]) \
        .groupby("request_id").head(1)
    chosen = final.sort_values(["list_id", "model", "requested_at", "request_id"],
                               ascending=[True, True, False, False]).groupby(["list_id", "model"]).head(1)
    got = {(r.list_id, r.model): r for r in evaluation.judge_eval_rows(spark, data_dir).collect()}
    merged = chosen.merge(labels[["list_id", "vendor", "ground_truth"]], on="list_id")
    assert len(got) == len(merged)
    for _, r in merged.iterrows():
        g = got[(r.list_id, r.model)]
        assert g.model_response == r.response
        assert g.model_prediction == _expected(r.response)[3]
