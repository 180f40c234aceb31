"""Parsing and checking judge replies with native Spark expressions.

A reply is meant to be a JSON object with ``outliers`` (array of strings),
``reason`` (string) and an optional binary ``is_outlier``. Models also send
prose around the object, code fences, cut-off text, other JSON values or
error text; only a reply that is wholly one JSON object is read.

Parsing uses Spark's VARIANT type (``try_parse_json``), which is strict JSON
(no single quotes, no NaN) and keeps each value's JSON type, so ``1``,
``1.0``, ``true`` and ``"1"`` can be told apart. Its parser ignores text
after the first complete value, so the reply is parsed twice, as the only element
of an array and as the only value of an object: text after the reply breaks one
of them. :func:`read_reply` parses a reply once for all that can be read from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def whole_json(response: Column | str) -> Column:
    """The reply as a VARIANT when the whole text is one JSON value, else NULL."""
    r = _col(response)
    both = F.struct(F.try_parse_json(F.concat(F.lit("["), r, F.lit("]"))).alias("list"),
                    F.try_parse_json(F.concat(F.lit('{"reply":'), r, F.lit("}"))).alias("object"))
    alone = lambda p: p["list"].isNotNull() & F.try_variant_get(p["list"], "$[1]", "variant").isNull()
    return _with(both, lambda p: F.when(alone(p), F.try_variant_get(p["object"], "$.reply", "variant")))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(variant_type(v), F.lit("OBJECT")), F.lit(False))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _is_numeric(type_name: Column) -> Column:
    return type_name.isin(*NUMERIC_TYPES) | F.startswith(type_name, F.lit("DECIMAL"))


def flag_value(obj: Column) -> Column:
    """Binary flag from ``is_outlier``: 1 for 1, 1.0 or true; 0 for 0, 0.0 or
    false; NULL for any other value and when the key is missing."""
    f = _field(obj, "is_outlier")
    t = variant_type(f)
    num = F.try_variant_get(f, "$", "double")
    return (F.when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean").cast("int"))
            .when(_is_numeric(t) & (num == 1.0), F.lit(1))
            .when(_is_numeric(t) & (num == 0.0), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def has_key(obj: Column, name: str) -> Column:
    return _field(obj, name).isNotNull()


def _string_array_ok(f: Column) -> Column:
    t = variant_type(f)
    arr = F.try_variant_get(f, "$", "array<string>")
    no_nulls = ~F.exists(arr, lambda x: x.isNull())
    return ((t == "ARRAY<STRING>") & no_nulls) | ((t == "ARRAY<VOID>") & (F.size(arr) == 0))


def outliers(obj: Column) -> Column:
    """``outliers`` as written when it is an array of strings, else NULL."""
    f = _field(obj, "outliers")
    return F.when(F.coalesce(_string_array_ok(f), F.lit(False)), F.try_variant_get(f, "$", "array<string>"))


def reason(obj: Column) -> Column:
    f = _field(obj, "reason")
    return F.when(variant_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _problem(r: Column, v: Column) -> Column:
    """First contract rule that reply ``r``, parsed as ``v``, breaks."""
    flag = _field(v, "is_outlier")
    flag_ok = flag.isNull() | (_is_numeric(variant_type(flag)) & F.try_variant_get(flag, "$", "double").isin(0.0, 1.0))
    return (F.when(r.isNull(), F.lit("no_response"))
            .when(v.isNull(), F.lit("not_json"))
            .when(~_is_object(v), F.lit("not_object"))
            .when(~has_key(v, "outliers"), F.lit("missing_outliers"))
            .when(~F.coalesce(_string_array_ok(_field(v, "outliers")), F.lit(False)), F.lit("bad_outliers"))
            .when(~has_key(v, "reason"), F.lit("missing_reason"))
            .when(F.coalesce(variant_type(_field(v, "reason")) != "STRING", F.lit(True)), F.lit("bad_reason"))
            .when(~F.coalesce(flag_ok, F.lit(False)), F.lit("bad_flag")))


def read_reply(response: Column | str) -> Column:
    """All that a reply says, from one parse: struct<outliers, is_outlier, reason,
    prediction, problem, error>.

    The first three are NULL unless the reply is wholly an object. ``prediction`` is
    the flag, or 0 when an object has none. ``problem`` is the first rule of the
    reply contract that it breaks, ``error`` why it gives no verdict.
    """
    r = _col(response)

    def fields(v: Column) -> Column:
        missing = F.when(~has_key(v, "is_outlier"), F.lit(0)).otherwise(flag_value(v))
        error = F.when(r.isNull(), F.lit("no response")).when(F.startswith(r, F.lit("Error:")), r).otherwise(F.lit("unparsable"))
        return F.struct(*[F.when(_is_object(v), c).alias(name) for name, c in (
            ("outliers", outliers(v)), ("is_outlier", flag_value(v)), ("reason", reason(v)), ("prediction", missing))],
            _problem(r, v).alias("problem"), F.when(~_is_object(v), error).alias("error"))

    return _with(whole_json(r), fields)


def model_prediction(response: Column | str) -> Column:
    """Flag of a reply: NULL unless wholly an object, 0 when the key is missing."""
    return read_reply(response)["prediction"]


def reply_error(response: Column | str) -> Column:
    """Why a reply gives no verdict: its error text, 'no response' or
    'unparsable'; NULL when it is wholly a JSON object."""
    return read_reply(response)["error"]


def reply_problem(response: Column | str) -> Column:
    """First contract rule the reply breaks, NULL when it meets the contract."""
    return read_reply(response)["problem"]


def meets_contract(response: Column | str) -> Column:
    return reply_problem(response).isNull()
