"""Declared schemas of the tables the jobs read and write.

Readers apply these instead of inferring, so a file whose columns do not
match fails loudly rather than being silently cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

VECTOR = T.ArrayType(T.DoubleType())
STRINGS = T.ArrayType(T.StringType())

PURCHASE_ORDERS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("po_number", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("VENDOR_NAME", T.StringType()),
    T.StructField("psg_code", T.StringType()),
    T.StructField("PSG_Description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("extracted_at", T.TimestampType()),
])

TEXT_VECTORS = T.StructType([
    T.StructField("embedding_input_string", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("dims", T.IntegerType()),
    T.StructField("embedding_output", VECTOR),
    T.StructField("embedded_at", T.TimestampType()),
])

PRODUCT_GROUPS = T.StructType([
    T.StructField("psg_code", T.StringType()),
    T.StructField("psg_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_of_measure", T.StringType()),
    T.StructField("commodity_code", T.LongType()),
    T.StructField("active", T.BooleanType()),
])

LABELLED_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("products", T.StringType()),
    T.StructField("ground_truth", T.IntegerType()),
    T.StructField("label_source", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

JUDGE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("products", STRINGS),
    T.StructField("model", T.StringType()),
    T.StructField("prompt_version", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

GIVEN_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])

DECLARED = {
    "purchase_orders": PURCHASE_ORDERS,
    "text_vectors": TEXT_VECTORS,
    "product_groups": PRODUCT_GROUPS,
    "labelled_lists": LABELLED_LISTS,
    "judge_replies": JUDGE_REPLIES,
    "embeddings": GIVEN_VECTORS,
    "labels": LABELS,
}

PURCHASE_COLUMNS = [f.name for f in PURCHASE_ORDERS.fields]
