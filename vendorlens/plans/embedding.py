"""Stage one: the embedded purchase table.

The table holds every purchase line, its embedding text
(``VENDOR_NAME || '_' || PSG_Description``) and one vector per line. It is
built with catalog steps that can be rerun: create it if absent, add the
vector column if missing, then backfill vectors. Each distinct text is sent
to the embedder once and the vectors are joined back, since purchase texts
repeat heavily. A backfill can run in hash chunks of texts, saving after
each, so an interrupted run resumes with only the texts still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.text import TEXT, embedding_text
from vendorlens.operators.embedders import HashingEmbedder, distinct_texts, embed_texts
from vendorlens.session import materialize, scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import add_column, create_if_absent, overwrite_table, swap_in

VECTOR = "embedding_output"


def with_embedding_text(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(TEXT, embedding_text())


def embedding_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with its embedding text appended."""
    return with_embedding_text(read_table(spark, data_dir, "purchase_orders"))


def embed_text(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """One vector per distinct non-NULL purchase text."""
    texts = distinct_texts(embedding_text_rows(spark, data_dir), TEXT)
    return embed_texts(texts, TEXT, embedder or HashingEmbedder(), VECTOR)


def create_embedded_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Create ``table`` from the purchase lines and their text, only if no
    table of that name exists."""
    return create_if_absent(spark, table, embedding_text_rows(spark, data_dir))


def missing_count(spark: SparkSession, table: str) -> int:
    return spark.table(table).where(F.col(VECTOR).isNull() & F.col(TEXT).isNotNull()).count()


def backfill_vectors(spark: SparkSession, table: str, embedder=None, only_missing: bool = False,
                     chunks: int = 1) -> DataFrame:
    """Set the vector of every row of ``table`` from its text.

    With ``only_missing`` rows that hold a vector keep it, and a text that has a
    vector in any row is not sent again: its other rows take that vector. A table
    with nothing missing is left as it is. Texts are processed in ``chunks`` hash
    chunks; the table is replaced after each, so a stopped run loses one chunk.
    """
    embedder = embedder or HashingEmbedder()
    if only_missing and missing_count(spark, table) == 0:
        return spark.table(table)
    for chunk in range(chunks):
        current = spark.table(table)
        dtype = current.schema[VECTOR].dataType
        in_chunk = current.where(F.col(TEXT).isNotNull() & (text_chunk(chunks) == chunk))
        if only_missing:
            held = F.max(VECTOR).alias("_held")
            lacking = materialize(in_chunk.groupBy(TEXT).agg(held, F.count_if(F.col(VECTOR).isNull()).alias("_missing"))
                                  .where("_missing > 0").drop("_missing"))
            sent = embed_texts(lacking.where("_held IS NULL").select(TEXT), TEXT, embedder, "_new")
            vectors = (lacking.where("_held IS NOT NULL").withColumnRenamed("_held", "_new")
                       .unionByName(sent.withColumn("_new", F.col("_new").cast(dtype))))
            value = F.coalesce(F.col(VECTOR), F.col("_new"))
        else:
            vectors = embed_texts(distinct_texts(in_chunk, TEXT), TEXT, embedder, "_new")
            value = F.when(F.col(TEXT).isNotNull(), F.coalesce(F.col("_new").cast(dtype), F.col(VECTOR)))
        updated = current.join(materialize(vectors), TEXT, "left").withColumn(VECTOR, value)
        swap_in(spark, table, updated.select(*current.columns))
    return spark.table(table)


def text_chunk(chunks: int) -> Column:
    """The hash chunk of a row's text."""
    return F.pmod(F.xxhash64(F.col(TEXT)), F.lit(chunks))


def embed_purchases_into(spark: SparkSession, data_dir: str, table: str, embedder=None) -> DataFrame:
    """Create if absent, add the vector column if missing, fill every
    missing vector. A rerun finds nothing missing and changes nothing."""
    create_embedded_table(spark, data_dir, table)
    add_column(spark, table, VECTOR, "array<double>")
    return backfill_vectors(spark, table, embedder, only_missing=True)


def embed_purchases(spark: SparkSession, data_dir: str, table: str | None = None, embedder=None) -> DataFrame:
    target = table or f"{scratch_database(spark)}.embedded_purchases"
    return embed_purchases_into(spark, data_dir, target, embedder)


def create_if_absent_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    target = table or f"{scratch_database(spark)}.embedded_purchases"
    return create_embedded_table(spark, data_dir, target)


def add_column_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    target = table or f"{scratch_database(spark)}.embedded_purchases"
    create_embedded_table(spark, data_dir, target)
    return add_column(spark, target, VECTOR, "array<double>")


def backfill_embeddings(spark: SparkSession, data_dir: str, table: str | None = None,
                        embedder=None, only_missing: bool = False) -> DataFrame:
    """Create, add the column, then backfill every row's vector."""
    target = table or f"{scratch_database(spark)}.embedded_purchases"
    add_column_job(spark, data_dir, target)
    return backfill_vectors(spark, target, embedder, only_missing=only_missing)


def overwrite_scored_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Save the scored rows under a name, replacing data and schema."""
    from vendorlens.plans.screen import scored_purchases

    target = table or f"{scratch_database(spark)}.scored_purchases"
    return overwrite_table(scored_purchases(spark, data_dir, save=False), target)


def text_embeddings(lines: DataFrame, embedder=None) -> DataFrame:
    """The saved vector of each distinct text of ``lines``, each embedded once."""
    return materialize(embed_texts(distinct_texts(lines, TEXT), TEXT, embedder or HashingEmbedder(), VECTOR))


# Reference SQL (DuckDB dialect) for the embedding text and the hashing
# embedder: tokens are the runs of [a-z0-9] in the lower-cased text.
EMBEDDING_TEXT_SQL = """
SELECT *, VENDOR_NAME || '_' || PSG_Description AS embedding_input_string FROM purchase_orders
"""

EMBED_TEXT_SQL = """
WITH t AS (
  SELECT DISTINCT VENDOR_NAME || '_' || PSG_Description AS embedding_input_string
  FROM purchase_orders WHERE VENDOR_NAME IS NOT NULL AND PSG_Description IS NOT NULL),
tok AS (
  SELECT embedding_input_string, unnest(regexp_extract_all(lower(embedding_input_string), '[a-z0-9]+')) AS token
  FROM t),
dims AS (SELECT range AS j FROM range(16)),
s AS (
  SELECT t.embedding_input_string, dims.j,
         coalesce(sum(CAST(('0x' || substr(md5(tok.token || ':' || CAST(dims.j AS VARCHAR)), 1, 4)) AS INTEGER)
                      / 32768.0 - 1.0), 0.0) AS v
  FROM t CROSS JOIN dims
  LEFT JOIN tok ON tok.embedding_input_string = t.embedding_input_string
  GROUP BY t.embedding_input_string, dims.j)
SELECT embedding_input_string, list(CAST(v AS DOUBLE) ORDER BY j) AS embedding_output
FROM s GROUP BY embedding_input_string
"""

# The embedded table after its steps: created, with the vector column added
# (all NULL), and backfilled (every text's hashing vector).
CREATED_TABLE_SQL = EMBEDDING_TEXT_SQL

ADDED_COLUMN_SQL = """
SELECT *, VENDOR_NAME || '_' || PSG_Description AS embedding_input_string,
       CAST(NULL AS DOUBLE[]) AS embedding_output
FROM purchase_orders
"""

BACKFILLED_TABLE_SQL = f"""
WITH p AS ({EMBEDDING_TEXT_SQL}),
e AS ({EMBED_TEXT_SQL})
SELECT p.*, e.embedding_output FROM p LEFT JOIN e USING (embedding_input_string)
"""
