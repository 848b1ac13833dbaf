"""Typed ingestion with quarantine of rows that break the source schema.

Every stored row is checked against the schema's rules: required values,
text limits, unique keys, unique emails and references to loaded parents.
Rows that pass are written as typed tables; the others are written to a
quarantine table with every rule they broke. Values are stored unchanged.

Failures cascade: an order is checked against the *loaded* customers, and a
line against the loaded orders and products, so each table is written and
read back before the next one is checked.

A key shared by exact copies loads one copy (the first stored one, by file
and row position) and quarantines the rest; a key shared by differing rows
quarantines all of them. Keys are counted first, and what is found about the
repeated ones is written before the rows meet it. Its size is then known: while
it is small it is broadcast, and whole rows are shuffled for their references only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.quality import MAX_LENGTHS, PRIMARY_KEYS, REQUIRED_COLUMNS
from ordermart.sources.tables import TABLE_SCHEMAS, conformed_columns

RULES_COLUMN = "rules"


@dataclass(frozen=True)
class Reference:
    """A column that must name a loaded row of another table."""

    column: str
    parent_table: str
    parent_key: str
    rule: str


REFERENCES = {
    "store_orders": (Reference("customer_id", "customers", "customer_id", "missing_customer"),),
    "order_items": (
        Reference("order_id", "store_orders", "order_id", "missing_order"),
        Reference("product_id", "products", "product_id", "missing_product"),
    ),
}

# Tables in dependency order: parents before children.
LOAD_ORDER = ("customers", "products", "store_orders", "order_items")


def read_with_position(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The stored table with declared types plus ``_pos``, its file and row position."""
    raw = spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet")
    pos = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return raw.select(*conformed_columns(raw, table), pos.alias("_pos"))


def _rule(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def row_rules(df: DataFrame, table: str) -> list[Column]:
    """Per-row rules that need no other row: required values and text limits."""
    rules = [_rule(F.col(PRIMARY_KEYS[table]).isNull(), f"not_null:{PRIMARY_KEYS[table]}")]
    rules += [_rule(F.col(c).isNull(), f"not_null:{c}") for c in REQUIRED_COLUMNS[table]]
    rules += [_rule(F.char_length(c) > n, f"max_length:{c}") for c, n in MAX_LENGTHS.get(table, ())]
    return rules


def key_rules(df: DataFrame, table: str, work: str) -> DataFrame:
    """Adds ``_dup_copy`` and ``_key_conflict`` flags for repeated keys.

    Writes the repeated keys, and whether their rows are all equal and which
    is stored first, below ``work``. A null key breaks a rule of its own and
    repeats nothing.
    """
    spark, key = df.sparkSession, PRIMARY_KEYS[table]
    keys, details = f"{work}/{table}_keys", f"{work}/{table}_details"
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    repeated.write.mode("overwrite").parquet(keys)
    row = F.struct(*[c for c in df.columns if c != "_pos"])
    (
        df.join(spark.read.parquet(keys), key, "left_semi")
        .groupBy(F.col(key).alias("_k"))
        .agg(F.min(row).eqNullSafe(F.max(row)).alias("_same"), F.min("_pos").alias("_first"))
        .write.mode("overwrite")
        .parquet(details)
    )
    found = df.join(spark.read.parquet(details), F.col(key) == F.col("_k"), "left")
    return found.withColumns(
        {"_dup_copy": F.col("_same") & (F.col("_pos") != F.col("_first")), "_key_conflict": ~F.col("_same")}
    ).drop("_k", "_same", "_first")


def shared_email_flag(df: DataFrame) -> DataFrame:
    """Adds ``_shared_email``: the exact email is held by another customer_id."""
    shared = (
        df.where(F.col("email").isNotNull())
        .groupBy(F.col("email").alias("_email"))
        .agg(F.count_distinct("customer_id").alias("_ids"))
        .where(F.col("_ids") > 1)
        .select("_email", F.lit(True).alias("_shared_email"))
    )
    joined = df.join(shared, df["email"] == shared["_email"], "left").drop("_email")
    return joined.withColumn("_shared_email", F.coalesce("_shared_email", F.lit(False)))


def reference_flags(df: DataFrame, table: str, loaded: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """Left-joins each reference to the loaded parent keys; returns flag rules.

    Loaded keys are unique by construction (a repeated key loads at most one
    copy), so the left join never multiplies rows.
    """
    rules = []
    for ref in REFERENCES.get(table, ()):
        flag = f"_has_{ref.column}"
        parent = loaded[ref.parent_table].select(F.col(ref.parent_key).alias(f"_p_{ref.column}"))
        df = df.join(parent, df[ref.column] == parent[f"_p_{ref.column}"], "left").withColumn(
            flag, F.col(f"_p_{ref.column}").isNotNull()
        ).drop(f"_p_{ref.column}")
        rules.append(_rule(~F.col(flag), ref.rule))
    return df, rules


def flag_table(df: DataFrame, table: str, loaded: dict[str, DataFrame], work: str) -> DataFrame:
    """The table's rows with ``rules``: every rule each row broke (empty if none)."""
    data_cols = [c for c in df.columns if c != "_pos"]
    rules = row_rules(df, table)
    flagged = key_rules(df, table, work)
    rules += [_rule(F.col("_dup_copy"), "duplicate_key"), _rule(F.col("_key_conflict"), "key_conflict")]
    if table == "customers":
        flagged = shared_email_flag(flagged)
        rules.append(_rule(F.col("_shared_email"), "shared_email"))
    flagged, ref_rules = reference_flags(flagged, table, loaded)
    rules += ref_rules
    return flagged.select(*data_cols, F.array_compact(F.array(*rules)).alias(RULES_COLUMN))


def _count_row(df: DataFrame, table: str, what: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(what).alias("what"), "n"
    )


def read_ingested(spark: SparkSession, out: str, table: str, outcome: str = "loaded") -> DataFrame:
    """A table's rows with that outcome: ``loaded``, or ``quarantined`` with the rules that each broke."""
    schema = T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField(RULES_COLUMN, T.ArrayType(T.StringType()))])
    rows = spark.read.schema(schema.add("outcome", "string")).parquet(f"{out.rstrip('/')}/{table}")
    return rows.where(F.col("outcome") == outcome).drop("outcome", *[RULES_COLUMN] * (outcome == "loaded"))


def ingest_tables(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Check, load and quarantine the four tables; one summary row per table.

    Writes each table once below ``out``, its loaded and its quarantined rows in
    folders of their own (see ``read_ingested``), replacing any earlier output.
    Returns the written summary: table_name, rows_read, rows_loaded and
    rows_quarantined, counted from the written tables.
    """
    out = out.rstrip("/")
    loaded: dict[str, DataFrame] = {}
    summaries = []
    for table in LOAD_ORDER:
        flagged = flag_table(read_with_position(spark, path, table), table, loaded, f"{out}/_repeated")
        outcome = F.when(F.size(RULES_COLUMN) == 0, "loaded").otherwise("quarantined")
        flagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/{table}")
        loaded[table] = read_ingested(spark, out, table)
        summaries += [
            _count_row(spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet"), table, "read"),
            _count_row(loaded[table], table, "loaded"),
            _count_row(read_ingested(spark, out, table, "quarantined"), table, "quarantined"),
        ]
    parts = summaries[0]
    for s in summaries[1:]:
        parts = parts.unionByName(s)
    summary = parts.groupBy("table_name").agg(
        F.sum(F.when(F.col("what") == "read", F.col("n"))).cast("long").alias("rows_read"),
        F.sum(F.when(F.col("what") == "loaded", F.col("n"))).cast("long").alias("rows_loaded"),
        F.sum(F.when(F.col("what") == "quarantined", F.col("n"))).cast("long").alias("rows_quarantined"),
    )
    summary.coalesce(1).write.mode("overwrite").parquet(f"{out}/_summary")
    return spark.read.parquet(f"{out}/_summary")


# ------------------------------------------------------------ SQL restatements
# The summary in DuckDB SQL: a key loads one row when its copies are all
# equal and that row passes the row rules and references loaded parents.


def _row_ok_sql(table: str) -> str:
    conds = [f"{PRIMARY_KEYS[table]} IS NOT NULL"]
    conds += [f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[table]]
    conds += [f"coalesce(length({c}), 0) <= {n}" for c, n in MAX_LENGTHS.get(table, ())]
    return " AND ".join(conds)


def _ingest_sql() -> str:
    refs = {
        "customers": "email IS NULL OR email NOT IN (SELECT email FROM shared)",
        "products": "true",
        "store_orders": "customer_id IN (SELECT customer_id FROM loaded_customers)",
        "order_items": "order_id IN (SELECT order_id FROM loaded_store_orders)"
        " AND product_id IN (SELECT product_id FROM loaded_products)",
    }
    ctes = [
        "shared AS (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email"
        " HAVING count(DISTINCT customer_id) > 1)"
    ]
    for table in LOAD_ORDER:
        key = PRIMARY_KEYS[table]
        ctes.append(
            f"loaded_{table} AS (SELECT d.* FROM (SELECT DISTINCT * FROM {table}) d"
            f" JOIN (SELECT {key} AS k, count(*) AS v FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}) s"
            f" ON s.k IS NOT DISTINCT FROM d.{key}"
            f" WHERE s.v = 1 AND {_row_ok_sql(table)} AND ({refs[table]}))"
        )
    rows = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_read,"
        f" CAST((SELECT count(*) FROM loaded_{t}) AS BIGINT) AS rows_loaded,"
        f" CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM loaded_{t}) AS BIGINT) AS rows_quarantined"
        for t in LOAD_ORDER
    )
    return "WITH " + ",\n".join(ctes) + "\n" + rows


INGEST_RETAIL_TABLES_SQL = _ingest_sql()
