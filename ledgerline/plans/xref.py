"""Account/customer/household cross-reference loads.

The monthly cross-reference workbooks arrive as sheet rows with every cell as
text (see ``sources.workbooks`` for reading .xlsx files into that shape).
``typed_xref`` turns them into a typed table; the load job appends it to a
history table partitioned by file, so reloading a file replaces it, and logs
each file loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import excel_serial_to_date, norm_code, pad_key, whole_number
from ..session import input_key, materialize, output_dir, path_exists
from ..sources.history import load_audit, write_history
from ..sources.tables import read_table
from ..sources.workbooks import read_workbooks

# Cell columns of a cross-reference sheet, in sheet order.
XREF_CELLS = [
    "account_key",
    "account_number",
    "open_date",
    "product_code",
    "product_desc",
    "open_closed_code",
    "customer_number",
    "customer_key",
    "household_id",
    "role",
    "primary_code",
    "snapshot_date",
]

#: Files of a snapshot in the store, at most.
STORE_FILES = 64

XREF_COLUMNS = [
    "file_name",
    "sheet_no",
    "row_no",
    "account_key",
    "account_number",
    "open_date",
    "product_code",
    "product_desc",
    "open_closed_code",
    "customer_number",
    "customer_id",
    "household_id",
    "role",
    "primary_code",
    "snapshot_date",
]


def customer_numbers(customers: DataFrame) -> DataFrame:
    """customer_number -> customer_id, one row per number (smallest id), so a
    lookup never multiplies rows."""
    return (
        customers.where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def data_rows(sheets: DataFrame) -> DataFrame:
    """Sheet rows without the header (sheet 1, row 4) and without blank rows."""
    filled = F.coalesce(*XREF_CELLS).isNotNull()
    return sheets.where(~((F.col("sheet_no") == 1) & (F.col("row_no") == 4)) & filled)


def typed_xref(sheets: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed cross-reference rows: header row (sheet 1, row 4) and blank rows
    skipped, text trimmed, codes upper-cased, Excel serials turned into dates,
    numbers into longs, and the customer id attached by customer number."""
    rows = data_rows(sheets)
    typed = rows.select(
        "file_name",
        "sheet_no",
        "row_no",
        F.trim("account_key").alias("account_key"),
        F.trim("account_number").alias("account_number"),
        excel_serial_to_date("open_date").alias("open_date"),
        norm_code("product_code").alias("product_code"),
        F.trim("product_desc").alias("product_desc"),
        norm_code("open_closed_code").alias("open_closed_code"),
        whole_number("customer_number").alias("customer_number"),
        whole_number("household_id").alias("household_id"),
        norm_code("role").alias("role"),
        norm_code("primary_code").alias("primary_code"),
        excel_serial_to_date("snapshot_date").alias("snapshot_date"),
    )
    return typed.join(customer_numbers(customers), "customer_number", "left").select(*XREF_COLUMNS)


def table_version(df: DataFrame) -> str:
    """Changes whenever a table's files do; reads no column."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    each = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(20,0)")
    return str(tuple(files.agg(F.count("*"), F.sum(each)).first()))


def load_typed_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cross-reference rows of a data folder, read from a store by snapshot.

    Workbook rows are parsed once, and again only when the workbooks or the
    customers change. The store is partitioned by snapshot date and sorted by
    product, so a report reads the snapshots and products that it asks for.
    """
    sheets, customers = read_table(spark, data_dir, "xref_sheets"), read_table(spark, data_dir, "customers")
    path = output_dir(spark, "xref_snapshots", input_key(data_dir, table_version(sheets), table_version(customers)))
    typed = typed_xref(sheets, customers)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ordered = typed.repartition("snapshot_date", F.pmod(F.xxhash64("account_key"), F.lit(STORE_FILES)))
        ordered.sortWithinPartitions("snapshot_date", "product_code").write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(typed.schema).parquet(path).select(*XREF_COLUMNS)


def xref_workbook_cells(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Rows of all cross-reference workbooks directly in a folder, every cell as
    text, without header and blank rows. With ``log_path``, each file's name,
    number of rows and load time are appended there."""
    rows = materialize(data_rows(read_workbooks(spark, folder, XREF_CELLS)))
    if log_path:
        load_audit(rows).write.mode("append").parquet(log_path)
    return rows


def xref_workbook_load(spark: SparkSession, data_dir: str, history_path: str | None = None, workbook_folder: str | None = None) -> DataFrame:
    """Load cross-reference workbooks into the typed history table.

    Their rows come from the ``xref_sheets`` table, or from the .xlsx files of
    ``workbook_folder``, and are parsed once. The history is partitioned by
    ``file_name``; each run overwrites the partitions of the files it loads, so
    a file loaded twice is replaced, not duplicated. A load log (file, rows
    loaded, load time) is appended beside it. Returns the typed rows of this load.
    """
    sheets = xref_workbook_cells(spark, workbook_folder) if workbook_folder else read_table(spark, data_dir, "xref_sheets")
    typed = materialize(typed_xref(sheets, read_table(spark, data_dir, "customers")))
    path = history_path or output_dir(spark, "xref", input_key(data_dir))
    write_history(typed, path, ["file_name"])
    load_audit(typed).write.mode("append").parquet(path + "_load_log")
    return typed


def latest_xref_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest cross-reference snapshot only.

    The newest date is one aggregate (a single value), joined back as a
    broadcast so the large side is not shuffled.
    """
    typed = load_typed_xref(spark, data_dir)
    latest = typed.agg(F.max("snapshot_date").alias("snapshot_date"))
    return typed.join(F.broadcast(latest), "snapshot_date", "left_semi").select(
        "file_name", "sheet_no", "row_no", "account_key", "customer_id", "household_id", "role", "snapshot_date"
    )


def account_key_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical 11-character account numbers and how many typed cross-reference
    rows carry the same key; a null number stays null with no matches."""
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "account_number")
    keyed = accounts.withColumn("account_key11", pad_key("account_number"))
    xref_counts = (
        load_typed_xref(spark, data_dir)
        .select(pad_key("account_number").alias("account_key11"))
        .where(F.col("account_key11").isNotNull())
        .groupBy("account_key11")
        .agg(F.count(F.lit(1)).alias("xref_matches"))
    )
    return keyed.join(xref_counts, "account_key11", "left").select(
        "account_id",
        "account_number",
        "account_key11",
        F.when(F.col("account_key11").isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce("xref_matches", F.lit(0)).cast("long"))
        .alias("xref_matches"),
    )


# DuckDB SQL of the typed cross-reference rows, used by the SQL below.
TYPED_XREF_CTE = r"""
xref_customers AS (
  SELECT customer_number, min(customer_id) AS customer_id
  FROM customers WHERE customer_number IS NOT NULL GROUP BY customer_number
),
xref_rows AS (
  SELECT * FROM xref_sheets
  WHERE NOT (sheet_no = 1 AND row_no = 4)
    AND NOT (account_key IS NULL AND account_number IS NULL AND open_date IS NULL AND product_code IS NULL
             AND product_desc IS NULL AND open_closed_code IS NULL AND customer_number IS NULL
             AND customer_key IS NULL AND household_id IS NULL AND role IS NULL AND primary_code IS NULL
             AND snapshot_date IS NULL)
),
typed_xref AS (
  SELECT r.file_name, r.sheet_no, r.row_no,
         trim(r.account_key) AS account_key,
         trim(r.account_number) AS account_number,
         CASE WHEN regexp_full_match(trim(r.open_date), '[0-9]+(\.0+)?')
              THEN CAST(DATE '1899-12-30' + CAST(regexp_extract(trim(r.open_date), '^([0-9]+)', 1) AS INTEGER) AS DATE) END AS open_date,
         upper(trim(r.product_code)) AS product_code,
         trim(r.product_desc) AS product_desc,
         upper(trim(r.open_closed_code)) AS open_closed_code,
         CASE WHEN regexp_full_match(trim(r.customer_number), '[0-9]+') THEN TRY_CAST(trim(r.customer_number) AS BIGINT) END AS customer_number,
         CASE WHEN regexp_full_match(trim(r.household_id), '[0-9]+') THEN TRY_CAST(trim(r.household_id) AS BIGINT) END AS household_id,
         upper(trim(r.role)) AS role,
         upper(trim(r.primary_code)) AS primary_code,
         CASE WHEN regexp_full_match(trim(r.snapshot_date), '[0-9]+(\.0+)?')
              THEN CAST(DATE '1899-12-30' + CAST(regexp_extract(trim(r.snapshot_date), '^([0-9]+)', 1) AS INTEGER) AS DATE) END AS snapshot_date
  FROM xref_rows r
),
xref AS (
  SELECT t.file_name, t.sheet_no, t.row_no, t.account_key, t.account_number, t.open_date, t.product_code,
         t.product_desc, t.open_closed_code, t.customer_number, c.customer_id, t.household_id, t.role,
         t.primary_code, t.snapshot_date
  FROM typed_xref t LEFT JOIN xref_customers c ON c.customer_number = t.customer_number
)
"""

# DuckDB SQL: the typed rows of every workbook load.
XREF_WORKBOOK_LOAD_SQL = "WITH " + TYPED_XREF_CTE + " SELECT * FROM xref"

# DuckDB SQL: rows of the newest snapshot.
LATEST_XREF_SNAPSHOT_SQL = (
    "WITH " + TYPED_XREF_CTE + """
SELECT file_name, sheet_no, row_no, account_key, customer_id, household_id, role, snapshot_date
FROM xref WHERE snapshot_date = (SELECT max(snapshot_date) FROM xref)"""
)

# DuckDB SQL: 11-character account keys and their cross-reference match counts.
ACCOUNT_KEY_NORMALIZATION_SQL = (
    "WITH " + TYPED_XREF_CTE + """,
keyed AS (
  SELECT account_id, account_number,
         right(repeat('0', 11) || trim(account_number), 11) AS account_key11
  FROM accounts
),
xk AS (
  SELECT right(repeat('0', 11) || trim(account_number), 11) AS account_key11, count(*) AS n
  FROM xref WHERE account_number IS NOT NULL GROUP BY 1
)
SELECT k.account_id, k.account_number, k.account_key11,
       CASE WHEN k.account_key11 IS NULL THEN NULL ELSE CAST(coalesce(xk.n, 0) AS BIGINT) END AS xref_matches
FROM keyed k LEFT JOIN xk ON xk.account_key11 = k.account_key11"""
)
