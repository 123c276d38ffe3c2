"""Curating, copying and reloading the feeds.

These jobs write tables under the shared work folder (see ``sources.sinks``)
and return what they wrote, read back, so every write is checked by the
same query that reads it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import period_days, restrict_to_days, to_timestamp
from tradeflow.functions.codes import norm, total
from tradeflow.operators.lines import distinct_lines, distinct_whole_lines
from tradeflow.session import new_run_id
from tradeflow.sources import journal, sinks
from tradeflow.sources.paths import list_files
from tradeflow.sources.tables import INVOICE_COLUMNS, SCHEMAS, load, range_partitions


def invoice_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write the invoice feed with re-extracted copies removed; return it read back."""
    _, back = sinks.write_version(distinct_whole_lines(load(spark, base, "invoice_lines")), spark, "sale_line_dedup")
    return back.select(*INVOICE_COLUMNS)


INVOICE_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_lines"


def fact_line_numbers(spark: SparkSession, base: str, existing_max: int = 1000000) -> DataFrame:
    """Dense fact ids for distinct invoice lines in load order, after ``existing_max``.

    ``last_fact_id`` tells the last id issued.
    """
    from tradeflow.operators.keys import dense_ids
    lines = distinct_lines(load(spark, base, "invoice_lines").select("line_id", "created_at"))
    numbered, last_id = dense_ids(lines, ["created_at", "line_id"], existing_max, "fact_id",
                                  range_partitions(spark, base, "invoice_lines"))
    journal.add_entry(spark, _fact_ids(spark, base), lambda _: str(last_id))
    return numbered.select("line_id", "created_at", "fact_id")


def _fact_ids(spark: SparkSession, base: str) -> str:
    return sinks.table_dir(spark, sinks.for_source("fact_ids", base))


def last_fact_id(spark: SparkSession, base: str) -> int | None:
    """The last id that ``fact_line_numbers`` issued for a landing folder, from where the next run may continue."""
    return journal.last_number(spark, _fact_ids(spark, base))


FACT_LINE_NUMBERS_SQL = """
SELECT line_id, created_at, 1000000 + row_number() OVER (ORDER BY created_at, line_id) AS fact_id
FROM (SELECT DISTINCT line_id, created_at FROM invoice_lines) l
"""

KEYED_SOURCES = {"sales": "invoice_lines", "undelivered": "pending_lines", "returns": "return_lines",
                 "billing": "company_invoices"}


def global_line_keys(spark: SparkSession, base: str) -> DataFrame:
    """A stable 36-character key for every distinct line of every feed."""
    from tradeflow.operators.keys import SOURCE_CODES, stable_row_key
    parts = [load(spark, base, t).select(F.lit(src).alias("source"), "line_id").distinct()
             .withColumn("row_key", stable_row_key(F.lit(SOURCE_CODES[src]), F.col("line_id")))
             for src, t in KEYED_SOURCES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invoice_clustered_copy(spark: SparkSession, base: str, files: int | None = None) -> DataFrame:
    """Rewrite the invoice feed range-clustered and sorted by distributor and date.

    Range partitioning on ``(dist_code, invoice_date, line_id)`` puts each
    file on a narrow key range (a large distributor spans several files by
    date, a busy day of it several by line), and sorting within files tightens
    the Parquet min/max statistics, so a range read on distributor and date
    skips most files and row groups.  The number of files follows the size of
    the feed unless ``files`` sets it.
    """
    src = load(spark, base, "invoice_lines")
    n = files or range_partitions(spark, base, "invoice_lines")
    clustered = (src.repartitionByRange(n, "dist_code", "invoice_date", "line_id")
                 .sortWithinPartitions("dist_code", "invoice_date", "line_id"))
    _, back = sinks.write_version(clustered, spark, "sale_line_clustered")
    return back.select(*INVOICE_COLUMNS)


INVOICE_CLUSTERED_COPY_SQL = "SELECT * FROM invoice_lines"


def withdraw_lines(spark: SparkSession, folder: str, dist_code: str) -> dict[str, str]:
    """Take one distributor's lines out of the table in ``folder``; returns its files by their first names.

    Only files that hold such lines are written anew, beside the old ones and
    as many, so a task sorts no more than one file's worth of lines.
    Then the new files become current in one step, so a withdrawal that
    fails leaves the table as it was.
    """
    files = sinks.current_files(spark, folder)
    if not files:
        files = {name: f"{folder}/{name}" for name in list_files(spark, folder) if name.startswith("part-")}
        sinks.swap_files(spark, folder, files)
    theirs = F.coalesce(norm("dist_code") == norm(F.lit(dist_code)), F.lit(False))
    held = spark.read.parquet(*files.values()).where(theirs).select(F.col("_metadata.file_path").alias("path")).distinct()
    hit = {unquote(r["path"]).rpartition("/")[2] for r in held.collect()}
    old = {name: path for name, path in files.items() if path.rpartition("/")[2] in hit}
    if not old:
        return files
    place = f"{folder}/_rewritten/{new_run_id()}"
    order = ["dist_code", "invoice_date", "line_id"]
    (spark.read.parquet(*old.values()).where(~theirs).repartitionByRange(len(old), *order)
     .sortWithinPartitions(*order).write.parquet(place))
    new = {f"{place}/{name}" for name in list_files(spark, place) if name.startswith("part-")}
    sinks.swap_files(spark, folder, dict.fromkeys(old) | {path.removeprefix(f"{folder}/"): path for path in new})
    return sinks.current_files(spark, folder)


def line_withdrawal(spark: SparkSession, base: str, dist_code: str = "10000001") -> DataFrame:
    """Withdraw one distributor's lines from a clustered copy of the invoice feed; returns what is left of the copy."""
    invoice_clustered_copy(spark, base)
    files = withdraw_lines(spark, sinks.latest_path(spark, "sale_line_clustered"), dist_code)
    return spark.read.schema(SCHEMAS["invoice_lines"]).parquet(*files.values()).select(*INVOICE_COLUMNS)


LINE_WITHDRAWAL_SQL = "SELECT * FROM invoice_lines WHERE upper(trim(dist_code)) <> '10000001'"


def read_mark(spark: SparkSession, source: str, marks: str = "extract_marks"):
    """The stored extract mark of a source table, or None."""
    from tradeflow.sources.paths import exists
    path = sinks.table_dir(spark, marks)
    if not exists(spark, path):
        return None
    m = (spark.read.parquet(path).where(F.col("source_table") == source)
         .orderBy(F.col("set_at").desc()).select("mark").first())
    return None if m is None else m["mark"]


def write_mark(spark: SparkSession, source: str, mark, marks: str = "extract_marks") -> None:
    """Store a new mark for a source table (the latest row wins)."""
    import datetime as dt
    row = [(source, to_timestamp(mark), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    df = spark.createDataFrame(row, "source_table string, mark timestamp_ntz, set_at timestamp_ntz")
    sinks.append(df, spark, marks)


def incremental_extract(spark: SparkSession, base: str, source: str, target: str, upper,
                        mark=None) -> DataFrame:
    """Copy rows loaded after the mark up to ``upper`` into the curated table, then advance the mark.

    ``mark=None`` uses the stored mark (all rows when none is stored); an
    explicit mark resets it, replaying from there.  Rows already in the
    target are not appended again, so replays never repeat a line.  The target
    is partitioned by load day, and only the window's days are searched for
    such rows.  The mark moves to ``upper`` only after the append succeeded.
    Returns the window.
    """
    from tradeflow.session import work_root
    from tradeflow.sources.paths import exists
    work_root(spark)
    marks = sinks.for_source("extract_marks", base)
    target = sinks.for_source(target, base)
    start = read_mark(spark, source, marks) if mark is None else to_timestamp(mark)
    rows = load(spark, base, source).where(F.col("created_at") <= F.lit(to_timestamp(upper)))
    if start is not None:
        rows = rows.where(F.col("created_at") > F.lit(start))
    window = distinct_whole_lines(rows).checkpoint()
    path = sinks.table_dir(spark, target)
    new = window
    if exists(spark, path):
        held = spark.read.parquet(path).where(F.col("load_day") <= F.lit(to_timestamp(upper).date()))
        if start is not None:
            held = held.where(F.col("load_day") >= F.lit(start.date()))
        new = window.join(held.select("line_id"), "line_id", "left_anti")
    # Rebalancing gives each day as many files as its size asks for.
    new.withColumn("load_day", F.to_date("created_at")).hint("rebalance", "load_day").write.mode(
        "append").partitionBy("load_day").parquet(path)
    write_mark(spark, source, upper, marks)
    return window


def invoice_incremental_extract(spark: SparkSession, base: str, mark="2024-06-30 00:00:00",
                                upper="2024-09-30 00:00:00") -> DataFrame:
    """Incremental copy of invoice lines into the curated sales table."""
    out = incremental_extract(spark, base, "invoice_lines", "sale_line_curated", upper, mark)
    return out.select(*INVOICE_COLUMNS)


INVOICE_INCREMENTAL_EXTRACT_SQL = """
SELECT DISTINCT * FROM invoice_lines
WHERE created_at > TIMESTAMP '2024-06-30 00:00:00' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
"""


def daily_sales_of(sales: DataFrame) -> DataFrame:
    """Daily quantity, value and line count per distributor and product."""
    lines = distinct_lines(sales.select("line_id", "invoice_date", "dist_code", "sku", "qty", "net_rate"))
    return (lines.groupBy("invoice_date", norm("dist_code").alias("dist_code"), norm("sku").alias("sku"))
            .agg(F.sum("qty").cast("bigint").alias("qty"), total(F.sum(F.col("net_rate") * F.col("qty"))).alias("value"),
                 F.count("*").alias("lines")))


def period_reload(spark: SparkSession, base: str, year: int = 2024, month: int = 8) -> DataFrame:
    """Delete one business month of the daily sales table and load it again.

    The table is partitioned by ``year`` and ``month``; only the named month
    is replaced (cleared even when it has no lines), in one step after its
    new rows are written, then the run is registered.  Returns the partition
    read back.
    """
    cal = load(spark, base, "fiscal_days")
    sales = restrict_to_days(load(spark, base, "invoice_lines"), "invoice_date", period_days(cal, year, month))
    back = sinks.replace_partition(daily_sales_of(sales), spark, sinks.for_source("daily_sales", base),
                                   {"year": year, "month": month})
    sinks.log_run(spark, "period_reload", new_run_id(), f"{year}-{month:02d}")
    return back.select(F.lit(year).alias("year"), F.lit(month).alias("month"), "invoice_date", "dist_code", "sku",
                       "qty", "value", "lines")


PERIOD_RELOAD_SQL = """
WITH l AS (SELECT DISTINCT i.line_id, i.invoice_date, upper(trim(i.dist_code)) AS dist_code,
                  upper(trim(i.sku)) AS sku, i.qty, i.net_rate
           FROM invoice_lines i JOIN fiscal_days f ON f.day = i.invoice_date WHERE f.year = 2024 AND f.month = 8)
SELECT 2024 AS year, 8 AS month, invoice_date, dist_code, sku, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(net_rate * qty) AS DECIMAL(38,2)) AS value, count(*) AS lines
FROM l GROUP BY invoice_date, dist_code, sku
"""


def regional_sales_extract(spark: SparkSession, base: str, start_date="2024-07-28",
                           end_date="2024-08-24") -> DataFrame:
    """Split the period's net sales report into one extract folder per region.

    One partitioned write produces every region's folder (unknown
    distributors form the NULL-region folder), and a second one writes each
    region's distributor code and name sheet as CSV.  Returns all extracts
    read back together.
    """
    from tradeflow.plans.sales import net_sales_report
    report = net_sales_report(spark, base, start_date, end_date)
    dist = load(spark, base, "distributors").groupBy(norm("dist_code").alias("dist_code")).agg(
        F.min("region_code").alias("region_code"), F.min(F.trim("dist_name")).alias("dist_name"))
    rows = report.join(dist.select("dist_code", "region_code"), "dist_code", "left")
    run = new_run_id()
    path = sinks.table_dir(spark, f"regional_sales_extract/{run}")
    rows.write.partitionBy("region_code").parquet(f"{path}/extract")
    dist.write.partitionBy("region_code").option("header", True).csv(f"{path}/distributor_sheet")
    back = spark.read.parquet(f"{path}/extract")
    return back.select(F.col("region_code").cast("int").alias("region_code"), "day", "dist_code", "retailer_code",
                       "sku", "tag", "qty", "value")


def retailer_snapshot(spark: SparkSession, base: str, version: int = 20240814) -> DataFrame:
    """Write a versioned full copy of the retailer master and check it against the source.

    The job fails when row count or the least and greatest ``created_at`` of
    the snapshot differ from the source.
    """
    src = load(spark, base, "retailers")
    back = sinks.replace_partition(src, spark, sinks.for_source("retailer_snapshot", base), {"snapshot_version": version})
    prof = [F.count("*").alias("n"), F.min("created_at").alias("lo"), F.max("created_at").alias("hi")]
    a, b = src.agg(*prof).first(), back.agg(*prof).first()
    if tuple(a) != tuple(b):
        raise RuntimeError(f"retailer snapshot {version} does not match its source: {tuple(b)} vs {tuple(a)}")
    return back.select(F.lit(version).alias("snapshot_version"), *src.columns)


RETAILER_SNAPSHOT_SQL = "SELECT 20240814 AS snapshot_version, * FROM retailers"

PUBLISH_MAPPING = {"invoice_lines": "sale_line", "pending_lines": "undelivered_line",
                   "return_lines": "return_line", "company_invoices": "billing_line"}  # landing -> curated


def publish_tables(spark: SparkSession, base: str, mapping: dict[str, str]) -> DataFrame:
    """Publish landing tables under curated names, refusing two sources for one name.

    The mapping is validated before anything is written.  Each table is
    written as a new version of its curated name and profiled from what was
    written: all stored rows and distinct line ids.
    """
    targets = list(mapping.values())
    dup = sorted({t for t in targets if targets.count(t) > 1})
    if dup:
        raise ValueError(f"mapping names the curated table(s) {dup} more than once")
    run = new_run_id()
    parts = []
    for src, tgt in mapping.items():
        _, back = sinks.write_version(load(spark, base, src), spark, f"curated/{tgt}", run_id=run)
        parts.append(back.agg(F.lit(src).alias("source_table"), F.lit(tgt).alias("target_table"),
                              F.count("*").alias("rows"), F.count_distinct("line_id").alias("distinct_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curated_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the four feeds under their curated names."""
    return publish_tables(spark, base, PUBLISH_MAPPING)


CURATED_PUBLISH_SQL = """
SELECT 'invoice_lines' AS source_table, 'sale_line' AS target_table, count(*) AS rows,
       count(DISTINCT line_id) AS distinct_ids FROM invoice_lines
UNION ALL SELECT 'pending_lines', 'undelivered_line', count(*), count(DISTINCT line_id) FROM pending_lines
UNION ALL SELECT 'return_lines', 'return_line', count(*), count(DISTINCT line_id) FROM return_lines
UNION ALL SELECT 'company_invoices', 'billing_line', count(*), count(DISTINCT line_id) FROM company_invoices
"""

def _regional_sql() -> str:
    from tradeflow.plans.sales import NET_SALES_REPORT_SQL
    return f"""
WITH d AS (SELECT upper(trim(dist_code)) AS dc, min(region_code) AS region_code FROM distributors GROUP BY 1)
SELECT d.region_code, r.* FROM ({NET_SALES_REPORT_SQL}) r LEFT JOIN d ON d.dc = r.dist_code
"""


REGIONAL_SALES_EXTRACT_SQL = _regional_sql()
