"""The batch refresh: extract -> bronze -> silver -> 34 gold tables -> export.

Bronze and silver are stored tables (see :mod:`bankpulse.sources.tables`). The gold tables of one
refresh, and those of one export, share a release folder:

    <layer>/<version>/table=gold_kpi_<n>/part-*.parquet
    <layer>/<version>/manifest/part-*.parquet

The manifest is written last, and readers take the newest release that has one. So a refresh or
export that stops part-way leaves the previous one readable, and a release holds exactly the
tables that were produced for it.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.operators.extremes import whole
from bankpulse.plans import gold_rows, kpis
from bankpulse.plans.kpis import KPIS, ORDERED_KPIS, gold_table_name
from bankpulse.plans.silver import to_silver
from bankpulse.schema import EXTRACT_COLUMNS
from bankpulse.sources import tables
from bankpulse.sources.csv_lines import parse_lines, rejected_lines, typed_records

BRONZE_NAME = "bronze_credit_card_data"
SILVER_NAME = "silver_credit_card_data"

# Independent KPI writes submitted to Spark at once; each is its own job.
GOLD_PARALLELISM = 8

# The file that completes a release.
RELEASED = f"manifest/{tables.DONE}"
TABLE_COLUMN = "table"

def layer_paths(root: str) -> dict:
    return {"bronze": f"{root}/bronze", "silver": f"{root}/silver", "gold": f"{root}/gold"}


def sized_for_writing(df: DataFrame, ordered: bool) -> DataFrame:
    """Let adaptive execution size the output files of a result (small results become one file).

    Sorted results keep their range partitioning, which adaptive execution
    already coalesces; unsorted ones get a rebalance.
    """
    return df if ordered else df.hint("rebalance")


def store(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``df`` as the table's new content, compact it, bind ``name`` to it, read it back."""
    spark = df.sparkSession
    tables.overwrite(df, path)
    tables.compact(spark, path)
    tables.register(spark, name, tables.current_folders(spark, path)[-1])
    return tables.read(spark, path)


def bronze_ingest(extract: DataFrame, root: str) -> DataFrame:
    """Land the extract unchanged (NULLs, dirt and repeated lines kept) as bronze."""
    files = [unquote(file) for file in extract.inputFiles()]
    return store(tables.in_whole_files(extract, files), layer_paths(root)["bronze"], BRONZE_NAME)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Clean the current bronze into silver (surnames cleaned, age band appended)."""
    source = layer_paths(root)["bronze"]
    silver = to_silver(tables.read(spark, source))
    return store(tables.in_whole_files(silver, tables.current_folders(spark, source)), layer_paths(root)["silver"], SILVER_NAME)


def released_tables(spark: SparkSession, release: str) -> dict:
    """The folder of each table found in a release, by table name."""
    found = tables.matching(spark, f"{release}/{TABLE_COLUMN}=*")
    return {place.rsplit("=", 1)[1]: place for place in found}


def current_release(spark: SparkSession, layer: str) -> str:
    """The newest complete release folder of the gold layer or of an export."""
    releases = tables.complete(spark, layer, RELEASED)
    if not releases:
        raise FileNotFoundError(f"no complete release at {layer}")
    return releases[-1]


def read_released(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A table of the current release."""
    return spark.read.parquet(f"{current_release(spark, layer)}/{TABLE_COLUMN}={name}")


def _counts(rows_of: dict) -> DataFrame:
    """table_name and row_count of each table."""
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, rows in rows_of.items()]
    return reduce(DataFrame.unionByName, counts)


def write_release(spark: SparkSession, release: str, results: dict, parallelism: int = GOLD_PARALLELISM) -> DataFrame:
    """Write the tables (name -> rows) to the release folder, complete it, and return its manifest (table_name, row_count).

    The manifest counts all tables found in the folder, also those written there before.
    """

    def write(item):
        item[1].write.options(**tables.FILE_OPTIONS).parquet(f"{release}/{TABLE_COLUMN}={item[0]}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(write, results.items()))
    stored = {name: spark.read.parquet(place) for name, place in released_tables(spark, release).items()}
    _counts(stored).coalesce(1).write.parquet(f"{release}/manifest")
    return spark.read.parquet(f"{release}/manifest")


@contextmanager
def open_files(spark: SparkSession, count: int):
    """Let each task of a partitioned write keep up to ``count`` files open; with one, Spark has to sort the rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, count)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_lists(customers: DataFrame, release: str, names: list = gold_rows.ROW_KPIS) -> dict:
    """Write the named KPIs that list customers to the release folder, in one pass over ``customers``.

    Each task keeps a file open for every list, so customers are neither moved between tasks nor sorted by list.
    A list without customers leaves no folder; returns these empty tables (name -> rows), still to be written.
    """
    numbers = [gold_rows.KPI_NUMBERS[name] for name in names]
    listed = gold_rows.tagged_rows(customers).filter(F.col(gold_rows.KPI_COLUMN).isin(numbers))
    listed = listed.withColumn(TABLE_COLUMN, F.concat(F.lit("gold_kpi_"), gold_rows.KPI_COLUMN)).drop(gold_rows.KPI_COLUMN)
    with open_files(customers.sparkSession, len(names)):
        listed.write.options(**tables.FILE_OPTIONS).partitionBy(TABLE_COLUMN).parquet(release)
    present = released_tables(customers.sparkSession, release)
    return {gold_table_name(n): customers.limit(0) for n in numbers if gold_table_name(n) not in present}


def gold_build(spark: SparkSession, root: str, parallelism: int = GOLD_PARALLELISM) -> DataFrame:
    """Compute every KPI from the silver just stored, as a new gold release, and bind gold_kpi_<n> to its tables.

    The sixteen KPIs that list customers come from one pass over silver, written partitioned by
    table. The eighteen aggregate KPIs read only the columns they need (one or two narrow columns
    each, with partial aggregation) and run as concurrent jobs; folding them into one pass would
    read more columns and multiply every row in memory for little saving. Returns the manifest
    (table_name, row_count).
    """
    silver = tables.read(spark, layer_paths(root)["silver"])
    release = tables.new_folder(layer_paths(root)["gold"])
    results = write_lists(silver, release)
    for n, (name, kpi) in enumerate(KPIS, start=1):
        if name not in gold_rows.ROW_KPIS:
            results[gold_table_name(n)] = sized_for_writing(kpi(silver), name in ORDERED_KPIS)
    manifest = write_release(spark, release, results, parallelism)
    for name, place in released_tables(spark, release).items():
        tables.register(spark, name, place)
    return manifest


def _segments(path: str) -> list:
    scheme, _, rest = path.rpartition("://")
    return [scheme] + [p for p in rest.split("/") if p not in ("", ".")]


def check_disjoint(source: str, destination: str) -> None:
    """Reject a destination equal to, inside, or containing the source folder."""
    a, b = _segments(source), _segments(destination)
    shorter = min(len(a), len(b))
    if a[:shorter] == b[:shorter]:
        raise ValueError(f"export destination {destination!r} overlaps the gold tables at {source!r}")


def gold_publish(spark: SparkSession, root: str, destination: str, parallelism: int = GOLD_PARALLELISM) -> DataFrame:
    """Replace the export at ``destination`` with the current gold tables.

    The tables are copied into a new release, which readers see when its manifest is written last.
    Tables that are no longer produced are not in it, whichever process exported them before.
    Superseded exports of this process are then deleted. Returns (table_name, row_count) read
    back from the destination.
    """
    gold_root = layer_paths(root)["gold"]
    check_disjoint(gold_root, destination)
    source = released_tables(spark, current_release(spark, gold_root))
    copies = {name: spark.read.parquet(place) for name, place in source.items()}
    write_release(spark, tables.new_folder(destination), copies, parallelism)
    tables.remove_superseded(spark, destination, RELEASED)
    return read_export(spark, destination)


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """(table_name, row_count) of every table found in the current export at ``destination``."""
    found = released_tables(spark, current_release(spark, destination))
    return _counts({name: spark.read.parquet(place) for name, place in found.items()})


def full_refresh(extract: DataFrame, root: str, destination: str) -> DataFrame:
    """Bronze, silver, gold and export in order; one row per stored table.

    Columns: layer, table_name, row_count (36 rows).
    """
    spark = extract.sparkSession
    bronze = bronze_ingest(extract, root)
    silver = silver_build(spark, root)
    gold = gold_build(spark, root)
    gold_publish(spark, root, destination)
    return _layer_counts(bronze, silver, gold)


def _layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """layer, table_name and row_count of the stored tables; ``gold`` is the gold manifest."""
    counts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, rows in (("bronze", BRONZE_NAME, bronze), ("silver", SILVER_NAME, silver))
    ]
    return reduce(DataFrame.unionByName, [*counts, gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")])


def newest_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Per CustomerId, its record from the newest file, taken whole.

    A file is as old as its first delivery; delivering it again doesn't renew it. Files without a delivery count as oldest; ties go to the greater file name, then to the later line.
    Records are dealt evenly over the tasks, each of which sorts its own: a compacted file would give one task all of its records.
    """
    arrivals = landed.groupBy("file_name").agg(F.min("landed_at").alias("_arrived"))
    known = records.filter(F.col("CustomerId").isNotNull()).join(arrivals, "file_name", "left")
    newest = F.max_by(F.struct(*[c for c in EXTRACT_COLUMNS if c != "CustomerId"]), F.struct("_arrived", "file_name", "line_no"))
    return known.hint("rebalance").groupBy("CustomerId").agg(newest.alias("_record")).select("CustomerId", "_record.*").select(*EXTRACT_COLUMNS)


def landed_files_to_gold(lines: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Load all landed CSV files, keep each customer's newest record, and rebuild the gold tables from them.

    Rejected lines go to the table ``quarantine`` below ``root``. Every table is replaced, so a rerun
    appends nothing. Columns: layer, table_name, row_count (36 rows).
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    tables.overwrite(rejected_lines(parsed), f"{root}/quarantine")
    bronze = store(typed_records(parsed), layer_paths(root)["bronze"], BRONZE_NAME)
    silver = store(to_silver(newest_records(bronze, landed)), layer_paths(root)["silver"], SILVER_NAME)
    return _layer_counts(bronze, silver, gold_build(spark, root))


# ---------------------------------------------------------------- superseded data

def remove_superseded(spark: SparkSession, root: str, destination: str) -> int:
    """Delete the data that earlier refreshes of this process left in bronze, silver, gold and the export.

    Current tables stay readable throughout, and an interrupted removal can be run again. Returns the
    number of removed folders, 0 if there was nothing left to remove.
    """
    paths = layer_paths(root)
    removed = sum(tables.remove_superseded(spark, paths[layer]) for layer in ("bronze", "silver"))
    return removed + sum(tables.remove_superseded(spark, layer, RELEASED) for layer in (paths["gold"], destination))


def stored_tables(spark: SparkSession, root: str, destination: str) -> DataFrame:
    """Every table found in storage, with the rows that readers get and the rows in all data files of its location.

    The two differ while superseded data is in place. Columns: layer, table_name, row_count, stored_rows.
    """
    paths = layer_paths(root)
    found = [(layer, name, tables.current_folders(spark, paths[layer]), f"{paths[layer]}/*") for layer, name in (("bronze", BRONZE_NAME), ("silver", SILVER_NAME))]
    for layer, folder in (("gold", paths["gold"]), ("export", destination)):
        current = released_tables(spark, current_release(spark, folder))
        names = sorted({place.rsplit("=", 1)[1] for place in tables.matching(spark, f"{folder}/*/{TABLE_COLUMN}=*")})
        found += [(layer, name, [current[name]] if name in current else [], f"{folder}/*/{TABLE_COLUMN}={name}") for name in names]

    def sizes(layer, name, current, everywhere):
        count = F.count(F.lit(1))
        stored = spark.read.parquet(*tables.matching(spark, everywhere))
        rows = spark.read.parquet(*current) if current else stored.limit(0)
        return rows.agg(count.alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", whole(stored, count).alias("stored_rows")
        )

    return reduce(DataFrame.unionByName, [sizes(*table) for table in found])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _manifest_sql() -> str:
    parts = [
        f"SELECT '{gold_table_name(n)}' AS table_name, count(*) AS row_count FROM ({getattr(kpis, name.upper() + '_SQL')})"
        for n, (name, _) in enumerate(KPIS, start=1)
    ]
    return "\nUNION ALL ".join(parts)


GOLD_BUILD_SQL = _manifest_sql()
GOLD_PUBLISH_SQL = GOLD_BUILD_SQL
FULL_REFRESH_SQL = (
    f"SELECT 'bronze' AS layer, '{BRONZE_NAME}' AS table_name, count(*) AS row_count FROM bank_customers\n"
    f"UNION ALL SELECT 'silver', '{SILVER_NAME}', count(*) FROM bank_customers\n"
    f"UNION ALL SELECT 'gold', table_name, row_count FROM ({GOLD_BUILD_SQL})"
)
STORED_TABLES_SQL = (
    f"SELECT layer, table_name, row_count, row_count AS stored_rows FROM ({FULL_REFRESH_SQL})\n"
    f"UNION ALL SELECT 'export', table_name, row_count, row_count FROM ({GOLD_BUILD_SQL})"
)
BRONZE_INGEST_SQL = "SELECT * FROM bank_customers"
