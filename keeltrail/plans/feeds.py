"""File-feed jobs: listing, parsing and checking the vendor landing folders.

Every job reads the job configuration (``job_datasets``), the folder listing
with delimited file bodies (``feed_files``) and decoded workbook rows
(``book_rows``), and works on all file datasets at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeltrail.operators.sinks import Warehouse
from keeltrail.session import fresh_dir, read_table
from keeltrail.sources import files as FL

DATETIME_TYPES = ["datetime", "datetime2", "date", "smalldatetime"]


def _inputs(spark: SparkSession, root: str):
    ds = read_table(spark, root, "job_datasets")
    ff = read_table(spark, root, "feed_files")
    br = read_table(spark, root, "book_rows")
    return ds, ff, br


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    ds, ff, _ = _inputs(spark, root)
    return FL.list_files(ds, ff)


def scan_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's files in its folder, by extension, with their position in name order."""
    return listed_files(spark, root).select("dataset_id", "file_id", "file_name", "byte_len", "seq")


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every delimited landing file, as text, nulls for missing-value tokens."""
    listed = listed_files(spark, root).where(F.col("source_type") == "csv")
    # Parse once: headers and data rows both read the materialized records.
    records = FL.delimited_records(listed).checkpoint()
    cells = FL.with_values(FL.delimited_cells(listed, records=records))
    return cells.select("dataset_id", "file_id", "row_no", "column_name", "value")


def scan_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the first sheet of every workbook, after leading and trailing skips."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff).where(F.col("source_type") == "excel")
    cells = FL.with_values(FL.workbook_cells(listed, br))
    return cells.select("dataset_id", "file_id", "row_no", "column_name", "value")


def all_cells(spark: SparkSession, root: str) -> DataFrame:
    ds, ff, br = _inputs(spark, root)
    return FL.file_cells(FL.list_files(ds, ff), br)


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw file values that are exactly a missing-value token."""
    cells = all_cells(spark, root)
    return cells.where(F.col("raw").isNotNull() & FL.is_null_token(F.col("raw"))).select(
        "file_id", "row_no", "column_name", F.col("raw").alias("raw_text")
    )


def _dataset_first_sheets(spark: SparkSession, root: str, dataset_id: int):
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff).where(F.col("dataset_id") == dataset_id)
    first = br.where(F.col("sheet_pos") == 0)
    return listed, first


def skip_leading_rows(spark: SparkSession, root: str, dataset_id: int = 7) -> DataFrame:
    """Per workbook of the dataset: its header row (after the title rows) and data row count."""
    listed, first = _dataset_first_sheets(spark, root, dataset_id)
    skip = listed.select("file_id", F.greatest(F.coalesce("skip_rows", F.lit(0)), F.lit(0)).alias("skip"))
    rows = first.join(skip, "file_id")
    per_file = rows.groupBy("file_id").agg(
        F.max(F.when(F.col("row_no") == F.col("skip"), F.col("cells"))).alias("header"),
        F.count(F.when(F.col("row_no") > F.col("skip"), F.lit(1))).alias("data_rows"),
    )
    return listed.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", "header", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows")
    )


def skip_trailing_rows(spark: SparkSession, root: str, dataset_id: int = 8) -> DataFrame:
    """Per workbook of the dataset: data rows left after dropping the footer, and the last kept row."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff).where(F.col("dataset_id") == dataset_id)
    data = FL.workbook_data_rows(listed, br)
    per_file = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"), F.max("row_no").alias("last_row_no"))
    return listed.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"), "last_row_no"
    )


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Data rows per listed file, tagged with the file's base name."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff)
    rows = FL.file_rows(listed, br).groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
    return listed.join(rows, "file_id", "left").select(
        "dataset_id",
        F.col("file_name").alias("source_file_name"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
    )


def header_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalized header names of each listed file, by position."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff)
    heads = FL.file_headers(listed, br)
    return heads.select(
        "dataset_id", "file_id", F.posexplode(F.arrays_zip(F.col("header").alias("raw"), FL.normalize_header(F.col("header")).alias("name"))).alias("position", "z")
    ).select("dataset_id", "file_id", "position", F.col("z.raw").alias("raw_name"), F.col("z.name").alias("column_name"))


def normalize_header_names(spark: SparkSession, root: str) -> DataFrame:
    """Unique column names from each file's header row."""
    return header_names(spark, root).select("file_id", "position", "raw_name", "column_name")


def catalog_file_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column descriptors from each file's header: lineage column, then text columns;
    declared key columns take their declared type and length."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff)
    names = header_names(spark, root)
    keys = ds.select("dataset_id", F.explode("primary_key").alias("k")).select(
        "dataset_id", F.col("k.column_name").alias("column_name"), F.col("k.data_type").alias("k_type"), F.col("k.length").alias("k_len"), F.lit(True).alias("is_key")
    )
    cols = names.join(keys, ["dataset_id", "column_name"], "left").select(
        "file_id",
        (F.col("position") + 2).cast("int").alias("column_id"),
        "column_name",
        F.when(F.col("is_key"), F.col("k_type")).otherwise(F.lit("varchar")).alias("data_type"),
        F.when(F.col("is_key"), F.col("k_len")).otherwise(F.lit(0)).cast("int").alias("length"),
        F.lit(0).alias("precision"),
        F.lit(0).alias("scale"),
    )
    lineage = listed.select(
        "file_id", F.lit(1).alias("column_id"), F.lit("source_file_name").alias("column_name"), F.lit("varchar").alias("data_type"),
        F.lit(0).alias("length"), F.lit(0).alias("precision"), F.lit(0).alias("scale"),
    )
    return lineage.unionByName(cols)


def feed_header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts per file dataset, with how many files use each."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff)
    heads = FL.file_headers(listed, br).join(listed.select("file_id", "file_name"), "file_id")
    return heads.groupBy("dataset_id", FL.normalize_header(F.col("header")).alias("header")).agg(
        F.count(F.lit(1)).alias("files"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file")
    )


def conformance(listed: DataFrame, book_rows: DataFrame, records: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Per listed file: whether its column names, as a set, equal its table's.

    The table's columns are ``columns`` where it exists, else those of the dataset's first
    file. A file without a header row may have fewer columns, but not more. An empty file
    has no names and does not conform.
    """
    names = FL.normalize_header(F.col("header"))
    heads = FL.file_headers(listed, book_rows, records).select("file_id", names.alias("names"), F.slice(names, 1, F.col("table_width")).alias("table_names"))
    files = listed.select("dataset_id", "file_id", "seq", F.coalesce("first_row_header", F.lit(True)).alias("named")).join(heads, "file_id", "left")
    if columns is None:
        table = files.where(F.col("seq") == 1).select("dataset_id", "table_names")
        files = files.drop("table_names").join(table, "dataset_id", "left")
    else:
        files = files.withColumn("table_names", F.array(*[F.lit(c) for c in columns]))
    none = F.array().cast("array<string>")
    files = files.withColumn("names", F.coalesce("names", none)).withColumn("table_names", F.coalesce("table_names", none))
    missing = F.array_sort(F.array_except("table_names", "names"))
    extra = F.array_sort(F.array_except("names", "table_names"))
    conforms = (F.size("names") > 0) & (F.size(extra) == 0) & ((F.size(missing) == 0) | ~F.col("named"))
    return files.select("dataset_id", "file_id", "seq", conforms.alias("conforms"), missing.alias("missing_columns"), extra.alias("extra_columns"), "table_names")


def file_schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Which listed files match their table's columns, and what is missing or extra."""
    ds, ff, br = _inputs(spark, root)
    c = conformance(FL.list_files(ds, ff), br)
    return c.select("dataset_id", "file_id", "conforms", "missing_columns", "extra_columns")


def duplicate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Delimited files whose body equals another file's in the same folder.

    Candidates are found by (folder, length, digest) so bodies are not
    shuffled; only candidate groups are then compared byte for byte.
    """
    ff = read_table(spark, root, "feed_files").where(F.col("body").isNotNull())
    keyed = ff.select("file_id", "folder", "file_name", "body", F.length("body").alias("_len"), F.sha2("body", 256).alias("_dig"))
    groups = keyed.groupBy("folder", "_len", "_dig").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    cand = keyed.join(groups.select("folder", "_len", "_dig"), ["folder", "_len", "_dig"], "left_semi")
    w = Window.partitionBy("folder", "body")
    return (
        cand.withColumn("original", F.min("file_name").over(w))
        .withColumn("_same", F.count(F.lit(1)).over(w))
        .where(F.col("_same") > 1)
        .select("file_id", "folder", "file_name", "original")
    )


def declared_keys(datasets: DataFrame) -> DataFrame:
    """Declared key entries of the file datasets: ``(dataset_id, column_name, data_type, length)``."""
    return datasets.select("dataset_id", F.explode("primary_key").alias("k")).select(
        "dataset_id", F.col("k.column_name").alias("column_name"), F.col("k.data_type").alias("data_type"), F.col("k.length").alias("length")
    )


def length_violations(cells: DataFrame, datasets: DataFrame) -> DataFrame:
    """Cells of declared text keys longer than their declared length."""
    keys = declared_keys(datasets).where(F.col("length").isNotNull())
    v = FL.with_values(cells).join(F.broadcast(keys.select("dataset_id", "column_name", "length")), ["dataset_id", "column_name"])
    return v.where(F.col("value").isNotNull() & (F.length("value") > F.col("length"))).select(
        "dataset_id", "file_id", "row_no", "column_name", "value", F.length("value").alias("value_length")
    )


def cast_failures(cells: DataFrame, datasets: DataFrame) -> DataFrame:
    """Cells of declared datetime keys that are null or do not read as a date."""
    keys = declared_keys(datasets).where(F.lower("data_type").isin(DATETIME_TYPES))
    v = FL.with_values(cells).join(F.broadcast(keys.select("dataset_id", "column_name")), ["dataset_id", "column_name"])
    return v.where(FL.parse_datetime_text(F.col("value")).isNull()).select(
        "dataset_id", "file_id", "row_no", "column_name", F.col("value").alias("raw_value")
    )


def varchar_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values longer than their declared text length."""
    ds, ff, br = _inputs(spark, root)
    return length_violations(FL.file_cells(FL.list_files(ds, ff), br), ds)


def key_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose declared datetime key is null or unreadable."""
    ds, ff, br = _inputs(spark, root)
    return cast_failures(FL.file_cells(FL.list_files(ds, ff), br), ds)


def value_of(name: Column) -> Column:
    """The value of the column called ``name`` in a row of ``FL.file_rows``; null if the file lacks it."""
    return F.get(F.col("values"), (F.array_position("names", name) - 1).cast("int"))


def key_problems(primary_key: Column) -> Column:
    """Declared key columns that a data row fails, with the reason and the value."""
    def check(key: Column) -> Column:
        value = value_of(key["column_name"])
        reason = (
            F.when(value.isNull(), "null")
            .when(F.lower(key["data_type"]).isin(DATETIME_TYPES) & FL.parse_datetime_text(value).isNull(), "type")
            .when(F.length(value) > key["length"], "length")
        )
        return F.struct(key["column_name"].alias("column_name"), reason.alias("reason"), value.alias("raw_value"))

    found = F.filter(F.transform(primary_key, check), lambda x: x["reason"].isNotNull())
    return F.coalesce(found, F.array().cast("array<struct<column_name:string,reason:string,raw_value:string>>"))


def repaired_names(listed: DataFrame, book_rows: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """Column names of files whose header does not fit ``columns``, repaired where possible.

    A file's extra names, from left to right, become the missing ones in the order of
    ``columns``. Files with more of the one than of the other are left out."""
    heads = FL.file_headers(listed, book_rows, records).select("file_id", FL.normalize_header(F.col("header")).alias("names"))
    table = F.array(*[F.lit(c) for c in columns])
    heads = heads.withColumn("missing", F.array_except(table, "names")).withColumn("extra", F.array_except("names", table))
    place = lambda name: (F.array_position("extra", name) - 1).cast("int")
    names = F.transform("names", lambda n: F.coalesce(F.get("missing", place(n)), n))
    return heads.where((F.size("extra") > 0) & (F.size("extra") == F.size("missing"))).select("file_id", names.alias("repaired"))


def judged_rows(listed: DataFrame, book_rows: DataFrame, conforming: DataFrame, records: DataFrame | None = None,
                repaired: DataFrame | None = None) -> DataFrame:
    """Data rows of every listed file with ``conforms`` (the file's header fits its table)
    and ``problems`` (of the row's declared key): one pass tells loaded from rejected rows.

    Files in ``repaired`` (see ``repaired_names``) are read under their repaired names."""
    files = listed.select("file_id", F.col("file_name").alias("source_file_name"), "primary_key").join(conforming.select("file_id", "conforms"), "file_id")
    rows = FL.file_rows(listed, book_rows, records).join(F.broadcast(files), "file_id")
    if repaired is not None:
        rows = rows.join(F.broadcast(repaired), "file_id", "left").withColumn("names", F.coalesce("repaired", "names")).drop("repaired")
    return rows.withColumn("problems", key_problems(F.col("primary_key"))).drop("primary_key")


def rejects(listed: DataFrame, conforming: DataFrame, rows: DataFrame) -> DataFrame:
    """What is not loaded: a row per file whose header does not fit, and per failed key
    column of each row of the other files, with the reason and all values of the row."""
    none = lambda kind: F.lit(None).cast(kind)
    files = listed.select("dataset_id", "file_id", F.col("file_name").alias("source_file_name")).join(
        F.broadcast(conforming.where(~F.col("conforms")).select("file_id")), "file_id", "left_semi"
    )
    headers = files.select("dataset_id", "file_id", "source_file_name", none("int").alias("row_no"), none("string").alias("column_name"),
                           F.lit("header").alias("reason"), none("string").alias("raw_value"), none("array<string>").alias("row_values"))
    keys = rows.where("conforms").select("dataset_id", "file_id", "source_file_name", "row_no", F.explode("problems").alias("p"), F.col("values").alias("row_values"))
    return headers.unionByName(keys.select("dataset_id", "file_id", "source_file_name", "row_no", "p.*", "row_values"))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every file and row that the feeds reject, written to and read from a quarantine table."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff)
    records = FL.delimited_records(listed.where(F.col("source_type") == "csv")).checkpoint()
    conforming = conformance(listed, br, records)
    wh = Warehouse(spark, fresh_dir(spark, "quarantine"))
    wh.append("QUARANTINE", rejects(listed, conforming, judged_rows(listed, br, conforming, records)))
    return wh.read("QUARANTINE")


ELIGIBILITY_COLUMNS = ["MEMBER_ID", "LAST_NAME", "FIRST_NAME", "DOB", "GENDER", "PLAN_CODE", "GROUP_NO", "EFF_DT", "TERM_DT", "PREMIUM", "PCP_ID"]


def coerce_datetimes(spark: SparkSession, root: str, dataset_id: int = 7) -> DataFrame:
    """Eligibility rows with their date-named columns parsed to timestamps (bad values null)."""
    ds, ff, br = _inputs(spark, root)
    listed = FL.list_files(ds, ff).where(F.col("dataset_id") == dataset_id)
    wide = FL.cells_to_rows(FL.with_values(FL.workbook_cells(listed, br)), ELIGIBILITY_COLUMNS)
    dated = FL.date_named_columns(ELIGIBILITY_COLUMNS)
    return wide.select("file_id", "row_no", "MEMBER_ID", *[FL.parse_datetime_text(F.col(c)).alias(c) for c in dated])
