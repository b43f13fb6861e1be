"""Landing files: listing, delimited parsing, workbook rows, headers, tokens.

Inputs are the landing folder listing (``feed_files``: one row per file with
its text ``body`` for delimited files) and decoded workbook rows
(``book_rows``: one row per sheet row with its ``cells``), plus the job's
dataset configuration. Every parser emits long rows
``(dataset_id, file_id, row_no, column_name, value)``: one per data row and
header column, every value as text.

Delimited parsing runs on the JVM. A file's lines are exploded, and a record
starts at a line entered outside a quoted field. Whether a line is depends on
all lines before it, so each line is read as a map from the state it may be
entered in (outside or inside a quoted field) to the state it leaves. Such maps
combine: first inside fixed blocks of lines, then over one summary row per
block. A single huge file thus spreads over many tasks, and its lines are
shuffled only twice: once into blocks, once into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# The missing-value tokens the readers turn into null (pandas' default set).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# File extensions each feed kind takes (case-sensitive, after the last dot).
DELIMITED_EXTENSIONS = ["txt", "csv"]
WORKBOOK_EXTENSIONS = ["xls", "xlsx", "xlsm", "xlsb", "ods"]

LINES_PER_BLOCK = 8192


def is_null_token(c: Column) -> Column:
    return c.isin(*NULL_TOKENS)


def null_tokens_to_null(c: Column) -> Column:
    """The value, or null when it is exactly a missing-value token."""
    return F.when(~is_null_token(c), c)


def normalize_header(header: Column) -> Column:
    """Unique column names from a header array.

    A blank (empty or null) name at position p becomes ``Unnamed: p``; a name
    seen k times before becomes ``name.k``; other names are kept exactly.
    """
    def earlier(x, i):
        return F.size(F.filter(F.slice(header, 1, i), lambda y: y == x))

    return F.transform(
        header,
        lambda x, i: F.when(x.isNull() | (x == ""), F.concat(F.lit("Unnamed: "), i.cast("string")))
        .when(earlier(x, i) > 0, F.concat(x, F.lit("."), earlier(x, i).cast("string")))
        .otherwise(x),
    )


def list_files(datasets: DataFrame, files: DataFrame) -> DataFrame:
    """Each file dataset's files, matched by exact folder and extension.

    Adds ``seq``: the file's 1-based position in file-name (binary) order
    within its dataset. Keeps the dataset's parsing options.
    """
    ds = datasets.where(F.col("source_type").isin("csv", "excel")).select(
        "dataset_id", "source_type", F.col("path").alias("folder"), "skip_rows", "delimiter", "primary_key",
        "archive_file", "archive_file_path", "delete_file", "vendor_name", "process_name", "first_row_header",
    )
    ext = F.regexp_extract(F.col("file_name"), r"\.([^.]*)$", 1)
    kind_ok = F.when(F.col("source_type") == "csv", ext.isin(*DELIMITED_EXTENSIONS)).otherwise(ext.isin(*WORKBOOK_EXTENSIONS))
    listed = files.join(ds, "folder").where(F.col("file_name").contains(".") & kind_ok)
    # A listing is file metadata (one small row per file), ordered per dataset.
    return listed.withColumn("seq", F.row_number().over(Window.partitionBy("dataset_id").orderBy("file_name")).cast("int"))


# ---- delimited files --------------------------------------------------------

def _escaped(delim: Column) -> Column:
    return F.when(delim.rlike("^[A-Za-z0-9]$"), delim).otherwise(F.concat(F.lit("\\"), delim))


def _fields(text: Column, delim: Column) -> Column:
    """Fields of ``text``, which starts with a delimiter, as written.

    A field that opens with a quote runs to its closing quote (a doubled quote is part
    of it) and on to the next delimiter, or to the end of the text if none closes it.
    Quotes elsewhere are ordinary characters."""
    plain = F.concat(F.lit("[^"), _escaped(delim), F.lit("]*+"))
    pattern = F.concat(_escaped(delim), F.lit('("(?:[^"]++|"")*+(?:"'), plain, F.lit(")?|"), plain, F.lit(")"))
    return F.regexp_extract_all(text, pattern, 1)


OPEN_FIELD = r'^"[^"]*+(?:""[^"]*+)*+$'  # a quoted field without its closing quote


def _unquote(f: Column) -> Column:
    """A quoted field without its quotes, doubled quotes made single; text after the
    closing quote stays."""
    inner = F.regexp_extract(f, r'(?s)^"([^"]*+(?:""[^"]*+)*+)', 1)
    rest = F.substr(f, F.length(inner) + F.lit(3))
    return F.when(f.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), rest)).otherwise(f)


def _leaves_open(line: Column, delim: Column) -> tuple[Column, Column]:
    """Whether a line leaves a quoted field open, entered outside and inside of one."""
    def open_after(text: Column) -> Column:
        last = F.element_at(_fields(text, delim), -1)
        return F.coalesce(last.rlike(OPEN_FIELD), F.lit(False))

    has_quote = line.contains('"')
    outside = F.when(has_quote, open_after(F.concat(delim, line))).otherwise(F.lit(False))
    # Entered inside, the line goes on as if its first field had just been opened.
    inside = F.when(has_quote, open_after(F.concat(delim, F.lit('"'), line))).otherwise(F.lit(True))
    return outside, inside


def _entered_open(outside: str, inside: str, before: WindowSpec) -> tuple[Column, Column]:
    """Whether rows in a window are entered with a field open, by how its first row was.

    A row whose two outcomes agree settles the state; after it, only rows that turn the
    state around count."""
    turns = F.coalesce(F.sum((F.col(outside) & ~F.col(inside)).cast("int")).over(before), F.lit(0))
    settled = F.last(F.when(F.col(outside) == F.col(inside), F.struct(F.col(outside).alias("open"), F.col("turns_to").alias("turns"))), True).over(before)
    since = (turns - F.coalesce(settled["turns"], F.lit(0))) % 2 == 1
    return F.coalesce(settled["open"], F.lit(False)) != since, F.coalesce(settled["open"], F.lit(True)) != since


def delimited_records(listed: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """Records of each delimited file: ``(file_id, rec, fields, has_header)``; ``rec`` 1 is
    the header, unless the dataset's ``first_row_header`` is false.

    ``listed`` has ``dataset_id, file_id, body, delimiter, skip_rows``. Lines
    split at LF (a CR before it dropped, a leading byte-order mark dropped);
    ``skip_rows`` n > 0 drops the first n lines; blank lines between records
    are skipped; a quoted field may span lines.
    """
    has_header = F.coalesce(F.col("first_row_header"), F.lit(True)) if "first_row_header" in listed.columns else F.lit(True)
    files = listed.select(
        "dataset_id", "file_id", has_header.alias("has_header"),
        F.coalesce(F.col("delimiter"), F.lit("|")).alias("delim"),
        F.greatest(F.coalesce(F.col("skip_rows"), F.lit(0)), F.lit(0)).alias("skip"),
        F.regexp_replace(F.col("body"), "^\ufeff", "").alias("body"),
    ).where(F.col("body").isNotNull())
    lines = files.select(
        "dataset_id", "file_id", "has_header", "delim", "skip", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line")
    ).where(F.col("pos") >= F.col("skip"))
    outside, inside = _leaves_open(F.col("line"), F.col("delim"))
    lines = (
        lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
        .withColumn("o", outside).withColumn("i", inside)
        .withColumn("blk", F.floor(F.col("pos") / F.lit(block)))
    )

    # Level 1: inside each block, for both states the block may be entered in.
    in_blk = Window.partitionBy("file_id", "blk").orderBy("pos")
    before = in_blk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("turns_to", F.sum((F.col("o") & ~F.col("i")).cast("int")).over(upto))
    open0, open1 = _entered_open("o", "i", before)
    nonblank = F.col("line") != ""
    lines = lines.withColumn("s0", ~open0).withColumn("s1", ~open1)
    lines = lines.withColumn("c0", F.sum((F.col("s0") & nonblank).cast("int")).over(upto)).withColumn(
        "c1", F.sum((F.col("s1") & nonblank).cast("int")).over(upto)
    )
    leaves = lambda s: F.when(F.col(s), F.col("o")).otherwise(F.col("i"))
    summary = lines.groupBy("file_id", "blk").agg(
        F.max_by(leaves("s0"), "pos").alias("o"), F.max_by(leaves("s1"), "pos").alias("i"), F.max("c0").alias("t0"), F.max("c1").alias("t1")
    )

    # Level 2: one row per block, ordered per file.
    blocks = Window.partitionBy("file_id").orderBy("blk")
    over_blk = blocks.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("turns_to", F.sum((F.col("o") & ~F.col("i")).cast("int")).over(blocks))
    summary = summary.withColumn("entered_open", _entered_open("o", "i", over_blk)[0])
    starts = F.sum(F.when(F.col("entered_open"), F.col("t1")).otherwise(F.col("t0"))).over(over_blk)
    summary = summary.select("file_id", "blk", "entered_open", F.coalesce(starts, F.lit(0)).alias("starts_before"))

    placed = lines.join(summary, ["file_id", "blk"])
    start = F.when(F.col("entered_open"), F.col("s1")).otherwise(F.col("s0"))
    rec = F.when(F.col("entered_open"), F.col("c1")).otherwise(F.col("c0")) + F.col("starts_before")
    placed = placed.where(~(start & (F.col("line") == ""))).withColumn("rec", rec)

    records = placed.groupBy("dataset_id", "file_id", "has_header", "delim", "rec").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))), lambda x: x["line"]), "\n").alias("text")
    )
    fields = F.transform(_fields(F.concat("delim", "text"), F.col("delim")), _unquote)
    return records.select("dataset_id", "file_id", "has_header", "rec", fields.alias("fields"))


def _delimited_rows(listed: DataFrame, block: int = LINES_PER_BLOCK, records: DataFrame | None = None) -> DataFrame:
    """Data rows with their file's column names: ``(dataset_id, file_id, row_no, names, fields)``."""
    recs = records if records is not None else delimited_records(listed, block)
    headers = delimited_headers(listed, block, recs).select("file_id", normalize_header(F.col("header")).alias("names"))
    data = recs.where((F.col("rec") > 1) | ~F.col("has_header"))
    row_no = (F.col("rec") - F.col("has_header").cast("int")).cast("int").alias("row_no")
    return data.join(F.broadcast(headers), "file_id").select("dataset_id", "file_id", row_no, "names", "fields")


def _to_cells(rows: DataFrame) -> DataFrame:
    return rows.select("dataset_id", "file_id", "row_no", F.posexplode("names").alias("position", "column_name"), "fields").select(
        "dataset_id", "file_id", "row_no", "position", "column_name", F.get(F.col("fields"), F.col("position")).alias("raw")
    )


def delimited_cells(listed: DataFrame, block: int = LINES_PER_BLOCK, records: DataFrame | None = None) -> DataFrame:
    """Raw cells of delimited files: one row per data row and header column.

    ``raw`` is the field text before null-token conversion (null for a missing
    trailing field); ``row_no`` counts data records from 1. ``records`` may be
    a materialized result of ``delimited_records`` to parse only once.
    """
    return _to_cells(_delimited_rows(listed, block, records))


def delimited_headers(listed: DataFrame, block: int = LINES_PER_BLOCK, records: DataFrame | None = None) -> DataFrame:
    """Header fields of each delimited file: ``(dataset_id, file_id, header, table_width)``.

    Columns of a file without a header row are named by position, from 0, as far as its
    widest record goes. ``table_width`` is how many columns a table made for this file
    gets: all of the header, or as many as its first record has fields."""
    recs = records if records is not None else delimited_records(listed, block)
    named = recs.where((F.col("rec") == 1) & F.col("has_header")).select("dataset_id", "file_id", F.col("fields").alias("header"), F.size("fields").alias("table_width"))
    bare = recs.where(~F.col("has_header")).groupBy("dataset_id", "file_id").agg(
        F.max(F.size("fields")).alias("n"), F.max(F.when(F.col("rec") == 1, F.size("fields"))).alias("table_width")
    )
    positions = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: i.cast("string"))
    return named.unionByName(bare.select("dataset_id", "file_id", positions.alias("header"), "table_width"))


# ---- workbooks --------------------------------------------------------------

def _first_sheets(listed: DataFrame, book_rows: DataFrame) -> DataFrame:
    # The listing goes to the rows: it has one small row per file, a sheet up to 2^20.
    opts = listed.select("dataset_id", "file_id", F.coalesce(F.col("skip_rows"), F.lit(0)).alias("skip"))
    return book_rows.where(F.col("sheet_pos") == 0).join(F.broadcast(opts), "file_id")


def _header_row_no(skip: Column) -> Column:
    return F.when(skip > 0, skip).otherwise(F.lit(0))


def workbook_headers(listed: DataFrame, book_rows: DataFrame) -> DataFrame:
    """The header row of each workbook's first sheet: ``(dataset_id, file_id, header)``."""
    rows = _first_sheets(listed, book_rows)
    return rows.where(F.col("row_no") == _header_row_no(F.col("skip"))).select(
        "dataset_id", "file_id", F.col("cells").alias("header"), F.size("cells").alias("table_width")
    )


def workbook_data_rows(listed: DataFrame, book_rows: DataFrame) -> DataFrame:
    """Data rows of each first sheet, after leading and trailing skips.

    With ``skip_rows`` n > 0, row n is the header and rows below it go; with
    ``-m``, the m data rows with the highest ``row_no`` go (all, if m or fewer
    remain). A sheet has at most 2^20 rows, so ranking rows per sheet is a
    bounded task.
    """
    rows = _first_sheets(listed, book_rows)
    data = rows.where(F.col("row_no") > _header_row_no(F.col("skip")))
    footer = F.when(F.col("skip") < 0, -F.col("skip")).otherwise(F.lit(0))
    from_end = F.row_number().over(Window.partitionBy("file_id").orderBy(F.col("row_no").desc()))
    return data.withColumn("_from_end", from_end).where(F.col("_from_end") > footer).drop("_from_end")


def _workbook_rows(listed: DataFrame, book_rows: DataFrame) -> DataFrame:
    headers = workbook_headers(listed, book_rows).select("file_id", normalize_header(F.col("header")).alias("names"))
    rows = workbook_data_rows(listed, book_rows).join(F.broadcast(headers), "file_id")
    return rows.select("dataset_id", "file_id", "row_no", "names", F.col("cells").alias("fields"))


def workbook_cells(listed: DataFrame, book_rows: DataFrame) -> DataFrame:
    """Raw cells of workbook data rows: one row per data row and header column."""
    return _to_cells(_workbook_rows(listed, book_rows))


def file_rows(listed: DataFrame, book_rows: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Data rows of every listed file: ``(dataset_id, file_id, row_no, names, values)``.

    ``values`` are the parsed values (null for a missing-value token or a missing field)
    in the order of ``names``, the file's column names."""
    rows = _delimited_rows(listed.where(F.col("source_type") == "csv"), records=records).unionByName(
        _workbook_rows(listed.where(F.col("source_type") == "excel"), book_rows)
    )
    values = F.transform("names", lambda _, i: null_tokens_to_null(F.get(F.col("fields"), i)))
    return rows.select("dataset_id", "file_id", "row_no", "names", values.alias("values"))


def file_headers(listed: DataFrame, book_rows: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Raw headers of every listed file, delimited or workbook."""
    return delimited_headers(listed.where(F.col("source_type") == "csv"), records=records).unionByName(
        workbook_headers(listed.where(F.col("source_type") == "excel"), book_rows)
    )


def file_cells(listed: DataFrame, book_rows: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Raw cells of every listed file, delimited or workbook."""
    return delimited_cells(listed.where(F.col("source_type") == "csv"), records=records).unionByName(
        workbook_cells(listed.where(F.col("source_type") == "excel"), book_rows)
    )


def with_values(cells: DataFrame) -> DataFrame:
    """Cells with ``value``: the raw text, or null for a missing-value token."""
    return cells.withColumn("value", null_tokens_to_null(F.col("raw")))


def cells_to_rows(cells: DataFrame, columns: list[str], keys: tuple[str, ...] = ("dataset_id", "file_id", "row_no")) -> DataFrame:
    """Wide rows from long cells: one column per name in ``columns``.

    A pivot with fixed output columns, so it is a single aggregate per row.
    """
    return cells.groupBy(*keys).agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns])


# ---- text parsing -----------------------------------------------------------

DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_datetime_text(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as timestamp, white space around it aside; else null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(
        t.rlike(DATE_OR_DATETIME),
        F.when(
            F.length(t) == 10, t.try_cast("date").cast("timestamp_ntz")
        ).otherwise(t.try_cast("timestamp_ntz")),
    )


def date_named_columns(columns: list[str]) -> list[str]:
    """Columns chosen as dates by name: upper name holds DATE, _DT or TIMESTAMP."""
    return [c for c in columns if any(tok in c.upper() for tok in ("DATE", "_DT", "TIMESTAMP"))]
