"""CSV files, or their text lines in a table: parse by header name into typed rows.

Raw files arrive as one row per text line (``file_id``, ``line_no``,
``line``), line 1 being the header.  Parsing stays distributed and JVM-side:
each file's header is split once and joined back to its data lines by
``file_id``; cells are bound to columns by header name, so column order may
vary between files, columns may be missing and unknown ones are ignored.

Cell rules: a byte-order mark and a trailing carriage return are dropped and
blank lines skipped; fields split at commas outside double quotes and the
quotes are removed; an empty cell is NULL.  Integers are an optional sign and
digits, optionally followed by '.' and zeros; doubles are decimal or exponent
notation; both may carry surrounding spaces, and 'NaN' is NULL.  Dates are
``yyyy-MM-dd`` only.  Strings keep their text as is.  A non-empty cell that
fails its type is NULL and makes the row invalid.  A quoted field ends on the
line it began on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import TableSpec

# Comma not inside a double-quoted field: an even number of quotes follows it.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside quotes, quotes removed."""
    return F.transform(F.split(line, FIELD_SPLIT), lambda f: F.regexp_replace(f, '"', ""))


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with BOM and CR removed and blank lines dropped."""
    return lines.select("file_id", "line_no", clean_line(F.col("line")).alias("line")).where(F.col("line") != "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields (``header`` array)."""
    h = lines.where(F.col("line_no") == 1).select("file_id", clean_line(F.col("line")).alias("line"))
    return h.select("file_id", split_fields(F.col("line")).alias("header"))


def cells_by_name(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header: file_id, line_no, header, cells."""
    data = prepared_lines(lines).where(F.col("line_no") > 1)
    data = data.select("file_id", "line_no", split_fields(F.col("line")).alias("cells"))
    return data.join(headers(lines), "file_id")


def cell(name: str) -> Column:
    """The text of a named column's cell, NULL when the column is absent."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def parse_cell(text: Column, type_name: str) -> tuple[Column, Column]:
    """Return ``(value, failed)`` for a cell's text under a declared type."""
    empty = text.isNull() | (text == "")
    if type_name == "string":
        return F.when(~empty, text), F.lit(False)
    if type_name == "date":
        ok = text.rlike(DATE_TEXT)
        value = F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
        return F.when(~empty, value), ~empty & value.isNull()
    t = F.trim(text)
    nan = t == "NaN"
    if type_name == "bigint":
        digits = F.regexp_replace(t, r"\.0*$", "")
        value = F.when(t.rlike(INTEGER_TEXT), digits.try_cast("bigint"))
    elif type_name == "double":
        value = F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))
    else:
        raise ValueError(f"unsupported type {type_name}")
    value = F.when(~empty & ~nan, value)
    return value, ~empty & ~nan & value.isNull()


def typed_cells(rows: DataFrame, spec: TableSpec, *kept: str) -> DataFrame:
    """The columns ``kept``, the spec's columns, and ``failed``: whether a non-empty cell failed its type.

    ``rows`` has each line's ``cells`` and its file's ``header``.
    """
    cols, fails = [], []
    for c in spec.columns:
        value, failed = parse_cell(cell(c.name), c.type)
        cols.append(value.alias(c.name))
        fails.append(failed)
    failed_any = F.lit(False)
    for f in fails:
        failed_any = failed_any | f
    return rows.select(*kept, *cols, failed_any.alias("failed"))


def is_valid(spec: TableSpec) -> Column:
    """Whether the ``cells`` of a line fit the spec's types and no key is NULL."""
    valid = F.lit(True)
    for c in spec.columns:
        value, failed = parse_cell(cell(c.name), c.type)
        valid = valid & ~failed
        if c.name in spec.key_names:
            valid = valid & value.isNotNull()
    return valid


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of raw files for one table spec.

    One row per non-blank data line, repeats included: file_id, line_no, the
    spec's columns in declared order, and ``valid`` (false when a non-empty
    cell failed its type or a key is NULL).  Header-only files give no rows.
    """
    typed = typed_cells(cells_by_name(lines), spec, "file_id", "line_no")
    key_ok = F.lit(True)
    for k in spec.key_names:
        key_ok = key_ok & F.col(k).isNotNull()
    return typed.select("file_id", "line_no", *spec.column_names, (~F.col("failed") & key_ok).alias("valid"))


def read_csv_files(
    spark: SparkSession, path: str | list[str], spec: TableSpec, *, edition: str = "full", delivered_at: Column | None = None
) -> DataFrame:
    """Read CSV files from any storage Spark can read, as rows of a parsed feed.

    Each file's first non-blank line is its header; columns may differ in
    order between files, be missing (NULL) or be unknown (ignored).  Lines equal to
    the header are no data.  ``delivered_at`` says when a file arrived,
    as a timestamp computed from its ``path``; by default it is the file's modification time.  Returns
    file_id (a hash of the path), edition, delivered_at, the spec's columns and
    ``failed`` (whether a non-empty cell failed its type and is NULL).
    """
    meta = {"path": "file_path", "modified": "file_modification_time", "block": "file_block_start"}
    lines = spark.read.text(path).select(
        *[F.col(f"_metadata.{name}").alias(alias) for alias, name in meta.items()],
        F.monotonically_increasing_id().alias("place"),
        clean_line(F.col("value")).alias("line"),
    )
    lines = lines.where(F.trim("line") != "")
    # A file's first block lies in one task, whose lines are numbered in order.
    first = lines.where("block = 0").groupBy("path").agg(F.min_by("line", "place").alias("header_line"))
    arrived = (delivered_at if delivered_at is not None else F.col("modified")).alias("delivered_at")
    rows = lines.join(first, "path").where("line <> header_line").select(
        F.xxhash64("path").alias("file_id"),
        F.lit(edition).alias("edition"),
        arrived,
        split_fields(F.col("header_line")).alias("header"),
        split_fields(F.col("line")).alias("cells"),
    )
    return typed_cells(rows, spec, "file_id", "edition", "delivered_at")


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each raw file's column types from its cells.

    One row per header column: file_id, position (1-based), column_name,
    inferred_type.  Over the column's non-empty cells, surrounding spaces
    ignored: 'date' if all are yyyy-MM-dd; else 'bigint' if all are a sign and
    digits; else 'double' if all are decimal or exponent numbers or NaN; else
    'string'.  A column without a non-empty cell is 'string'.
    """
    hdr = headers(lines).select("file_id", F.posexplode("header").alias("pos0", "column_name"))
    data = prepared_lines(lines).where(F.col("line_no") > 1)
    cells = data.select("file_id", F.posexplode(split_fields(F.col("line"))).alias("pos0", "text"))
    t = F.trim(F.col("text"))
    cells = cells.where(t != "").select(
        "file_id",
        "pos0",
        t.rlike(DATE_TEXT).alias("is_date"),
        t.rlike(r"^[+-]?[0-9]+$").alias("is_int"),
        (t.rlike(DOUBLE_TEXT) | (t == "NaN")).alias("is_double"),
    )
    stats = cells.groupBy("file_id", "pos0").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_date").alias("dates"),
        F.count_if("is_int").alias("ints"),
        F.count_if("is_double").alias("doubles"),
    )
    j = hdr.join(stats, ["file_id", "pos0"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    inferred = (
        F.when(n == 0, "string")
        .when(F.col("dates") == n, "date")
        .when(F.col("ints") == n, "bigint")
        .when(F.col("doubles") == n, "double")
        .otherwise("string")
    )
    return j.select(
        "file_id", (F.col("pos0") + 1).cast("int").alias("position"), "column_name", inferred.alias("inferred_type")
    )


def header_drift(lines: DataFrame, files: DataFrame, declared: dict[str, list[str]]) -> DataFrame:
    """Compare each raw file's header with its feed's declared columns.

    ``files`` gives each file's feed.  One row per raw file: file_id, feed,
    missing_columns (declared order), extra_columns (header order),
    reordered, header_only.
    """
    spark = lines.sparkSession
    decl = spark.createDataFrame(list(declared.items()), "feed string, declared array<string>")
    h = lines.where(F.col("line_no") == 1).select(
        "file_id", F.split(clean_line(F.col("line")), ",").alias("header")
    )
    body = prepared_lines(lines).where(F.col("line_no") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    j = h.join(files.select("file_id", "feed"), "file_id").join(F.broadcast(decl), "feed").join(body, "file_id", "left")
    present_in_decl_order = F.filter(F.col("declared"), lambda c: F.array_contains(F.col("header"), c))
    present_in_header_order = F.filter(F.col("header"), lambda c: F.array_contains(F.col("declared"), c))
    return j.select(
        "file_id",
        "feed",
        F.filter(F.col("declared"), lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(F.col("declared"), c)).alias("extra_columns"),
        (F.array_distinct(present_in_header_order) != present_in_decl_order).alias("reordered"),
        F.col("_n").isNull().alias("header_only"),
    )


def select_like_header(df: DataFrame, header_line: str) -> DataFrame:
    """Keep only the columns named in a CSV header line, in that header's order."""
    names = [n.replace('"', "") for n in header_line.lstrip("\ufeff").rstrip("\r").split(",")]
    return df.select(*[n for n in names if n in df.columns])
