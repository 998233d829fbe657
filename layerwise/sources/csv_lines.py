"""CSV export files as line tables, parsed by their own headers.

A line table has one row per physical line: (file_name, line_no, line), line 1 being the header.
Files may order their columns differently, start with a byte-order mark, end lines with a
carriage return or hold malformed lines. Fields are split on the JVM with one regular
expression (double-quote quoting with doubled quotes), matched to their header by name, so no
file needs the same column order, and typed in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwise.functions.names import snake_case_column
from layerwise.functions.sqlexpr import lit, q

# Field texts read as NULL.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "-nan", "#N/A"]

# One field after a separating comma: a quoted field (doubled quotes inside) or a bare one.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'
INTEGER_PATTERN = r"^[+-]?\d+$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

LINE_COLUMNS = ["file_name", "line_no", "line"]
BROADCAST_BLOCKS = 500_000


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark at the start of a file."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def null_token(value: Column) -> Column:
    """NULL for the null tokens, the text itself otherwise."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


# A file is cut into blocks for reading; the lines of one block are read in order by one task.
BLOCK_COLUMNS = ["_metadata.file_path", "_metadata.file_block_start", "value"]


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Line table of the text files under ``path`` (a folder or glob).

    Large files are read by many tasks. Lines end with a line feed; a final one ends the last line
    rather than adding one. The lines are checkpointed, so that their numbers stay fixed.
    """
    blocks = (spark.read.format("text").option("lineSep", "\n").load(path)
              .selectExpr(*BLOCK_COLUMNS).toDF("file_name", "block", "line"))
    return number_lines(blocks.withColumn("_id", F.monotonically_increasing_id())
                        .checkpoint(eager=True))


def number_lines(blocks: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from lines read block by block.

    ``blocks`` has the columns file_name, block (its first byte), line and _id, which rises by one
    from line to line of a block. Counting the lines of each block gives the number of the first line
    of the next, so lines are numbered without sorting them.
    """
    sizes = blocks.groupBy("file_name", "block").agg(F.min("_id").alias("_first"),
                                                     F.count("*").alias("_lines"))
    earlier = (Window.partitionBy("file_name").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file_name", "block", (
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    # One short row per block; half a million blocks of the usual 128 MB are 64 TB.
    if sizes.count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    return blocks.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("_id") + F.col("_start")).alias("line_no"), "line")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, fields, is_header, is_empty) for every line of a line table."""
    text = clean_line(F.col("line"), F.col("line_no"))
    return lines.select("file_name", "line_no", text.alias("_text")).select(
        "file_name", "line_no",
        F.when(F.col("_text") == "", F.array().cast("array<string>"))
        .otherwise(split_fields(F.col("_text"))).alias("fields"),
        (F.col("line_no") == 1).alias("is_header"), (F.col("_text") == "").alias("is_empty"))


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header): the raw header fields of every file."""
    parsed = parsed_lines(lines.where(F.col("line_no") == 1))
    return parsed.select("file_name", F.col("fields").alias("header"))


def header_names(lines: DataFrame) -> DataFrame:
    """(raw_name, clean_name) for every distinct header field."""
    raw = headers(lines).select(F.explode("header").alias("raw_name")).distinct()
    return raw.select("raw_name", snake_case_column(F.col("raw_name")).alias("clean_name"))


def name_collisions(names: DataFrame) -> list[tuple[str, str, str]]:
    """Pairs of raw headers that map to one clean name (collected; few by nature)."""
    grouped = names.groupBy("clean_name").agg(F.sort_array(F.collect_set("raw_name")).alias("raws"))
    bad = grouped.where(F.size("raws") > 1).limit(10).collect()
    return [(r["raws"][0], r["raws"][1], r["clean_name"]) for r in bad]


def checked_header_names(lines: DataFrame) -> DataFrame:
    """:func:`header_names`, failing when two raw headers share a clean name."""
    names = header_names(lines)
    collisions = name_collisions(names)
    if collisions:
        a, b, clean = collisions[0]
        raise ValueError(f"headers {a!r} and {b!r} both become {clean!r}")
    return names


def header_names_per_file(lines: DataFrame) -> DataFrame:
    """(file_name, names): each file's clean header names in its own order."""
    return headers(lines).select(
        "file_name", F.transform("header", lambda f: snake_case_column(f)).alias("names"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields and a status: (file_name, line_no, fields, status).

    status is 'ok', 'empty', 'too_few_fields' or 'too_many_fields', against the field count of
    the file's header (one row per file, joined by file name).
    """
    parsed = parsed_lines(lines)
    widths = parsed.where("is_header").select("file_name", F.size("fields").alias("_width"))
    data = parsed.where(~F.col("is_header")).join(widths, "file_name")
    n, m = F.size("fields"), F.col("_width")
    status = (F.when(F.col("is_empty"), F.lit("empty"))
              .when(n < m, F.lit("too_few_fields"))
              .when(n > m, F.lit("too_many_fields"))
              .otherwise(F.lit("ok")))
    return data.select("file_name", "line_no", "fields", status.alias("status"))


def malformed_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """(file_name, line_no, reason, fields) for data lines that cannot be loaded."""
    classified = classified if classified is not None else classify_lines(lines)
    return classified.where(F.col("status") != "ok").select(
        "file_name", "line_no", F.col("status").alias("reason"),
        F.size("fields").cast("int").alias("fields"))


def column_order(lines: DataFrame) -> list[str]:
    """Clean column names in the order most files give them (ties: the first file by name),
    then names only other files use, by first file and position. Headers are metadata: one
    short row per file, so only the chosen order and the distinct names are collected."""
    named = header_names_per_file(lines)
    common = (named.groupBy("names").agg(F.count(F.lit(1)).alias("_files"),
                                         F.min("file_name").alias("_first"))
              .orderBy(F.desc("_files"), "_first").limit(1).collect())
    order = list(common[0]["names"]) if common else []
    rest = (named.select("file_name", F.posexplode("names").alias("pos", "name"))
            .where(~F.col("name").isin(order) if order else F.lit(True))
            .groupBy("name").agg(F.min(F.struct("file_name", "pos")).alias("first"))
            .orderBy("first").collect())
    return order + [r["name"] for r in rest]


def field_values(lines: DataFrame, columns: Sequence[str],
                 classified: DataFrame | None = None) -> DataFrame:
    """Loadable data lines as text columns (null tokens → NULL), matched by header name,
    plus source_file and _line_no."""
    classified = classified if classified is not None else classify_lines(lines)
    ok = classified.where(F.col("status") == "ok")
    # Per file, the 1-based field position of every wanted column (0 when the file lacks it):
    # one short row per file, so each value is then a direct array access.
    positions = header_names_per_file(lines).selectExpr(
        "file_name", *[f"array_position(names, {lit(c)}) AS _p{i}" for i, c in enumerate(columns)])
    keyed = ok.join(positions, "file_name")
    tokens = ", ".join(lit(t) for t in NULL_TOKENS)

    def value(i: int, c: str) -> str:
        v = f"CASE WHEN _p{i} > 0 THEN element_at(fields, CAST(_p{i} AS INT)) END"
        return f"CASE WHEN ({v}) IN ({tokens}) THEN CAST(NULL AS STRING) ELSE {v} END AS {q(c)}"

    return keyed.selectExpr(*[value(i, c) for i, c in enumerate(columns)],
                            "file_name AS source_file", "CAST(line_no AS BIGINT) AS _line_no")


def infer_types(values: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """bigint when every non-null value is an integer literal, double when every one is a
    number, else string; decided for all columns in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = q(c)
        aggs.append(f"count_if({v} IS NOT NULL AND NOT (({v} RLIKE {lit(INTEGER_PATTERN)}) "
                    f"AND try_cast({v} AS BIGINT) IS NOT NULL)) AS i{i}")
        aggs.append(f"count_if({v} IS NOT NULL AND NOT (({v} RLIKE {lit(NUMBER_PATTERN)}) "
                    f"AND try_cast({v} AS DOUBLE) IS NOT NULL)) AS d{i}")
    counts = values.selectExpr(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        out[c] = "bigint" if counts[f"i{i}"] == 0 else "double" if counts[f"d{i}"] == 0 else "string"
    return out


def typed_rows(lines: DataFrame, schema: StructType | None = None,
               classified: DataFrame | None = None) -> DataFrame:
    """Loadable data lines as typed rows plus source_file and _line_no.

    With ``schema`` the columns are those of the schema (missing ones NULL, values that do not
    fit NULL); without it the columns come from the headers and their types are inferred.
    """
    if schema is None:
        columns = column_order(lines)
        values = field_values(lines, columns, classified)
        types = infer_types(values, columns)
        return values.selectExpr(*[f"try_cast({q(c)} AS {types[c]}) AS {q(c)}" for c in columns],
                                 "source_file", "_line_no")
    columns = [f.name for f in schema.fields]
    values = field_values(lines, columns, classified)
    # Casts alone would also take texts such as 1.5f, Infinity or padded integers.
    patterns = {"bigint": INTEGER_PATTERN, "int": INTEGER_PATTERN, "double": NUMBER_PATTERN}

    def typed(name: str, kind: str) -> str:
        cast = f"try_cast({q(name)} AS {kind})"
        if kind not in patterns:
            return f"{cast} AS {q(name)}"
        fits = f"{q(name)} RLIKE {lit(patterns[kind])}"
        if kind == "double":
            fits = f"({fits} OR lower({q(name)}) = 'nan')"
        return f"CASE WHEN {fits} THEN {cast} END AS {q(name)}"

    return values.selectExpr(*[typed(f.name, f.dataType.simpleString()) for f in schema.fields],
                             "source_file", "_line_no")


def read_csv_exports(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Typed rows of the CSV export files under ``path``: each file parsed by its own header
    (see :func:`typed_rows`); malformed lines are left out (see :func:`malformed_lines`)."""
    lines = read_text_files(spark, path)
    checked_header_names(lines)
    return typed_rows(lines, schema)
