"""Raw snapshot files, given as their lines, parsed into paper records.

A snapshot file has one of three layouts: JSON Lines (one record per line,
blank lines allowed), an indented JSON array spread over many lines, or a
one-line JSON array. The layout of each file follows from its first non-blank
character: ``[`` means an array, anything else JSON Lines.

Files arrive as rows ``(file_name, line_no, text)``. No file is ever gathered
into one row or one task:

* JSON Lines records are single lines, parsed where they lie;
* lines of array files are first cut where one object ends and another begins, as
  in ``}, {``, so no two elements share a piece of text;
* array elements are found from the bracket depth at the start of each piece,
  a running sum of depth changes. String literals are removed before
  counting, and a line of indented JSON never splits a string, so the count
  is exact. An element starts on a piece at depth 1 and is assembled from its
  own few pieces only.

Running sums and record numbers over a file use a nested prefix sum: per
block of lines, then per block of block totals, then over those, so a file of
any size is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.functions.categories import main_category
from trendspark.functions.dates import month_start, parse_event_date
from trendspark.workspace import materialize

# Lines per block of the prefix sums, and levels of blocks of blocks.
BLOCK_LINES = 4096
PREFIX_LEVELS = 3

_BLANKS = " \t\r\n"

# A JSON string literal, written so the regex engine never recurses per character.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# What stands up to the end of an object or list that another one follows, or to the end of the line.
_UP_TO_NEXT_OBJECT = r'(?:[^"}\]]++|' + _STRING_LITERAL + r'|[}\]](?!\s*,?\s*[\[{])|")*+[}\]]?'


@dataclass(frozen=True)
class SnapshotScan:
    """Parsed records, the per-file layout report and the malformed files."""

    records: DataFrame
    layouts: DataFrame
    malformed: DataFrame


def _is_blank(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^\s*$"))


def _char_count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, chars, ""))


def prefix_sum(
    df: DataFrame,
    part: list[str],
    order: str,
    value: str,
    out: str,
    block: int = BLOCK_LINES,
    levels: int = PREFIX_LEVELS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows (by ``order``) of the same part.

    Rows are cut into blocks of ``block`` consecutive ``order`` values. One
    shuffle by (part, block) gives each row its running sum within the block
    and the block's total. The block totals (one small row per block) get
    their own prefix sum the same way, blocks of blocks, for ``levels`` levels;
    only the last level is one window per part, over at most
    rows / ``block`` ** (``levels`` − 1) rows, so even a part holding a third
    of all rows is spread over many tasks. The annotated rows of the first
    level are checkpointed to the shared folder, so chained prefix sums read
    each pass's result once instead of recomputing it for every use.
    """
    tag = f"_l{levels}"
    blk, within, total, first, offset = (f"{tag}{n}" for n in ("block", "within", "total", "first", "offset"))
    in_block = Window.partitionBy(*part, blk).orderBy(order)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = (
        df.withColumn(blk, F.floor(F.col(order) / block))
        .withColumn(within, F.coalesce(F.sum(value).over(before), F.lit(0)))
        .withColumn(total, F.sum(value).over(whole))
        .withColumn(first, F.row_number().over(in_block) == 1)
    )
    if levels == PREFIX_LEVELS:
        b = materialize(b)
    blocks = b.where(F.col(first)).select(*part, blk, total)
    if levels > 2:
        offsets = prefix_sum(blocks, part, blk, total, offset, block, levels - 1).select(*part, blk, offset)
    else:
        earlier = Window.partitionBy(*part).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        offsets = blocks.select(*part, blk, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(offset))
    return (
        b.join(offsets, on=part + [blk], how="inner")
        .withColumn(out, (F.col(offset) + F.col(within)).cast("long"))
        .drop(blk, offset, within, total, first)
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: its layout from the first non-blank character, and its last one."""
    t = F.col("text")
    nonblank = lines.where(~_is_blank(t))
    firsts = nonblank.groupBy("file_name").agg(
        F.min_by(F.substring(F.ltrim(t, F.lit(_BLANKS)), 1, 1), F.col("line_no")).alias("_first"),
        F.max_by(F.substring(F.rtrim(t, F.lit(_BLANKS)), -1, 1), F.col("line_no")).alias("_last"),
    )
    files = lines.select("file_name").distinct()
    return files.join(firsts, on="file_name", how="left").select(
        "file_name",
        F.when(F.col("_first") == "[", F.lit("array")).otherwise(F.lit("lines")).alias("layout"),
        "_last",
    )


def _depth_change(text: Column) -> Column:
    """Opening minus closing brackets of a line, outside string literals."""
    bare = F.regexp_replace(text, _STRING_LITERAL, "")
    return (_char_count(bare, r"[\[{]") - _char_count(bare, r"[\]}]")).cast("long")


def _values(text: Column) -> Column:
    """The JSON values in a comma-separated text; null unless all are well formed."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one complete JSON value."""
    # A closing bracket too many would end the list early and hide what follows it.
    return (F.coalesce(F.size(_values(text)), F.lit(0)) == 1) & (_depth_change(text) == 0)


def _string_field(text: Column, path: str) -> Column:
    """The string at a JSON path; null if there is none or the value is of another type."""
    value = F.try_variant_get(F.try_parse_json(text), path, "variant")
    string = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    # Records that repeat a key are no variants.
    return F.when(F.try_parse_json(text).isNull(), F.get_json_object(text, path)).otherwise(string)


def _json_lines_records(lines: DataFrame) -> DataFrame:
    """Records of JSON Lines files: every non-blank line, numbered in file order."""
    t = F.col("text")
    nonblank = lines.where(~_is_blank(t)).withColumn("_one", F.lit(1))
    numbered = prefix_sum(nonblank, ["file_name"], "line_no", "_one", "_before")
    return numbered.select(
        "file_name",
        (F.col("_before") + 1).alias("record_no"),
        t.alias("record"),
        (~is_one_value(t)).alias("bad"),
    )


def _array_elements(lines: DataFrame) -> DataFrame:
    """Elements of array files, numbered in file order.

    Lines are cut between objects and their pieces numbered in file order. Each
    piece's depth change is counted outside string literals; the depth at
    its start is the running sum of earlier changes. A piece at depth 1
    that starts a value opens a new chunk; a chunk's pieces are joined, stray
    brackets and commas at its edges are dropped, and the rest is read as the
    elements of a JSON array, so several plain values on one line are found too.
    """
    t = F.col("text")
    cut = F.filter(F.regexp_extract_all(t, F.lit(_UP_TO_NEXT_OBJECT), F.lit(0)), lambda piece: piece != "")
    cut_lines = lines.select("file_name", "line_no", cut.alias("_cut")).withColumn("_pieces", F.size("_cut"))
    placed = prefix_sum(cut_lines, ["file_name"], "line_no", "_pieces", "_pieces_before")
    lines = placed.select("file_name", "_pieces_before", F.posexplode("_cut").alias("_place", "text")).select(
        "file_name", (F.col("_pieces_before") + F.col("_place")).alias("line_no"), "text"
    )
    with_delta = lines.withColumn("_delta", _depth_change(t))
    depth = prefix_sum(with_delta, ["file_name"], "line_no", "_delta", "_depth")
    starts = depth.withColumn(
        "_start", ((F.col("_depth") == 1) & ~_is_blank(t)).cast("long")
    )
    chunked = prefix_sum(starts, ["file_name"], "line_no", "_start", "_chunk_before").withColumn(
        "_chunk", F.col("_chunk_before") + F.col("_start")
    )
    pieces = chunked.groupBy("file_name", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"),
        F.min("_depth").alias("_min_depth"),
        F.min("line_no").alias("_first_line"),
        F.min(F.when(~_is_blank(t), F.col("_depth") + F.col("_delta"))).alias("_end_depth"),
        F.count_if(~_is_blank(t) & (F.col("_depth") == 0)).alias("_roots"),
    )
    joined = F.array_join(F.transform("_lines", lambda x: x.getField("text")), "\n")
    body = F.when(F.col("_chunk") == 0, F.regexp_replace(joined, r"^\s*\[", "")).otherwise(joined)
    body = F.when(F.col("_end_depth") <= 0, F.regexp_replace(body, r"\]\s*$", "")).otherwise(body)
    chunks = pieces.select(
        "file_name",
        "_chunk",
        "_first_line",
        "_min_depth",
        "_roots",
        body.alias("_whole"),
    )
    # One comma may stand before and one after a chunk's elements.
    inner = F.regexp_replace(F.regexp_replace("_whole", r",\s*$", ""), r"^\s*,", "")
    commas = F.length(F.regexp_replace("_whole", r"\s", "")) - F.length(F.regexp_replace(inner, r"\s", ""))
    chunks = chunks.withColumn("_body", inner).withColumn("_commas", commas.cast("long")).drop("_whole")
    elements = F.when(_is_blank(F.col("_body")), F.array().cast("array<string>")).otherwise(_values(F.col("_body")))
    chunks = chunks.withColumn("_elements", elements)
    chunks = chunks.withColumn("_n", F.coalesce(F.size("_elements"), F.lit(0)).cast("long"))
    numbered = prefix_sum(chunks, ["file_name"], "_first_line", "_n", "_before")
    exploded = numbered.select(
        "file_name",
        "_before",
        (F.col("_elements").isNull() | (F.col("_min_depth") < 0)).alias("bad_chunk"),
        "_commas",
        "_roots",
        F.posexplode_outer("_elements").alias("_pos", "record"),
    )
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return exploded.select(
        "file_name",
        (F.col("_before") + F.col("_pos") + 1).alias("record_no"),
        "record",
        "bad_chunk",
        F.when(first, F.col("_commas")).otherwise(0).alias("commas"),
        F.when(first, F.col("_roots")).otherwise(0).alias("roots"),
        (F.col("_pos") == 0).alias("opens"),
    )


def scan_snapshot_lines(lines: DataFrame, lenient: bool = False) -> SnapshotScan:
    """Parse the lines of raw snapshot files into records of any layout.

    A file is malformed if a JSON Lines line is not one complete JSON value,
    or if an array file is not one well-formed JSON array. By default a
    malformed file fails the job when rows are produced; with ``lenient`` it
    adds no records and is listed in ``malformed``.
    """
    layouts = file_layouts(lines)
    tagged = lines.join(layouts.select("file_name", "layout"), on="file_name", how="inner")
    jl = _json_lines_records(tagged.where(F.col("layout") == "lines").drop("layout"))
    array_lines = tagged.where(F.col("layout") == "array").drop("layout")
    arr = _array_elements(array_lines)
    arr_depth = array_lines.groupBy("file_name").agg(F.sum(_depth_change(F.col("text"))).alias("_depth_end"))

    jl_status = jl.groupBy("file_name").agg(
        F.bool_or("bad").alias("bad"), F.count(F.lit(1)).alias("records")
    )
    arr_status = arr.groupBy("file_name").agg(
        # Chunks with elements need one comma between every two of them, and nothing may follow the array.
        (F.bool_or("bad_chunk") | (F.sum("roots") != 1) | (F.sum("commas") != F.greatest(F.count_if("opens") - 1, F.lit(0)))).alias("bad_chunk"),
        F.count("record_no").alias("records"),
    )
    status = (
        layouts.join(jl_status, on="file_name", how="left")
        .join(arr_status.withColumnRenamed("records", "arr_records"), on="file_name", how="left")
        .join(arr_depth, on="file_name", how="left")
        .select(
            "file_name",
            "layout",
            F.when(
                F.col("layout") == "lines", F.coalesce(F.col("bad"), F.lit(False))
            ).otherwise(
                F.coalesce(F.col("bad_chunk"), F.lit(True))
                | (F.coalesce(F.col("_depth_end"), F.lit(1)) != 0)
                | (F.coalesce(F.col("_last"), F.lit("")) != "]")
            ).alias("malformed"),
            F.when(F.col("layout") == "lines", F.coalesce(F.col("records"), F.lit(0))).otherwise(
                F.col("arr_records")
            ).cast("long").alias("_records"),
        )
    )
    report = status.select(
        "file_name",
        "layout",
        F.when(~F.col("malformed"), F.col("_records")).alias("records"),
        "malformed",
    )
    raw = jl.select("file_name", "record_no", "record").unionByName(
        arr.where(F.col("record_no").isNotNull()).select("file_name", "record_no", "record")
    )
    checked = raw.join(status.select("file_name", "malformed"), on="file_name", how="inner")
    if lenient:
        checked = checked.where(~F.col("malformed"))
    else:
        checked = checked.where(
            F.when(
                F.col("malformed"),
                F.raise_error(F.concat(F.lit("malformed snapshot file: "), F.col("file_name"))),
            ).otherwise(F.lit(True))
        )
    field = lambda path: _string_field(F.col("record"), path)
    records = checked.select(
        "file_name",
        F.col("record_no").cast("long").alias("record_no"),
        F.coalesce(field("$.paper_id"), field("$.id")).alias("paper_id"),
        field("$.categories").alias("categories"),
        field("$.versions[0].created").alias("first_created"),
        field("$.update_date").alias("update_date"),
    )
    malformed = report.where(F.col("malformed")).select("file_name", "layout")
    return SnapshotScan(records=records, layouts=report, malformed=malformed)


def read_snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``(file_name, line_no, text)`` of snapshot files on storage, numbered from 1.

    Files are read as text, so a large file is split over many tasks at line
    boundaries. Within one split the scan keeps file order, and
    ``monotonically_increasing_id`` grows by one per row of a task, so a
    line's number is its offset within the split plus the lines of earlier
    splits of the same file (one small row per split). The numbered lines are
    checkpointed to the shared folder, so every later use, and any task run
    again after a lost executor, sees the same numbering. ``file_name`` is the
    file's full path. Each line must fit in one row: a file that is one JSON
    array on a single line of more than a few hundred megabytes is read with
    ``records.read_array_records`` instead.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
    )
    raw = materialize(raw)
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "_split",
        "_first_row",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    return raw.join(offsets, on=["file_name", "_split"], how="inner").select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        "text",
    )


def scan_snapshot_files(spark: SparkSession, path: str, lenient: bool = False) -> SnapshotScan:
    """Parse snapshot files on storage of any of the three layouts; see ``scan_snapshot_lines``."""
    return scan_snapshot_lines(read_snapshot_lines(spark, path), lenient)


def snapshot_records(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Typed records of raw snapshot files; see ``scan_snapshot_lines``."""
    return scan_snapshot_lines(lines, lenient).records


def snapshot_file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: layout, number of records (null if malformed) and the malformed flag."""
    return scan_snapshot_lines(lines, lenient=True).layouts


def file_record_counts(records: DataFrame) -> DataFrame:
    """Monthly counts per main category of parsed snapshot records."""
    text = F.coalesce(
        F.nullif(F.col("first_created"), F.lit("")), F.nullif(F.col("update_date"), F.lit(""))
    )
    keyed = records.select(
        parse_event_date(text).alias("_date"), main_category("categories").alias("main_cat")
    ).where(F.col("_date").isNotNull())
    return keyed.groupBy(month_start("_date").alias("year_month"), "main_cat").agg(
        F.count(F.lit(1)).alias("count")
    )


def snapshot_file_counts(lines: DataFrame, lenient: bool = False) -> tuple[DataFrame, DataFrame]:
    """Monthly counts straight from raw snapshot files, and the malformed files.

    Layout never changes the counts. Without ``lenient`` a malformed file
    fails the job.
    """
    scan = scan_snapshot_lines(lines, lenient)
    return file_record_counts(scan.records), scan.malformed
