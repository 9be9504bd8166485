"""Read, write and parse the bulk feed: CSV files with an ID, publication date and description per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulncast.functions.text import PADDING, empty_if_null, strip
from vulncast.functions.time import parse_instant
from vulncast.operators.skew import adaptive_left_join
from vulncast.session import materialize, get_shuffle_partitions
from vulncast.sources.schemas import BULK_FIELDS
from vulncast.sources.tables import create_literal_table

SOURCE = "mitre"
LINES_PER_PART = 1_000_000

# Matches a quoted field with backslash escapes, or an unquoted field. Possessive quantifiers prevent
# backtracking, which keeps matching linear on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_DECLARED_FIELDS_PATTERN = ",".join([_FIELD_PATTERN] * len(BULK_FIELDS))


def parse_lines(lines_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each valid non-header line into a record, keeping the raw ``date_text`` with the parsed date.

    Lines with a stray or unclosed quote or too few fields are dropped. Spark's CSV parser would parse them
    permissively, so each line is validated with a regex first. Strict mode also drops lines with extra
    fields. Lenient mode ignores extra fields and strips padding.
    """
    extra_pattern = f"(?:,{_FIELD_PATTERN})*+" if lenient else ""
    line = F.col("raw_line")
    valid_df = lines_df.filter(
        (F.col("line_no") != 1)
        & line.rlike(rf"(?s)\A{_DECLARED_FIELDS_PATTERN}{extra_pattern}\z")
    )
    csv_text = (
        F.regexp_extract(line, rf"(?s)\A{_DECLARED_FIELDS_PATTERN}", 0)
        if lenient
        else line
    )
    schema = ", ".join(f"{name} STRING" for name in BULK_FIELDS)
    parsed_df = valid_df.withColumn(
        "fields", F.from_csv(csv_text, schema, {"escape": "\\"})
    )

    fields = {name: empty_if_null(F.col("fields")[name]) for name in BULK_FIELDS}
    if lenient:
        fields = {name: strip(value, PADDING) for name, value in fields.items()}
    return parsed_df.withColumns(fields).select(
        "file_id",
        "line_no",
        F.lit(SOURCE).alias("source"),
        "vuln_id",
        parse_instant(F.col("date_text")).alias("published_date"),
        "description",
        "date_text",
    )


def write_gzip_lists(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write numbered lines to a new directory as gzip files partitioned by ``file_id=<id>/first_line=<n>/``.

    Gzip is not splittable, so large files are written in parts that can be read in parallel. Gaps in the
    line numbers are filled with blank lines to preserve each line's position.
    """
    line_no = F.col("line_no")
    parts_df = lines_df.withColumn(
        "first_line", line_no - F.pmod(line_no - 1, F.lit(lines_per_part))
    )
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy("file_id", "first_line").orderBy(line_no)
    )
    gap_size = line_no - F.coalesce(prev_line_no + 1, F.col("first_line"))
    (
        parts_df.withColumn(
            "text", F.concat(F.repeat(F.lit("\r\n"), gap_size), "raw_line")
        )
        .sortWithinPartitions("file_id", "first_line", line_no)
        .select("file_id", "first_line", "text")
        .write.partitionBy("file_id", "first_line")
        .text(output_dir, compression="gzip", lineSep="\r\n")
    )


def read_gzip_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read bulk files as numbered lines. Each ``file_id=<id>/`` partition holds one download, whole or in parts.

    Gzip is not splittable, so a single task decompresses each file. That task only assigns sequential IDs;
    the lines are then repartitioned so the remaining work runs in parallel.
    """
    text_df = spark.read.option("lineSep", "\n").text(input_dir)
    if not text_df.inputFiles():
        return create_literal_table(
            spark, [], "file_id BIGINT, line_no INT, raw_line STRING"
        )
    if "first_line" not in text_df.columns:
        text_df = text_df.withColumn("first_line", F.lit(1))
    # A task reads its file split sequentially, so the generated IDs are consecutive within a block.
    keys = ["file_id", "first_line", "file_block_start"]
    indexed_df = text_df.select(
        "*",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    df = materialize(indexed_df.repartition(get_shuffle_partitions(spark), "position"))
    df = df.withColumn("block", F.concat_ws("/", *keys))

    blocks_df = df.groupBy("block", *keys).agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy(*keys[:2]).orderBy(keys[2])
    ) - F.col("lines")
    offsets_df = blocks_df.select(
        "block",
        (F.col("first_line") + line_offset - F.col("first_position")).alias("shift"),
    )
    return adaptive_left_join(df, offsets_df, "block", spread_by="position").select(
        F.col("file_id").cast("long"),
        (F.col("position") + F.col("shift")).cast("int").alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )
