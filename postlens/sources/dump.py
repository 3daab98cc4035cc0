"""Raw dump text to typed submissions, with corrupt lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.schemas import SUBMISSIONS


def is_one_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object, with nothing behind it.

    Spark's JSON functions stop at the end of the first value, so the text must
    also stand alone as an array's element and as a member's value.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.size(F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone & inside, F.lit(False))


def parse_dump_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse dump lines into the 39 declared submission fields.

    Input has ``file_name``, ``line_no`` and the raw ``line``. Blank lines
    give no row. Each field takes the JSON member of the same name; a value
    of the wrong JSON type is NULL without touching the other fields, and a
    string field given a number, boolean, object or array keeps that value's
    JSON text. A line that is not one complete JSON object has every field
    NULL and ``corrupt`` true. Parsing is row-local and needs no shuffle.
    """
    text = F.col(line)
    present = lines.where(~F.coalesce(text.rlike(r"^\s*$"), F.lit(True)))
    parsed = F.from_json(text, SUBMISSIONS, {"mode": "PERMISSIVE"})
    corrupt = ~is_one_object(text)
    typed = present.select(
        "file_name", "line_no", corrupt.alias("corrupt"), parsed.alias("_rec")
    )
    fields = [
        F.when(~F.col("corrupt"), F.col("_rec")[f.name]).cast(f.dataType).alias(f.name)
        for f in SUBMISSIONS.fields
    ]
    return typed.select("file_name", "line_no", "corrupt", *fields)


def corrupt_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The quarantine: file name, line number and raw text of corrupt lines."""
    text = F.col(line)
    return lines.where(
        ~F.coalesce(text.rlike(r"^\s*$"), F.lit(True)) & ~is_one_object(text)
    ).select("file_name", "line_no", F.col(line).alias("line"))


def read_dump_text(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read dump files as ``(file_name, line_no, line)``, numbering lines
    from 1 within each file.

    Plain files are split into blocks and read in parallel. Rows of one
    block arrive in file order within one task, so a line's place in its
    block follows from the task's row sequence; the lines of earlier blocks
    come from a running total over the small table of per-block line counts.
    Lines are split at ``\\n`` only, so a trailing carriage return stays part
    of the line.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    rows = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_name", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    # One row per block of a file reaches a task here.
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = rows.join(blocks.drop("_lines"), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )
