"""Fill-in-the-middle training texts, cut and reordered by one regular expression a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# A unit is a word with the white space before it, or white space at the end.
# Possessive steps never try again, so matching takes one pass over a text.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

# A reordered text: what comes first, what comes second, and the middle.
MOVED = f"(?s)^(?:{PREFIX}|{SUFFIX})(.*?)(?:{PREFIX}|{SUFFIX})(.*?){MIDDLE}(.*+)$"

# What the groups of a match become in each form.
FORMS = {
    "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2",
    "psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2",
}


def _draw(digest: Column, nth: int) -> Column:
    """The nth group of 8 hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", changed: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Cut texts into prefix, middle and suffix, and put the middle last.

    ``changed`` of 100 texts are reordered, and of these ``suffix_first`` of 100
    begin with the suffix (form ``spm``), the others with the prefix (``psm``).
    Cuts lie between units, drawn from the SHA-256 of the seed and ``key``, so
    reruns agree and rows with equal keys are cut alike. Empty texts, null ones
    (taken as empty) and texts that hold one of the marks stay as they are
    (``plain``).

    Returns ``key``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; null if plain) and ``output``, one row for
    each row of ``docs``. A null key draws as empty text.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("whole"), draws.alias("draws"))
    counted = rows.withColumn("n", F.regexp_count("whole", F.lit(UNIT)).cast("long"))
    ends = [F.pmod(_draw(F.col("draws"), i), F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("n") == 0) | F.col("whole").rlike(ANY_MARK) | (_draw(F.col("draws"), 2) % 100 >= changed)
    form = F.when(plain, "plain").when(_draw(F.col("draws"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = counted.select(key, "whole", "n", form.alias("form"), F.least(*ends).alias("first"), F.greatest(*ends).alias("last"))
    groups = [F.concat(F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)")) for count in (F.col("first"), F.col("last") - F.col("first"))]
    pattern = F.concat(F.lit("(?s)^"), *groups, F.lit("(.*+)$"))
    order = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    moved = cut.withColumn("output", F.when(F.col("form") == "plain", F.col("whole")).otherwise(F.regexp_replace("whole", pattern, order)))
    # The marks stand once each, so their places give the lengths between them.
    prefix_end = F.when(F.col("form") == "spm", F.instr("output", MIDDLE) - F.instr("output", PREFIX)).when(F.col("form") == "psm", F.instr("output", SUFFIX) - 1)
    middle_chars = F.when(F.col("form") != "plain", F.length("output") - F.instr("output", MIDDLE) - (len(MIDDLE) - 1))
    return moved.select(key, "n", "form", (prefix_end - len(PREFIX)).cast("long").alias("prefix_chars"), middle_chars.cast("long").alias("middle_chars"), "output")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    order = F.when(form == "spm", "$2$3$1").otherwise("$1$3$2")
    return F.when(form == "plain", output).otherwise(F.regexp_replace(output, F.lit(MOVED), order))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of all ``documents``, with digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )


# DuckDB statement of the same rows: units as a list, cut and joined again.
FILL_IN_MIDDLE_SQL = r"""
WITH t AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256('42:' || doc_id) AS h,
    regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS u
  FROM documents
),
d AS (
  SELECT *, len(u) AS n, ('0x' || h[1:8])::BIGINT AS h1, ('0x' || h[9:16])::BIGINT AS h2,
    ('0x' || h[17:24])::BIGINT AS h3, ('0x' || h[25:32])::BIGINT AS h4
  FROM t
),
f AS (
  SELECT *, least(h1 % (n + 1), h2 % (n + 1)) AS a, greatest(h1 % (n + 1), h2 % (n + 1)) AS b,
    CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h3 % 100 >= 50
      THEN 'plain' WHEN h4 % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
  FROM d
),
p AS (
  SELECT *, coalesce(array_to_string(u[1:a], ''), '') AS prefix, coalesce(array_to_string(u[a + 1:b], ''), '') AS middle,
    coalesce(array_to_string(u[b + 1:], ''), '') AS suffix
  FROM f
)
SELECT doc_id, n, form,
  CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
    ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
  sha256(text) AS restored_sha256
FROM p
"""
