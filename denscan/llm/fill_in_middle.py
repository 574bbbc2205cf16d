"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix between whole units, lines by
default, and written with the middle last.  One pattern for each row does it:
the units are counted first, and a possessive group with a counted quantifier
takes exactly as many of them as each part needs.  Possessive groups never
step back, so texts of any length are matched without recursion.

Where a text is cut, and in which form it is written, follows from a hash of
its key alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end; the last one may lack it.
LINE = r"[^\n]*+\n|[^\n]++"
#: Before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def _numbers(seed: int, key: str) -> list[Column]:
    """Four numbers below 2^32 from a hash of the key."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _any_of(marks: tuple[str, str, str]) -> str:
    return "|".join(map(re.escape, marks))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    unit: str = LINE,
    marks: tuple[str, str, str] = MARKS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every text of ``docs`` with its middle last.

    Returns ``key``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) for about
    ``suffix_first_percent`` of them, or ``plain`` for a text left as it is:
    one beyond ``percent``, an empty one, or one that holds a mark itself.
    Plain texts have null lengths.  A null text counts as empty; rows with one
    key are cut alike.  Columns of ``docs`` other than key and text are left
    out, whatever their names.

    ``unit`` matches one unit; the units must make up the whole text.
    """
    h1, h2, h3, h4 = _numbers(seed, key)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"), h1.alias("_h1"), h2.alias("_h2"),
                       (h3 % 100).alias("_h3"), (h4 % 100).alias("_h4"))
    rows = rows.withColumn("n", F.regexp_count("_text", F.lit(unit)).cast("long"))
    plain = (F.col("n") == 0) | F.col("_text").rlike(_any_of(marks)) | (F.col("_h3") >= percent)
    form = F.when(plain, "plain").when(F.col("_h4") < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("_h1", "_h2")]
    first, second = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*+)", first, second - first)
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    order = F.when(F.col("form") == "spm", f"{suffix}$3{prefix}$1{middle}$2").otherwise(f"{prefix}$1{suffix}$3{middle}$2")
    rows = rows.withColumns({"form": form, "_pattern": pattern})
    output = F.when(F.col("form") == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", F.col("_pattern"), order))
    rows = rows.withColumn("output", output)

    def place(mark: str) -> Column:
        return F.instr("output", mark)

    after_prefix = F.when(F.col("form") == "psm", place(marks[1])).when(F.col("form") == "spm", place(marks[2]))
    prefix_chars = after_prefix - place(marks[0]) - len(marks[0])
    middle_chars = F.when(F.col("form") != "plain", F.length("output") - place(marks[2]) - len(marks[2]) + 1)
    return rows.select(
        key, "n", "form", prefix_chars.cast("long").alias("prefix_chars"), middle_chars.cast("long").alias("middle_chars"), "output"
    )


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was written as ``output`` in ``form``."""
    parts = F.split(output, _any_of(marks), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
