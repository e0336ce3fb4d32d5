"""Removal of line runs that an earlier document, or the same one, already holds.

A run is a sequence of neighbouring lines with at least :data:`MIN_RUN_CHARS` characters.
Around every line lie two smallest such windows, one that begins with the line and one
that ends with it; every repeated run is a union of them. Windows are matched by hashes of
their whole content. All but the earliest copy of a window are marked, and marked windows
that touch grow together into the stretches to remove.

Everything stays in DataFrame expressions. Only hashes and line numbers are shuffled until
the texts are rewritten, and a passage held by a third of all documents is reduced by
partial aggregation to its first position before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shorter runs repeat by chance ("Yes.", "Contents") and are left alone.
MIN_RUN_CHARS = 40


def _key(doc: str, id_column: str, text_column: str) -> Column:
    """Identifies a row by id and text; equal rows are one document and treated alike."""
    return F.struct(F.col(f"{doc}.`{id_column}`").alias("id"), F.xxhash64(f"{doc}.`{text_column}`").alias("text"))


def _clean_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def line_positions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Non-blank lines as two independent hashes, with the characters before and up to the
    end of each line in its document."""
    lines = (
        docs.select(F.struct(id_column, text_column).alias("doc"))
        .select(_key("doc", id_column, text_column).alias("doc"), F.posexplode(F.split(f"doc.`{text_column}`", "\n")).alias("line", "text"))
        .select("doc", "line", _clean_line(F.col("text")).alias("text"))
        .filter("text != ''")
        .select("doc", "line", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check"), F.length("text").cast("long").alias("chars"))
    )
    by_line = Window.partitionBy("doc").orderBy("line")
    return (
        lines.repartition("doc")
        .dropDuplicates(["doc", "line"])
        .withColumn("end", F.sum("chars").over(by_line))
        .withColumn("start", F.col("end") - F.col("chars"))
    )


def run_windows(lines: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """For every line its smallest windows with ``min_chars`` characters: a key of the whole
    content, and the position of the first and last line."""
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_chars - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_chars, 0)

    def window(over) -> Column:
        content = F.struct(F.xxhash64(F.collect_list("hash").over(over)).alias("a"), F.xxhash64(F.collect_list("check").over(over)).alias("b"))
        return F.when(
            F.max("end").over(over) - F.min("start").over(over) >= min_chars,
            F.struct(
                content.alias("content"),
                F.min("line").over(over).alias("first"),
                F.max("line").over(over).alias("last"),
            ),
        )

    both = lines.select("doc", window(ahead).alias("ahead"), window(behind).alias("behind"))
    return both.select("doc", F.explode(F.array_distinct(F.array_compact(F.array("ahead", "behind")))).alias("run")).select("doc", "run.*")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents (``doc``: id and text hash) with the ``runs`` of lines to remove: their first
    and last line numbers, ascending and apart from each other."""
    windows = run_windows(line_positions(docs, id_column, text_column), min_chars)
    earliest = windows.groupBy("content").agg(F.min(F.struct("doc", "first")).alias("kept"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    later = windows.join(earliest, "content").filter(F.struct("doc", "first") > F.col("kept")).select("doc", "first", "last")
    by_line = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = opened.withColumn("run", F.sum("opens").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("doc", "run").agg(F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias("run_lines"))
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list("run_lines")).alias("runs"))


def _without_runs(lines: Column, runs: Column) -> Column:
    """The lines outside of all runs, and the blank ones inside, put together from slices."""
    end = lambda i: F.coalesce(F.get(runs, i)["last"] + 1, F.lit(0))  # of run i; 0 before the first
    inside = lambda run: F.filter(F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), lambda line: _clean_line(line) == "")
    before = F.transform(runs, lambda run, i: F.concat(F.slice(lines, end(i - 1) + 1, run["first"] - end(i - 1)), inside(run)))
    after = end(F.size(runs) - 1)
    return F.concat(F.flatten(before), F.slice(lines, after + 1, F.size(lines) - after))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every later copy of a line run taken out of its text.

    Copies are ordered by id (null first), then by line. Lines are compared without
    spaces at their ends; blank lines don't interrupt a run and stay. A run that overlaps
    its own first copy goes except for the lines before it. Null texts stay null, a text
    of which nothing is new ends up empty or blank, and no row is dropped. One column is
    added, ``removed_lines``; a column of that name is replaced.
    """
    found = repeated_lines(docs, min_chars, id_column, text_column)
    rows = docs.select(F.struct("*").alias("row")).withColumn("doc", _key("row", id_column, text_column))
    text = F.col(f"row.`{text_column}`")
    joined = rows.join(found, "doc", "left").withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(text, "\n")))
    rest = F.array_join(_without_runs(F.col("lines"), F.col("runs")), "\n")
    new_text = F.when(F.col("runs").isNull(), text).otherwise(rest).alias(text_column)
    others = [c for c in docs.columns if c != "removed_lines"]
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return joined.select(*[new_text if c == text_column else F.col(f"row.`{c}`") for c in others], F.coalesce(removed, F.lit(0)).alias("removed_lines"))
