"""Exact de-duplication that shuffles only documents that may have a copy.

Two passes over a Bloom filter: the first counts how many documents set each
cell and keeps the cells that at least two documents set; in the second, a
document whose cells are all kept may have a copy and is grouped by its
digest, while every other document is certainly unique and passes through
without a shuffle. False positives only cost a little shuffling, so the result
is exact at any filter size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: Cells of the filter: a power of two that is at least CELLS_PER_ROW times the
#: rows, up to MAX_CELLS (64 cells share a word, so the broadcast filter never
#: has more than MAX_CELLS / 64 rows of two longs).
CELLS_PER_ROW = 16
MAX_CELLS = 1 << 28
WHITESPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def _cells(digest: Column, cells: int) -> Column:
    """The two filter cells of a hexadecimal digest."""
    return F.array(*(F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(cells)) for seed in (1, 2)))


def _repeated_cells(digests: DataFrame) -> tuple[DataFrame, int]:
    """First pass: the cells that two or more rows set, 64 to a word."""
    cells = 1 << 16
    rows = digests.count()
    while cells < min(rows * CELLS_PER_ROW, MAX_CELLS):
        cells *= 2
    return stored(
        digests.select(F.explode(_cells(F.col("sha"), cells)).alias("cell"))
        .groupBy("cell").count().where("count > 1")
        .groupBy(F.expr("cell div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")),
        "copy-filter"), cells


def _mark(rows: DataFrame, words: DataFrame, cells: int) -> DataFrame:
    """Second pass: add ``maybe``, false only where no other row has the same ``sha``."""
    marked = rows.withColumn("cells", _cells(F.col("sha"), cells))
    for k in (0, 1):
        side = words.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}"))
        marked = marked.join(F.broadcast(side), F.expr(f"cells[{k}] div 64") == F.col(f"word{k}"),
                             "left")
    set_ = "coalesce(bits{0} & shiftleft(1L, cast(cells[{0}] % 64 as int)), 0) != 0"
    return marked.select(*rows.columns,
                         F.expr(f"{set_.format(0)} and {set_.format(1)}").alias("maybe"))


def _digests(docs: DataFrame) -> DataFrame:
    return stored(docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n"),
        F.sha2(normalised(F.col("text")), 256).alias("sha")), "digests")


def _groups(maybe: DataFrame) -> DataFrame:
    """Per digest the row that stays and the number of rows. Lengths are grouped
    first, so that the smallest id is taken among the longest texts only. The
    result is written, so that a join with it can split a group of many rows."""
    longest = maybe.groupBy("sha", "n").agg(F.min("doc_id").alias("id"), F.count("*").alias("c"))
    return stored(longest.groupBy("sha").agg(F.max_by(F.struct("id"), "n")["id"].alias("keep_id"),
                                             F.sum("c").alias("group_size")), "copy-groups")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), saying which copy stays.

    Texts are equal when they agree after white space is deleted; null counts
    as empty, so null, empty and blank texts form one group. Of equal texts the
    longest original (in code points) stays, then the smallest doc_id; a null
    doc_id loses to any other of that length. Rows that repeat the staying doc_id as well are
    all marked as kept. An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256."""
    digests = _digests(docs)
    marked = _mark(digests, *_repeated_cells(digests))
    alone = marked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"))
    maybe = marked.where("maybe")
    grouped = maybe.join(_groups(maybe), "sha").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all its columns unchanged.

    The staying row is the one that ``copy_groups`` names; rows that repeat both
    its id and its text leave one row. Only documents that may have a copy are
    shuffled, on digest and id, so a text with very many copies is spread."""
    digests = _digests(docs)
    words, cells = _repeated_cells(digests)
    packed = docs.select(F.struct("*").alias("row"), "doc_id",
                         F.sha2(normalised(F.col("text")), 256).alias("sha"))
    marked = _mark(packed, words, cells)
    stays = _groups(_mark(digests, words, cells).where("maybe")).select("sha", "keep_id")
    left = marked.where("maybe").alias("d").join(
        stays.alias("s"), F.expr("d.sha = s.sha and d.doc_id <=> s.keep_id"), "left_semi")
    return (marked.where("not maybe").select("row.*")
            .unionByName(left.dropDuplicates(["sha", "doc_id"]).select("row.*")))
