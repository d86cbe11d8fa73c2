"""Search of students by any piece of text, answered from a stored index.

The index has two parts. ``grams`` lists for every run of three characters the
distinct texts that hold it, sorted, so that a search reads only the row groups of
its own runs. ``cells`` says which students have a text, and in which column. Texts
that hold all runs of a term are candidates; an exact comparison decides."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import new_work_dir
from ...sources import sinks
from ...sources.tables import Tables
from ..etl.loads import clean_students
from ..warehouse.dims import dim_schools

SEARCHED = ["full_name", "gender", "division", "district", "school_name", "school_type"]
TERMS = ("ideal", "o'", "ঢাকা")
#: Characters of a run; texts are padded, so that shorter terms begin a run as well.
SIZE, PAD = 3, "\0\0"


def searchable_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """student_id, full_name, place and lower-case value of every searched column of
    the current students and their schools."""
    schools = dim_schools(spark, base_dir).select("school_id", "school_name", "school_type")
    rows = clean_students(Tables(spark, base_dir).students, "school_id").join(schools, "school_id", "left")
    cells = F.array(*(F.struct(F.lit(k).alias("place"), F.lower(c).alias("value")) for k, c in enumerate(SEARCHED)))
    return rows.select("student_id", "full_name", F.inline(cells))


def refresh_search_index(spark: SparkSession, base_dir: str, index: str) -> None:
    """Bring the index in the folder ``index`` up to date with the raw records; it is
    made by the first call. Only texts that it has not seen are cut into runs.
    Searches read the former cells until the new ones are complete."""
    cells = searchable_cells(spark, base_dir)
    values = cells.select("value").where("value is not null").distinct()
    if sinks.path_exists(spark, f"{index}/grams"):
        values = values.join(spark.read.parquet(f"{index}/grams").select("value"), "value", "left_anti")
    padded = F.concat("value", F.lit(PAD))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length("value")),
                                        lambda k: F.substring(padded, k, F.lit(SIZE))))
    (values.where("value != ''").select(F.explode(runs).alias("gram"), "value")
     .repartitionByRange("gram").sortWithinPartitions("gram").write.mode("append").parquet(f"{index}/grams"))
    sinks.write_snapshot(cells.repartitionByRange("value").sortWithinPartitions("value"), f"{index}/cells")


def _candidates(spark: SparkSession, index: str, terms: list[tuple[str, str]]) -> DataFrame:
    """term and value for every indexed text that holds a term (given with its
    lower-case form)."""
    grams = spark.read.parquet(f"{index}/grams")
    found = spark.createDataFrame([], "term string, value string")
    long = [(term, low) for term, low in terms if len(low) >= SIZE]
    if long:
        runs = [(term, low, gram) for term, low in long for gram in {low[k:k + SIZE] for k in range(len(low) - SIZE + 1)}]
        wanted = spark.createDataFrame(runs, "term string, low string, gram string")
        counts = spark.createDataFrame([(term, sum(r[0] == term for r in runs)) for term, _ in long], "term string, runs long")
        held = (grams.where(F.col("gram").isin([r[2] for r in runs])).join(F.broadcast(wanted), "gram")
                .groupBy("term", "low", "value").agg(F.count_distinct("gram").alias("n")))
        found = found.unionByName(held.join(F.broadcast(counts), "term").where("n = runs and contains(value, low)")
                                  .select("term", "value"))
    for term, low in terms:
        if 0 < len(low) < SIZE:
            found = found.unionByName(grams.where(F.col("gram").startswith(low)).select(
                F.lit(term).alias("term"), "value").distinct())
    return found


def search_students(spark: SparkSession, index: str, terms: Iterable[str] = TERMS) -> DataFrame:
    """One row per term and student with a searched column that contains it: term,
    student_id, full_name and matched_columns, the names of all such columns.

    Case is ignored, accents are not; every character stands for itself. An empty
    term finds every student. Equal terms count once."""
    cells = sinks.read_snapshot(spark, f"{index}/cells")
    given = spark.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")
    terms = [tuple(r) for r in given.select("term", F.lower("term")).collect()]
    hits = cells.join(_candidates(spark, index, terms), "value")
    if any(not low for _, low in terms):
        hits = hits.unionByName(cells.withColumn("term", F.lit("")))
    names = F.array(*map(F.lit, SEARCHED))
    places = F.array_sort(F.collect_set(F.when(F.col("value").isNotNull(), F.col("place"))))
    return hits.groupBy("term", "student_id", "full_name").agg(places.alias("places")).select(
        "term", "student_id", "full_name", F.transform("places", lambda k: names[k]).alias("matched_columns"))


def student_text_search(spark: SparkSession, base_dir: str, terms: Iterable[str] = TERMS,
                        index: str | None = None) -> DataFrame:
    """Bring the search index up to date and search it (see ``search_students``).
    Without a folder for the index, the run makes its own."""
    index = index or new_work_dir(spark, "student-search")
    refresh_search_index(spark, base_dir, index)
    return search_students(spark, index, terms)
