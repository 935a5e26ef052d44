"""How document filters interact: what each removes, alone, behind the others, and in any order.

Each document becomes the set of filters that it fails. Documents are counted by part and set, so a part has at
most ``2 ** filters`` cells, however many documents it holds. Every cell then folds across all orders of the
filters: in each order, the first filter that the cell fails removes it and the later ones find it gone. The
cells' results are summed element by element, which gives the counts of all steps of all orders.

Texts that are null count as empty. A document repeats an earlier one if a smaller id has the same text; documents
without an id repeat nothing. Rows that repeat an id are all counted, and carry a mark if any row of
their id in the table of marks does. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
REPEATED = "E"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Which filters a text fails, given its words: too short, repetitive, shouting, or holding markup signs."""
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _set_of(failures: dict[str, Column]) -> Column:
    return F.concat(*[F.when(failed, F.lit(name)).otherwise(F.lit("")) for name, failed in failures.items()])


def count_failures(docs: DataFrame, marks: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per part and set of failed filters: ``part``, ``fails`` (their letters), ``n``, and how many documents carry each mark.

    ``marks`` has the id and a boolean column per mark. Copies of a text are counted per part before they meet, so
    a text that many documents share is never gathered in one task.
    """
    names = [c for c in marks.columns if c != doc_id]
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", WORD_BREAK), ""))
    rows = rows.select("_id", "part", F.sha2("_text", 256).alias("_digest"), _set_of(text_failures(F.col("_text"), F.col("_words"))).alias("_fails"))
    marked = marks.groupBy(F.col(doc_id).cast("long").alias("_id")).agg(*[F.max(name).alias(name) for name in names])
    rows = rows.join(marked, "_id", "left").fillna(False, names)

    cell = ["_digest", "_fails", "part", *names]
    ids = rows.groupBy("_id", *cell).agg(F.count("*").alias("_n"))
    has_id = F.col("_id").isNotNull()
    cells = ids.groupBy(*cell).agg(F.sum("_n").alias("_n"), F.coalesce(F.sum(F.when(~has_id, F.col("_n"))), F.lit(0)).alias("_without"), F.min(F.when(has_id, F.struct("_id", "_n"))).alias("_least"))
    cells = cells.withColumn("_first", F.min("_least._id").over(Window.partitionBy("_digest")))  # a few rows per part and text
    new = F.col("_without") + F.when(F.col("_least._id") == F.col("_first"), F.col("_least._n")).otherwise(0)
    both = F.array(F.struct(F.col("_fails").alias("fails"), new.alias("n")), F.struct(F.concat("_fails", F.lit(REPEATED)).alias("fails"), (F.col("_n") - new).alias("n")))
    split = cells.select("part", *names, F.inline(both))
    return split.groupBy("part", "fails").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in names]).filter("n > 0")


def audit(counts: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes, in numbers of documents.

    ``counts`` has a row per ``part`` and ``fails``, as from :func:`count_failures`. Besides ``part``, ``filter_order`` and
    ``step`` (from 1) the result holds ``kept`` and ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails``
    (failing this filter alone), one ``<mark>_lost`` per mark (removed here with that mark), and ``shapley``: what
    the step's filter removes in all orders together.
    """
    orders = ["".join(order) for order in permutations(filters)]
    measures = ["kept", "removed", "redundant", "unique_fails", *[f"{mark}_lost" for mark in marks]]
    order_array = F.array(*map(F.lit, orders))
    steps = F.sequence(F.lit(1), F.lit(len(filters)))

    def fold(cell: Column) -> Column:
        """The measures of a cell at each step of each order, in one array."""

        def step_of(order: Column, step: Column) -> Column:
            letter, earlier = F.substring(order, step, F.lit(1)), F.substring(order, F.lit(1), step - 1)
            fails = F.contains(cell["fails"], letter)
            gone = F.call_function("translate", cell["fails"], earlier, F.lit("")) != cell["fails"]
            here = fails & ~gone
            counted = {"kept": ~fails & ~gone, "removed": here, "redundant": fails & gone, "unique_fails": cell["fails"] == letter}
            of = lambda flag, weight: F.when(flag, weight).otherwise(F.lit(0).cast("long"))
            return F.struct(*[of(flag, cell["n"]).alias(name) for name, flag in counted.items()], *[of(here, cell[mark]).alias(f"{mark}_lost") for mark in marks])

        return F.flatten(F.transform(order_array, lambda order: F.transform(steps, lambda step: step_of(order, step))))

    zero = F.struct(*[F.lit(0).cast("long").alias(name) for name in measures])
    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in measures])
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *marks)).alias("_cells"))  # at most 2 ** filters
    totals = F.aggregate("_cells", F.array_repeat(zero, len(orders) * len(filters)), lambda total, cell: F.zip_with(total, fold(cell), add))
    rows = cells.select("part", F.posexplode(totals).alias("_at", "_m"))
    order = F.element_at(order_array, (F.floor(F.col("_at") / len(filters)) + 1).cast("int"))
    step = (F.col("_at") % len(filters) + 1).cast("int")
    rows = rows.select("part", order.alias("filter_order"), step.alias("step"), "_m.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))
