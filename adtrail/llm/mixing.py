"""Mix sources to target weights by systematic sampling.

Each document has an expected number of copies: its source's target over its
source's size.  Within a source the documents stand in a fixed order; the
expected copies are summed along it, a random start is added, and a document
is taken once for every whole number its sum passes.  Documents of like size
stand together, so the words taken follow the target closely.

A source may hold a large share of all rows.  Its order is therefore cut into
cells (size class and hash range).  Cells are summed first, then size classes;
each running sum inside a class or a cell starts from the offset of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import packed, unpacked
from adtrail.tables import store_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: Most copies of a source's words.
MOST_COPIES = 2
#: Expected copies are counted in whole ``UNIT``-ths, so sums are exact in any order.
UNIT_BITS = 20
UNIT = 1 << UNIT_BITS
#: Hash ranges per source and size class.
CELLS = 1024


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per ``source`` of ``docs``: ``source_no``, ``source_size`` and ``target`` in words.

    The mix's words go to the sources by weight.  No target exceeds
    ``most_copies`` times its source; what a full source leaves goes to the
    others by weight.  In order of "words per weight until full", sources fill
    up one after another, so running sums give the final level directly.
    The windows run over one row per source.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    filled = (
        ranked.withColumns({"weight": weight, "most": F.col("source_size") * most_copies})
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.col("most") / F.col("weight") <= (F.col("words") - before) / weight_left)
    )
    words_left = F.col("words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    level = words_left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * level)
    return filled.select("source", "source_no", "source_size", target.alias("target"))


def with_sum_before(sums: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``sums`` with ``before_<value>``: the sum over smaller last keys under the same other keys."""
    before = Window.partitionBy(keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn(f"before_{value}", F.coalesce(F.sum(value).over(before), F.lit(0)))


def systematic_copies(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``copies``: how often systematic sampling takes each row.

    ``docs`` has ``source_no``, ``size``, ``hash`` (a random order) and
    ``expected``, the wanted mean number of copies.  A row is taken
    ``floor(expected)`` or ``ceil(expected)`` times.
    """
    cell = ["source_no", "size_class", "cell"]
    placed = docs.withColumns({
        "wanted": F.round(F.coalesce("expected", F.lit(0.0)) * UNIT).cast("long"),
        "size_class": F.floor(4 * F.log2(F.col("size") + F.lit(1.0))).cast("int"),
        "cell": F.pmod("hash", F.lit(CELLS)).cast("int"),
    })
    sums = store_table(docs.sparkSession, placed.groupBy(cell).agg(F.sum("wanted").alias("cell_sum")), "mix-cells")
    classes = sums.groupBy(cell[:2]).agg(F.sum("cell_sum").alias("class_sum"))
    offsets = with_sum_before(sums, "cell_sum", cell).join(with_sum_before(classes, "class_sum", cell[:2]), cell[:2])
    offsets = offsets.select(*cell, (F.col("before_class_sum") + F.col("before_cell_sum")).alias("offset"))
    within = Window.partitionBy(cell).orderBy("hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(UNIT))
    summed = placed.join(offsets, cell).withColumn("end", start + F.col("offset") + F.sum("wanted").over(within))
    passed = F.shiftright("end", UNIT_BITS) - F.shiftright(F.col("end") - F.col("wanted"), UNIT_BITS)
    return summed.withColumn("copies", passed)


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    ``size`` gives a document's words.  A missing source is a source of its
    own, the last.  Repeated rows are sampled one by one, so identical rows
    may get different copies.  Sources without words have target 0 and are
    not taken.  The same input and seed give the same mix.  An empty table
    gives an empty one; columns named like the new ones are replaced.
    """
    sized = packed(docs, source=F.col(source_col), size=size, hash=F.xxhash64(F.lit(seed), F.col(id_col)))
    targets = store_table(docs.sparkSession, source_targets(sized), "mix-targets").withColumnRenamed("source", "source_name")
    aimed = sized.join(targets, F.col("source").eqNullSafe(F.col("source_name")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    copies = systematic_copies(aimed.withColumn("expected", expected), seed)
    return unpacked(copies, docs, "size", "source_size", "target", "copies")
