"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source gets its share of words in expected copies of its documents: as many of
each as its preference says, up to a limit. Whole copies are certain. For the
fractions that are left, which differ from document to document, the start of an
order is taken: each document's random odds divided by its inclusion odds. This
gives samples of fixed size with the wanted inclusion probabilities, and the same
sample at every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradejot.llm.tables import stored
from tradejot.operators.ranking import position_in_order

_SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _targets(sources: DataFrame, most: float) -> DataFrame:
    """Share all words by weight; no source gets more than ``most`` times its size.

    What a capped source leaves is shared among the others, which may cap more.
    """
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    cap, level, share = F.col("source_size") * float(most), 0.0, (total or 0) / (weight or 1.0)
    while share > level:
        level = share
        open_ = cap > F.col("weight") * level
        used, weight = sources.agg(F.sum(F.when(~open_, cap)), F.sum(F.when(open_, F.col("weight")))).first()
        share = (total - (used or 0.0)) / weight if weight else level
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _scales(rows: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Add ``_scale``: what turns the preferences of a source's documents into expected copies that meet its target.

    No document gets more than ``most``. What that takes from one is given to
    the others of its source, of which more may then reach the limit.
    """
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-9)
    sources = sources.withColumn("_scale", F.when(full, float("inf")).otherwise(F.lit(0.0)))
    while True:
        joined = rows.join(sources, _same("_source", "_named")).filter("_scale < double('infinity') and preference > 0")
        capped = (F.col("_scale") * F.col("preference") >= most) & (F.col("_scale") > 0)
        sums = joined.groupBy(F.col("_named").alias("_own")).agg(
            F.sum(F.when(capped, F.col("size") * most).otherwise(0.0)).alias("_certain"),
            F.sum(F.when(~capped, F.col("size") * F.col("preference")).otherwise(0.0)).alias("_open"),
        )
        scale = F.when(F.col("_open") > 0, (F.col("target") - F.col("_certain")) / F.col("_open"))
        new = stored(
            sources.join(sums, _same("_named", "_own"), "left")
            .withColumns({"_before": F.col("_scale"), "_scale": F.coalesce(F.greatest(scale, "_scale"), "_scale")})
            .drop("_own", "_certain", "_open"),
            "source-scales",
        )
        sources = new.drop("_before")
        if new.filter("_scale > _before * (1 + 1e-9)").isEmpty():
            return sources


def _same(one: str, two: str) -> Column:
    return F.col(one).eqNullSafe(F.col(two))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    most: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    preference: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``weights(source, weight)`` has a row for every source, null included; a
    source without one gets nothing. The targets share the words of all
    sources by weight, up to ``most`` times a source's size. ``copies`` is how
    often the mix takes a document, at most ``most`` rounded up; the words it
    takes of a source miss the target by less than one document. Within a source
    the expected copies are in proportion to ``preference``, a number above 0, up
    to ``most``; by default all are alike. Documents without words are never
    taken. Repeated rows are taken or left together. Existing columns of the four
    names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / float(1 << 53)
    own = {
        "size": word_count(F.col(text_col)),
        "preference": F.lit(1.0) if preference is None else preference.cast("double"),
        "_chance": chance,
    }
    # The texts are read here and for the result; all else works on a few numbers for each.
    rows = stored(docs.select(F.col(source_col).alias("_source"), *(c.alias(n) for n, c in own.items())), "document-sizes")
    weights = weights.select(F.col("source").alias("_weighted"), F.col("weight").cast("double").alias("weight"))
    sizes = rows.groupBy(F.col("_source").alias("_named")).agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights, _same("_named", "_weighted"), "left").drop("_weighted").fillna(0.0, ["weight"])
    sources = _scales(rows, _targets(stored(sources, "source-sizes"), most).drop("weight"), most)

    expected = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.col("_scale") * F.col("preference"))).otherwise(0.0)
    part = F.col("_expected") - F.floor("_expected")
    odds = (F.col("_chance") / (1 - F.col("_chance"))) / (part / (1 - part))
    # The order, squeezed between 0 and 1; documents up to about a half are in the sample.
    place = F.when(part > 0, odds / (1 + odds))

    # The words of each slice of the order tell in which slice of a source the sample ends.
    drawn = rows.join(sources, _same("_source", "_named")).withColumn("_expected", expected).select(
        "_source", "size", place.alias("_place"), (part * F.col("size")).alias("_rest")
    ).filter("_place is not null")
    rest = drawn.groupBy(F.col("_source").alias("_of")).agg(F.sum("_rest").alias("_rest"))
    in_slice = F.floor(F.col("_place") * _SLICES)
    upto = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        drawn.groupBy("_source", in_slice.alias("_slice"))
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(upto), F.lit(0)))
        .join(rest, _same("_source", "_of"))
        .filter("_before < _rest and _before + _words >= _rest")
        .select(F.col("_source").alias("_own"), "_slice", "_before", F.col("_rest").alias("_upto"))
    )
    # Only that slice is ordered document by document.
    order = Window.partitionBy("_source").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        drawn.join(last, _same("_source", "_own") & (in_slice == F.col("_slice")))
        .withColumn("_middle", F.col("_before") + F.sum("size").over(order) - F.col("size") / 2)
        .groupBy("_own", "_slice")
        .agg(F.max(F.when(F.col("_middle") <= F.col("_upto"), F.col("_place"))).alias("_end"))
        .select("_own", F.coalesce("_end", F.col("_slice") / _SLICES).alias("_end"))
    )
    sources = stored(sources.join(ends, _same("_named", "_own"), "left").drop("_own"), "source-samples")
    sampled = F.coalesce(place <= F.coalesce("_end", F.lit(1.0)), F.lit(False)).cast("bigint")
    whole = docs.select(F.struct("*").alias("_doc"), F.col(source_col).alias("_source"), *(c.alias(n) for n, c in own.items()))
    return whole.join(sources, _same("_source", "_named"), "left").withColumn("_expected", expected).select(
        "_doc.*", "size", "source_size", "target", (F.floor("_expected") + sampled).cast("bigint").alias("copies")
    )


def repeating_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """Give the sources, in code point order with null last, these weights in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    placed = position_in_order(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    return placed.select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all ``documents`` to weights 1, 2, 3 in turn, and say how many words of each are taken.

    Longer documents are preferred, by the logarithm of their length.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    longer = F.log1p(F.coalesce(F.length("text"), F.lit(0))) + 1
    return mix_sources(docs, repeating_weights(docs), preference=longer).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
