"""Mixing sources to target weights, cut at exact word budgets.

Each source gets a budget: a share of the whole mix in proportion to its
weight, but never more than ``max_epochs`` times its own size; what a capped
source cannot take is shared among the others by weight.

Within a source, documents are ordered by a hash-random key, and the mix takes
whole passes over the source (epochs) and then the first documents of that
order until the budget is spent.  Keys are uniform, so equal key ranges hold
about equal numbers of documents of any source, a dominant one included: word
counts are summed per (source, key range), running sums over the ranges find
the range where the budget ends, and only that range is sorted to find the
last document, of which the mix takes as many words as are left.  What a
document contributes then follows from its own key and its source's cut, so no
text is ever shuffled.

Everything is built from DataFrame expressions.

Cases: a null text has size 0; a null source is a source of its own, ordered
last; equal rows share one key, and where the budget ends among them each takes
an equal part, rounded down; sources without words get nothing; an empty table
gives an empty mix.  The four result columns replace columns of the same name;
names that begin with ``_mix_`` are reserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.llm.tables import saved
from civicrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Documents of one source that a key range holds on average.
RANGE_DOCUMENTS = 20_000
KEY_BITS = 62


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_mixing_key(docs: DataFrame, seed: int) -> DataFrame:
    """Add each row's size in words and its hash-random key."""
    # Maps have no hash of their own.
    columns = [F.col(f"`{f.name}`").cast("string") if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in docs.schema]
    row = F.xxhash64(F.lit(seed), *columns)
    return docs.withColumns({"_mix_size": word_count(F.col("text")), "_mix_key": F.shiftrightunsigned(row, 64 - KEY_BITS)})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budgets from one row per source (source, source_size): weights go
    to the sources in code-point order, repeating, null last.

    With caps c and weights w the budget is min(c, level * w).  Sources reach
    their cap in the order of c / w, so running sums in that order give the
    level at which the budgets add up to the whole mix.  The windows run over
    one small row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_epochs)})
        .withColumn("mix", F.sum("source_size").over(everything) * share)
        .withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("mix") - F.col("capped")) / F.col("open"))
        # The level of the first source that stays below its cap holds for all.
        .withColumn("place", F.row_number().over(by_cap))
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where each source's budget ends, from its documents' (source, _mix_size,
    _mix_key): full passes (``epochs``), the last document's key (``cut_key``) and
    the words taken from each row with that key (``cut_words``)."""
    stats = sized.count()
    bits = max(0, (stats // RANGE_DOCUMENTS).bit_length())
    ranged = sized.withColumn("range", F.shiftright("_mix_key", KEY_BITS - bits))
    by_range = saved(ranged.groupBy("source", "range").agg(F.sum("_mix_size").alias("words")), "mixing-ranges")
    targets = source_targets(by_range.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    budgets = targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
    budgets = saved(budgets.withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))), "mixing-budgets")

    def crossing(rows: DataFrame, words: str, order: str, by: list[str]) -> DataFrame:
        """The row of each group in which the running sum passes the rest."""
        running = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum(words).over(running), F.lit(0))
        return rows.withColumn("before", before).filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col(words)))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    b = budgets.select("source", "rest").withColumnRenamed("source", "s")
    ranges = crossing(by_range.join(b, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "words", "range", ["source"])
    last = ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = ranged.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    keyed = inside.groupBy("source", "range", "_mix_key", "rest").agg(F.sum("_mix_size").alias("words"), F.count("*").alias("rows"))
    cut = crossing(keyed, "words", "_mix_key", ["source", "range"])
    cut = cut.select("source", F.col("_mix_key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    return budgets.join(cut, same(budgets, cut), "left").drop(cut["source"]).drop("rest")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` (text, source, any other columns) with ``size``,
    ``source_size``, ``target`` and ``taken``: the words that the mix takes
    from the document, ``taken // size`` times the whole text and then its
    first ``taken % size`` words."""
    keyed = with_mixing_key(docs, seed)
    cuts = saved(source_cuts(saved(keyed.select("source", "_mix_size", "_mix_key"), "mixing-sizes"), weights, share, max_epochs), "mixing-cuts")
    names = {c: f"_mix_{c}" for c in cuts.columns}
    joined = keyed.join(cuts.withColumnsRenamed(names), F.col("source").eqNullSafe(F.col("_mix_source")), "left")
    extra = F.when(F.col("_mix_key") < F.col("_mix_cut_key"), F.col("_mix_size")).when(F.col("_mix_key") == F.col("_mix_cut_key"), F.col("_mix_cut_words"))
    taken = F.col("_mix_epochs") * F.col("_mix_size") + F.coalesce(extra, F.lit(0))
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
        F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"), taken.cast("long").alias("taken"),
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that
    a document is taken.  Where a source's budget ends inside a document, that
    one copy is cut after the last word taken."""
    whole = (F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    rest = (F.col("taken") - whole * F.col("size")).cast("int")
    texts = F.array_repeat("text", whole)
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the space before it
    cut = F.array_join(F.slice(words, F.lit(1), rest), "")
    texts = F.when(rest > 0, F.concat(texts, F.array(cut))).otherwise(texts)
    mixed = mix_sources(docs, **options).filter("taken > 0").withColumn("_mix_texts", texts)
    return mixed.withColumn("text", F.explode("_mix_texts")).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each stored document the production mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
