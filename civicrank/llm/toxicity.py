"""Toxicity scores from boosted trees over a few dense features.

The features of a text are the density of insults (a fixed list, and a weighted
lexicon of words and word beginnings learned from labelled documents), how
close insults stand to words that address the reader, and the rates of
capitals, exclamation marks and disguised spellings.  Gradient-boosted trees
turn them into a raw score, and isotonic regression turns that into a
probability.

Lexicon, trees and calibration learn from separate parts of the labelled
documents, each at most ``MAX_LABELLED`` rows drawn by a hash of doc_id.  The
scoring itself reads every text once, where it lies, and shuffles nothing.

Cases: a null or empty text gets the score of a text without any feature;
documents with several labels count as toxic if any label says so; labels that
are null or belong to no document are ignored; without toxic and clean labels
in every part, the score is the share of toxic labels (0 without labels);
equal texts get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.tables import saved
from civicrank.llm.words import chunks, coded_words, raw_bytes
from civicrank.sources.tables import read_table

# Labelled documents read for each of lexicon, trees and calibration.
MAX_LABELLED = 20_000
LEXICON_SIZE = 2_000
MIN_DOCUMENTS = 3
MIN_WEIGHT = 2.0
NEARBY_WORDS = 6
FOLDS = 5

INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "clown", "scum", "trash", "garbage",
    "worthless", "pathetic", "disgusting", "ugly", "retard", "jerk", "bastard", "filthy", "vermin", "freak", "coward",
    "dummkopf", "arschloch", "abschaum", "trottel", "connard", "crétin", "débile", "ordure", "estúpido", "imbécil", "basura",
)
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "vous", "votre", "ton", "ti", "usted", "ustedes", "tus")

# Characters that stand for letters in disguised spellings.
DISGUISES = {"0": "o", "1": "i", "!": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}

# Lengths of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6)

FEATURES = (
    "insult_density", "insults", "lexicon_density", "lexicon_hits", "lexicon_weight", "strongest", "near_address",
    "capital_rate", "capital_words", "exclamation_rate", "disguised_rate", "disguised_insults", "stretched_rate",
)


def plain_words(words: pa.Array) -> pa.Array:
    """Lower case, without punctuation around the word."""
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]{}…«»“”„*_-")


def lexicon_keys(plain: pa.Array) -> list[pa.Array]:
    """What a word can match in the lexicon: itself (marked by a final
    space) and its beginnings; null where it is too short for one."""
    lengths = pc.utf8_length(plain)
    keys = [pc.binary_join_element_wise(plain, " ", "")]
    for n in BEGINNINGS:
        start = pc.utf8_slice_codeunits(plain, 0, n)
        keys.append(pc.if_else(pc.greater(lengths, n), start, pa.scalar(None, start.type)))
    return keys


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """The features of each text, one row per text."""
    texts = pc.fill_null(texts, "")
    codes, bounds, distinct = coded_words(texts)
    plain = plain_words(distinct)
    text_type = distinct.type

    def among(words: pa.Array, listed: tuple[str, ...]) -> np.ndarray:
        return pc.is_in(words, pa.array(listed, text_type)).to_numpy(zero_copy_only=False)

    insult, address = among(plain, INSULTS), among(plain, ADDRESS)
    odd = pc.match_substring_regex(plain, r"\pL[^\pL'’-]+\pL|^[0-9@$!]+\pL+$")
    decoded = plain
    for sign, letter in DISGUISES.items():
        decoded = pc.replace_substring(decoded, sign, letter)
    decoded = pc.replace_substring_regex(decoded, r"[^\pL]", "")
    odd = odd.to_numpy(zero_copy_only=False)
    disguised_insult = odd & among(decoded, INSULTS)
    stretched = pc.match_substring_regex(plain, "|".join(f"{c}{{4,}}" for c in "aeiouyhmsz")).to_numpy(zero_copy_only=False)
    upper = pc.match_substring_regex(distinct, r"^[^a-zß-ÿ]*[A-ZÀ-Þ][^a-zß-ÿ]*[A-ZÀ-Þ][^a-zß-ÿ]*$").to_numpy(zero_copy_only=False)
    weight = np.zeros(len(distinct))
    if lexicon:
        known, weights = pa.array(list(lexicon), text_type), np.array([0.0, *lexicon.values()])
        for keys in lexicon_keys(plain):
            found = pc.fill_null(pc.index_in(keys, known), -1).to_numpy(zero_copy_only=False)
            weight = np.maximum(weight, weights[found + 1])

    def per_text(values: np.ndarray, ends: np.ndarray = bounds) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
        return total[ends[1:]] - total[ends[:-1]]

    n = np.maximum(np.diff(bounds), 1)
    weights_at = weight[codes] if len(codes) else np.empty(0)
    hit = (weights_at > 0) | (insult | disguised_insult)[codes]
    hits, speaks = np.flatnonzero(hit), np.flatnonzero(address[codes])
    near = np.zeros(len(codes))
    if len(hits) and len(speaks):
        after = np.searchsorted(speaks, hits).clip(max=len(speaks) - 1)
        text_of = np.searchsorted(bounds, np.arange(len(codes)), side="right")
        for other in (speaks[after], speaks[np.maximum(after - 1, 0)]):
            near[hits] = np.maximum(near[hits], (np.abs(other - hits) <= NEARBY_WORDS) & (text_of[other] == text_of[hits]))
    strongest = np.zeros(len(texts))
    if len(hits):
        np.maximum.at(strongest, np.searchsorted(bounds, hits, side="right") - 1, weights_at[hits])

    data, ends = raw_bytes(texts)
    capitals = per_text((data >= 65) & (data <= 90), ends)
    letters = capitals + per_text((data >= 97) & (data <= 122), ends)
    return np.column_stack([
        per_text(insult[codes]) / n, per_text(insult[codes]),
        per_text(weights_at > 0) / n, per_text(weights_at > 0), per_text(weights_at) / n, strongest,
        per_text(near) / n,
        capitals / np.maximum(letters, 1), per_text(upper[codes]) / n,
        per_text(data == 33, ends) / n,
        per_text(odd[codes]) / n, per_text(disguised_insult[codes]), per_text(stretched[codes]) / n,
    ])


def _fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def learned_lexicon(docs: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents among ``docs``
    (text, toxic), with their log odds; at most ``LEXICON_SIZE``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            codes, bounds, distinct = coded_words(batch.column("text"))
            columns = lexicon_keys(plain_words(distinct))
            for i, toxic in enumerate(batch.column("toxic").to_pylist()):
                own = pa.array(np.unique(codes[bounds[i] : bounds[i + 1]]))
                found = pc.unique(pc.drop_null(pa.concat_arrays([c.take(own) for c in columns]))).cast(pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array(np.full(len(found), toxic, np.int32))], ["key", "toxic"])

    all_toxic, all_docs = docs.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counted = docs.select("text", "toxic").mapInArrow(keys, "key string, toxic int").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
    odds = F.log((F.col("toxic") + 0.1) / (all_toxic + 1)) - F.log((F.col("docs") - F.col("toxic") + 0.1) / (all_docs - all_toxic + 1))
    useful = counted.filter(F.col("toxic") >= MIN_DOCUMENTS).withColumn("weight", odds).filter(F.col("weight") >= MIN_WEIGHT)
    return {r.key: r.weight for r in useful.orderBy(F.desc(F.col("toxic") * F.col("weight")), "key").limit(LEXICON_SIZE).collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """doc_id and features of ``docs`` (doc_id, text)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text")):
            values = text_features(batch.column("text"), lexicon)
            offsets = pa.array(np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(features, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``held_out``, ``score`` and ``predicted`` of each of ``docs``
    (doc_id, text), learned from ``labels`` (doc_id, toxic) of documents
    outside the held-out fifth."""
    fold = _fold(F.col("doc_id"))
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.withColumn("fold", fold).filter("fold > 0")
    part = F.when(F.col("fold") <= 2, "lexicon").when(F.col("fold") == 3, "trees").otherwise("calibration")
    known = known.withColumn("part", part)
    sizes = {r.part: r["count"] for r in known.groupBy("part").count().collect()}
    # An even draw of at most MAX_LABELLED rows of each part.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000))
    share = F.lit(0)
    for name, size in sizes.items():
        share = F.when(F.col("part") == name, int(1_000_000 * min(1.0, MAX_LABELLED / size))).otherwise(share)
    known = known.filter(draw < share).select("doc_id", "toxic", "part")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    lexicon = learned_lexicon(saved(texts.filter("part = 'lexicon'"), "toxicity-lexicon"))

    rows = saved(with_features(docs, lexicon), "toxicity-features")
    learn = saved(rows.join(F.broadcast(known.filter("part <> 'lexicon'")), "doc_id"), "toxicity-learning")
    learn = learn.select("part", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("vector")).coalesce(4)
    classes = {(r.part, r.label) for r in learn.select("part", "label").distinct().collect()}
    held_out = (fold == 0).alias("held_out")
    if len(classes) < 4:
        share_toxic = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        scored = rows.select("doc_id", held_out, F.lit(float(share_toxic)).alias("score"))
    else:
        trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
        model = trees.fit(learn.filter("part = 'trees'"))
        raw = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
        calibration = raw(learn.filter("part = 'calibration'")).select("raw", "label")
        calibrated = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(calibration)
        scored = calibrated.transform(raw(rows.withColumn("vector", array_to_vector("features"))))
        scored = scored.select("doc_id", held_out, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every stored document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
