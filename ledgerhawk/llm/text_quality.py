"""Text quality by the perplexity of n-gram models with interpolated modified Kneser-Ney smoothing.

Two models are trained on trusted documents. The first predicts each word from the two before it. It knows
all words that stand in the training text at least three times; of another word it predicts the shape (case, digits, and the
sign it ends in), and the second model adds how surprising the spelling is, byte by byte. So rare words cost what their
letters cost, and random letters cost much. A word that repeats the one before is a ditto mark, of which there
is one for the first repeat and one for more.

The surprise of a document is compared with the usual one for as many words of its
language; repeats earn no allowance, so that endless repeats don't pass as easy text. As that of a short text varies more,
the excess is taken over the whole text and divided by the square root of its number of words. Documents above a quantile of the trusted ones of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerhawk.llm.storage import prepare, stored
from ledgerhawk.llm.words import HashIndex, Words, mix, slices, split_words, string_column, text_bytes

#: The models are fitted on trusted documents with about this many characters at most, in equal parts per language.
TRAINING_CHARS = 6_000_000
#: Words that occur at least this often there are known; others are spelled.
LEAST_SEEN = 3
#: A language with fewer other trusted documents uses the limit of all languages.
LEAST_DOCS = 30
#: Documents above this quantile of trusted excesses, widened by a share, are rejected.
QUANTILE, WIDER = 0.999, 1.2
#: A quantile of few documents is unsure: the limit grows by this many standard deviations over the root of their number.
UNSURE = 5
#: Added to the number of words, which keeps the excess of very short texts from extremes.
PRIOR_WORDS = 15

_KIND = np.zeros(256, dtype=np.uint8)      # per byte: 1 lower, 2 upper, 4 digit, 8 other sign
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 4
_KIND[33:48], _KIND[58:65], _KIND[91:97], _KIND[123:127] = 8, 8, 8, 8
_END = np.zeros(256, dtype=np.int64)       # per last byte: 0 letter or digit, 1 full stop, 2 comma and the like, 3 other sign
_END[_KIND == 8] = 3
_END[[ord(c) for c in ".?!"]] = 1
_END[[ord(c) for c in ",;:"]] = 2
DITTO, AGAIN, SHAPES = 0, 1, 2 + 16 * 4 * 2   # symbols: first and further repeats, shapes, known words, start of text
WORD_END, SPELLING_SIZE = 256, 258            # symbols of spelling: bytes, end and start of a word
_STEP = 1 << 19                               # symbols looked up at a time


def symbols(texts: pa.Array, known: HashIndex) -> tuple[np.ndarray, Words]:
    """The symbol of every word of some texts."""
    raw, _ = text_bytes(texts)
    words = split_words(texts)
    hashes = words.hashes()
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), words
    bounds = np.stack((words.starts, np.minimum(words.ends, len(raw) - 1)), axis=1).ravel()
    kinds = np.bitwise_or.reduceat(_KIND[raw], bounds)[::2].astype(np.int64)
    one_case = (kinds & 3) == 2
    kinds = np.where((kinds & 3) == 3, kinds & ~2, kinds)      # a capital letter before small ones is usual
    last = raw[words.ends - 1]
    double = (words.ends - words.starts > 1) & (_END[last] > 0) & (_END[raw[np.maximum(words.ends - 2, 0)]] > 0)
    place = known.find(hashes)
    found = np.where((place >= 0) & ~(one_case & (words.ends - words.starts > 1)), SHAPES + place, 2 + (kinds * 4 + _END[last]) * 2 + double)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][np.diff(words.first) > 0]] = False
    further = same & np.append(False, same[:-1])
    return np.where(further, AGAIN, np.where(same, DITTO, found)), words


def spelling(found: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are spelled, their bytes in lower case with an end mark after each word, and where each word begins in these."""
    spelled = np.flatnonzero((found > AGAIN) & (found < SHAPES))
    sizes = words.ends[spelled] - words.starts[spelled] + 1
    first = np.append(0, np.cumsum(sizes))
    places = np.arange(first[-1]) + np.repeat(words.starts[spelled] - first[:-1], sizes)
    letters = words.data[np.minimum(places, max(0, len(words.data) - 1))].astype(np.int16)
    letters[first[1:] - 1] = WORD_END
    return spelled, letters, first


def preceding(found: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each one and the one before that; ``start`` stands before the first of a text."""
    begins = first[:-1][np.diff(first) > 0]
    before = np.roll(found, 1)
    before[begins] = start
    earlier = np.roll(before, 1)
    earlier[begins] = start
    return before, earlier


@dataclass
class NgramModel:
    """Probabilities of seen n-grams in natural logarithms, and the weights that shorter ones get after each context."""

    size: int
    one: np.ndarray
    two: tuple[HashIndex, np.ndarray]
    three: tuple[HashIndex, np.ndarray]
    rest_two: np.ndarray
    rest_three: tuple[HashIndex, np.ndarray]

    def log_probability(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after the two before it in its text."""
        before, earlier = preceding(found, first, self.size - 1)
        result = np.empty(len(found))
        for at in range(0, len(found), _STEP):
            part = slice(at, at + _STEP)
            u, v, w = (x[part].astype(np.int64) for x in (earlier, before, found))
            three = _looked_up(self.three, (u * self.size + v) * self.size + w)
            rare = np.flatnonzero(np.isnan(three))
            u, v, w = u[rare], v[rare], w[rare]
            two = _looked_up(self.two, v * self.size + w)
            two = np.where(np.isnan(two), self.rest_two[v] + self.one[w], two)
            three[rare] = two + np.nan_to_num(_looked_up(self.rest_three, u * self.size + v), nan=0.0)
            result[part] = three
        return result


@dataclass
class TextModel:
    """The known words, the model of word order and the model of spelling."""

    known: HashIndex
    order: NgramModel
    letters: NgramModel

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text its number of words, how many of them don't repeat the one before, and its total surprise in bits."""
        found, words = symbols(texts, self.known)
        count = np.diff(words.first)
        if not len(found):
            return count, count, np.zeros(len(count))
        bits = -self.order.log_probability(found, words.first)
        spelled, letters, first = spelling(found, words)
        if len(spelled):
            bits[spelled] -= np.add.reduceat(self.letters.log_probability(letters, first), first[:-1])
        owner = np.repeat(np.arange(len(count)), count)
        return count, np.bincount(owner[found > AGAIN], minlength=len(count)), np.bincount(owner, bits, len(count)) / np.log(2)


def _looked_up(table: tuple[HashIndex, np.ndarray], keys: np.ndarray) -> np.ndarray:
    at = table[0].find(mix(keys.astype(np.uint64)))
    return np.append(table[1], np.nan)[at]      # -1, for what isn't there, is the last entry


def _table(keys: np.ndarray, values: np.ndarray) -> tuple[HashIndex, np.ndarray]:
    return HashIndex(mix(keys.astype(np.uint64)), spare_bits=3), np.log(values).astype(np.float32)


def _discounted(counts: DataFrame, context: list[str]) -> DataFrame:
    """Per n-gram its discounted share of its context, and the share the context leaves to shorter n-grams."""
    held = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n = [held.get(k, 0) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) if n[k - 1] else 0.5 for k in (1, 2, 3)]
    cut[0] = min(cut[0], 0.95)
    discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    totals = counts.groupBy(*context).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("rest"))
    joined = counts.join(totals, context) if context else counts.crossJoin(totals)  # without context: one row of totals
    return joined.withColumn("kept", (F.col("n") - discount) / F.col("total")).drop("n", "total")


def fit_ngrams(three: DataFrame, size: int) -> NgramModel:
    """Turn counts ``n`` of symbols ``w`` after ``u`` and ``v`` into smoothed probabilities.

    Shorter n-grams count by the number of contexts that they occur in. The tables are bounded by the training text.
    """
    two = three.groupBy("v", "w").agg(F.count("*").alias("n"))
    one = two.groupBy("w").agg(F.count("*").alias("n"))
    singles = _discounted(one, []).toArrow().to_pandas()
    floor = (float(singles["rest"].iloc[0]) if len(singles) else 1.0) / size
    p_one = np.full(size, floor)
    p_one[singles["w"]] += singles["kept"]
    pairs = _discounted(two, ["v"])
    # each longer n-gram meets its shorter one in Spark, so the driver only takes finished probabilities
    triples = stored(_discounted(three, ["u", "v"]).join(pairs.select("v", "w", F.col("kept").alias("kept_two"), F.col("rest").alias("rest_two")), ["v", "w"]))
    pairs = pairs.toArrow().to_pandas()
    p_two = pairs["kept"].to_numpy() + pairs["rest"].to_numpy() * p_one[pairs["w"]]
    rest_two = np.ones(size)
    rest_two[pairs["v"]] = pairs["rest"]
    found = triples.select(((F.col("u") * size + F.col("v")) * size + F.col("w")).alias("key"), "w", "kept", "rest", "kept_two", "rest_two").toArrow().to_pandas()
    p_three = found["kept"] + found["rest"] * (found["kept_two"] + found["rest_two"] * p_one[found["w"]])
    contexts = triples.groupBy((F.col("u") * size + F.col("v")).alias("key")).agg(F.first("rest").alias("rest")).toArrow().to_pandas()
    return NgramModel(size, np.log(p_one), _table((pairs["v"] * size + pairs["w"]).to_numpy(), p_two), _table(found["key"].to_numpy(), p_three.to_numpy()),
                      np.log(rest_two), _table(contexts["key"].to_numpy(), contexts["rest"].to_numpy()))


def train_model(texts: DataFrame) -> TextModel:
    """Count words, n-grams of words and n-grams of letters of the column ``text`` in shards, and fit the models."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = string_column(batch.column(0))
            for part in slices(column):
                keys, n = np.unique(split_words(column[part]).hashes(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["word", "n"])

    seen = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN)
    known = HashIndex(np.sort(seen.select("word").toArrow()["word"].to_numpy()).view(np.uint64))
    size = SHAPES + len(known.keys) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = string_column(batch.column(0))
            for part in slices(column):
                found, words = symbols(column[part], known)
                _, letters, first = spelling(found, words)
                for kind, (items, starts, width) in enumerate(((found, words.first, size), (letters.astype(np.int64), first, SPELLING_SIZE))):
                    if len(items):
                        before, earlier = preceding(items, starts, width - 1)
                        keys, n = np.unique((earlier * width + before) * width + items, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys // width**2), pa.array(keys // width % width),
                                                          pa.array(keys % width), pa.array(n)], names=["kind", "u", "v", "w", "n"])

    counts = stored(texts.mapInArrow(count_ngrams, "kind long, u long, v long, w long, n long").groupBy("kind", "u", "v", "w").agg(F.sum("n").alias("n")))
    order, letters = (fit_ngrams(counts.where(F.col("kind") == kind).drop("kind"), width) for kind, width in enumerate((size, SPELLING_SIZE)))
    return TextModel(known, order, letters)


def _scorer(model: TextModel, spark: SparkSession):
    """A column function that gives each text its number of words, that of words that are no repeats, and its total surprise in bits."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<words:long,fresh:long,bits:double>")
    def score(column: pa.Array) -> pa.Array:
        texts = string_column(column)
        parts = [shared.value.surprise(texts[part]) for part in slices(texts)]
        words, fresh, bits = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0),) * 3
        return pa.StructArray.from_arrays([pa.array(words.astype(np.int64)), pa.array(fresh.astype(np.int64)), pa.array(bits.astype(np.float64))],
                                          names=["words", "fresh", "bits"])

    return score


def judge_quality(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``words``, ``perplexity``, ``excess``, ``most_excess`` and ``accepted`` to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id`` and ``quality``, where 1 marks trusted documents. Trusted
    ones with about 6 million characters, spread evenly over the languages and at most half of each, train the model. All others set
    ``most_excess`` for their language. A language with fewer than 30 of them, and NULL, uses the limit of all languages. NULL, empty and blank texts
    hold nothing to learn and are rejected; without two such documents every text with words is accepted. Columns of ``docs``
    with the names of new ones are replaced. Without ``keep_text`` the column ``text`` is left out, and each text is read by the model only once.
    """
    spark = docs.sparkSession
    prepare(spark)
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    trusted = docs.select("doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("lang"), F.length("text").alias("chars")).join(trusted, "doc_id")
    trusted = stored(trusted.groupBy("doc_id").agg(F.min("lang").alias("lang"), F.sum("chars").alias("chars")))
    sizes = trusted.groupBy("lang").agg(F.sum("chars").alias("all_chars"))
    share = F.least(F.lit(0.5), F.lit(TRAINING_CHARS / max(1, sizes.count())) / F.col("all_chars"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    trusted = stored(trusted.join(F.broadcast(sizes), "lang").select("doc_id", (draw < share).alias("training")))
    training = stored(docs.select("doc_id", "text").join(F.broadcast(trusted.where("training").select("doc_id")), "doc_id"))
    score = _scorer(train_model(training.select("text")), spark)

    new = ("words", "perplexity", "excess", "most_excess", "accepted")
    columns = [c for c in docs.columns if c not in (*new, "_score") and (keep_text or c != "text")]
    scored = docs.select(*columns, score(F.col("text").cast("string")).alias("_score"))
    if not keep_text:
        scored = stored(scored)
    # all texts are scored before the join, so that it moves numbers and no texts
    held = scored.select("doc_id", "lang", "_score.*").where("words > 0")
    held = stored(held.join(trusted.where("not training").select("doc_id"), "doc_id", "left_semi"))
    limits = _limits(held.withColumn("lang", F.lit(None).cast("string")), 2) or [(None, 0.0, float("inf"))]
    limits += _limits(held.where("lang is not null"), LEAST_DOCS)
    usual, most = F.lit(limits[0][1]), F.lit(limits[0][2])
    for lang, own_usual, own_most in limits[1:]:
        usual, most = F.when(F.col("lang") == lang, own_usual).otherwise(usual), F.when(F.col("lang") == lang, own_most).otherwise(most)

    words, bits = F.col("_score.words"), F.col("_score.bits")
    excess = (bits - F.col("_score.fresh") * usual) / F.sqrt(words + PRIOR_WORDS)
    values = (words, F.when(words > 0, F.pow(F.lit(2.0), bits / words)), excess, most, (words > 0) & (excess <= most))
    return scored.select(*columns, *[value.alias(name) for name, value in zip(new, values, strict=True)])


def _limits(held: DataFrame, least: int) -> list[tuple[str | None, float, float]]:
    """Per language with enough scored documents: usual bits per word, and the highest excess to accept."""
    usual = held.groupBy("lang").agg((F.sum("bits") / F.sum("fresh")).alias("usual"), F.count("*").alias("n")).where(F.col("n") >= least)
    excess = (F.col("bits") - F.col("fresh") * F.col("usual")) / F.sqrt(F.col("words") + PRIOR_WORDS)
    joined = held.join(F.broadcast(usual.withColumnRenamed("lang", "own")), F.col("lang").eqNullSafe(F.col("own")))
    rows = joined.groupBy("lang", "usual").agg(F.percentile_approx(excess, QUANTILE, 100_000).alias("most"),
                                               (F.stddev(excess) / F.sqrt(F.count("*"))).alias("unsure")).orderBy("lang").collect()
    return [(r["lang"], r["usual"], r["most"] * WIDER + UNSURE * r["unsure"]) for r in rows]
