"""Personal data in texts: well-formed identifiers, and others found by the words around them.

The well-formed ones (seeds) show which words tend to stand before an identifier. Those
words and the strings that follow them form a graph whose scores are raised in rounds, and
words with a high score reveal identifiers of forms that no pattern knows. Runs on DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.spans import MATCHES, add_matches, apart, spans
from ledgerhawk.llm.storage import stored

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words with a digit or an at sign, the candidates for identifiers of unknown form; groups that begin with a digit join the word before.
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+(?:\x20[0-9][^\x20\x09-\x0D@]*+(?!@))*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")

#: Digits of a candidate; rounds of scoring; distinct seeds after a pattern, and its score, that let it reveal identifiers.
LEAST_DIGITS, ROUNDS, LEAST_SEEDS, LEAST_SCORE = 5, 3, 5, 0.8
#: Share of a single word's uses that must stand before identifiers or candidates; pairs of words are telling enough.
LEAST_USES = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _before(match: Column) -> Column:
    """The last word and the last two words before a match, in lower case; empty where there are fewer."""
    word, blank = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
    return F.array(*[F.lower(F.regexp_extract(match["before"], rf"(?:^|(?<=[\x20\x09-\x0D]))({words})[\x20\x09-\x0D]*$", 1)) for words in (word, word + blank + word)])


def _revealing_patterns(rows: DataFrame) -> DataFrame:
    """Score single words and word pairs by the identifiers that follow them.

    A pattern scores the mean of its distinct strings (with one doubtful string added), a seed scores 1, and another string
    scores the best of its patterns. Only sums per pattern and per string are taken, so frequent ones need no gathering.
    """
    def seen(column: str, seed: int) -> Column:
        return F.transform(column, lambda m: F.struct(_before(m).alias("pattern"), F.lower(m["found"]).alias("string"), F.lit(seed).alias("seed")))

    uses = rows.select(F.explode(F.concat(seen("seeds", 1), seen("candidates", 0))).alias("s")).select("s.*")
    uses = uses.withColumn("pattern", F.explode("pattern")).where("pattern <> ''")
    graph = stored(uses.groupBy("pattern", "string").agg(F.max("seed").alias("seed"), F.count("*").alias("uses")))
    followed = graph.groupBy("pattern").agg(F.sum("uses").alias("uses"))
    seeds = graph.groupBy("pattern").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    graph = stored(graph.join(seeds.select("pattern"), "pattern", "left_semi"))  # others can't reveal anything
    strings = graph.groupBy("string").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = stored(graph.join(stored(strings), "string").groupBy("pattern")
                          .agg((F.sum("score") / (F.count("*") + 1)).alias("score"), F.sum("seed").alias("seeds")))
        strings = graph.join(patterns.drop("seeds"), "pattern").groupBy("string").agg(
            F.greatest(F.max("seed").cast("double"), F.max("score")).alias("score"))
    patterns = patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("pattern")
    words = rows.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("all"))
    common = words.join(followed, "pattern").where(F.col("uses") < F.col("all") * LEAST_USES)
    return stored(patterns.join(common, "pattern", "left_anti"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; NULL counts as the empty text and other columns are ignored.
    Returns one row per input row with ``doc_id`` and these lists of matches (``start``, ``end``, ``found``, ``before``):
    ``email``, ``ip`` (parts of 255 at most), ``card`` (12 to 19 digits with a right check digit), ``phone`` (9 to 15 digits) and
    ``context`` (other words, or groups of digits in a row, with five digits or an at sign that follow one or two words which mostly stand before personal data).
    ``base_spans`` lists the first four kinds by place, ``spans`` all five.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = add_matches(rows, "text", {"email": (EMAIL, "@"), "ip": (ADDRESS, "."), "card": (CARD, ""), "phone": (PHONE, "+"),
                                      "candidates": (CANDIDATE, "")})

    def count(m: Column) -> Column:
        return F.length(_digits(m["found"]))

    rows = (
        rows.withColumn("ip", F.filter("ip", lambda m: m["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
        .withColumn("card", F.filter("card", lambda m: count(m).between(12, 19) & luhn(_digits(m["found"]))))
        .withColumn("phone", F.filter("phone", lambda m: count(m).between(9, 15)))
        .withColumn("seeds", F.concat(*KINDS))
    )
    likely = F.filter("candidates", lambda m: m["found"].contains("@") | (count(m) >= LEAST_DIGITS))
    rows = stored(rows.withColumn("candidates", apart(likely, F.col("seeds"))).withColumn("row", F.monotonically_increasing_id()))

    patterns = _revealing_patterns(rows)
    revealed = (
        rows.select("row", F.explode("candidates").alias("m")).withColumn("pattern", F.explode(_before(F.col("m"))))
        .join(patterns, "pattern", "left_semi").groupBy("row").agg(F.sort_array(F.collect_set("m")).alias("context"))
    )
    rows = rows.join(revealed, "row", "left").withColumn("context", F.coalesce("context", F.array().cast(MATCHES)))
    return rows.select("doc_id", *KINDS, "context", spans({k: F.col(k) for k in KINDS}).alias("base_spans"),
                       spans({k: F.col(k) for k in (*KINDS, "context")}).alias("spans"))
