"""URL filtering by a host list, and by rules mined from the URLs that the list decides.

Frequent token combinations of labelled URLs (Spark's FP-growth) give rules such as "these
tokens mean block". Confident, well-supported rules are indexed by their rarest token and judge
the URLs that no list entry covers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import stored

HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: A rule needs this many labelled URLs, whatever the number of pages, and this share of all URLs with its tokens.
LEAST_URLS, LEAST_CONFIDENCE, MOST_TOKENS = 20, 0.6, 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased in A-Z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and words of the path; numbers are left out."""
    parts = F.concat(F.transform(F.split(host, r"\."), lambda p: F.concat(F.lit("host:"), p)),
                     F.transform(F.split(F.lower(path), "[^a-z]+"), lambda p: F.concat(F.lit("path:"), p)))
    return F.array_distinct(F.filter(parts, lambda p: F.length(p) > 5))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Mine rules from ``tokens`` and ``label`` of URLs; the label may be NULL.

    URLs without a label count against a rule, so a token is no sign of a label just because few URLs with it have one.

    Returns ``tokens`` (at most three), ``label``, ``confidence``, ``support`` and ``rare`` (the rule's rarest
    token). A rule is dropped if some of its tokens alone already give the same label as surely.
    """
    tagged = labelled.select(F.array_compact(F.array_append("tokens", F.concat(F.lit("label="), F.col("label")))).alias("items"))
    # the small amount keeps rounding from asking for one URL more
    support = min(1.0, (LEAST_URLS - 1e-3) / max(1, tagged.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(tagged)
    rules = model.associationRules.select(F.col("antecedent").alias("tokens"), F.col("consequent")[0].alias("label"), "confidence", "support")
    rules = stored(rules.where(F.col("label").startswith("label=") & (F.size("tokens") <= MOST_TOKENS))
                   .where(~F.exists("tokens", lambda t: t.startswith("label=")))
                   .withColumn("label", F.substring("label", 7, 100)).withColumn("rule", F.hash("tokens")))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), F.col("freq"))
    rare = (rules.select("tokens", F.explode("tokens").alias("token")).join(single, "token")
            .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("rare")))
    short = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("fewer"), F.col("label").alias("as"), F.col("confidence").alias("sure"))
    covered = (rules.select("tokens", "label", "confidence", F.explode("tokens").alias("token")).join(short, "token")
               .where((F.size("fewer") < F.size("tokens")) & (F.col("as") == F.col("label")) & (F.col("sure") >= F.col("confidence")))
               .where(F.size(F.array_except("fewer", "tokens")) == 0).select("tokens", "label").distinct())
    return rules.join(covered, ["tokens", "label"], "left_anti").join(rare, "tokens").drop("rule")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns one row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (the list entry that decides, or NULL), ``verdict`` and ``mined`` (the tokens of the mined
    rule that decided, or NULL). URLs that the list decides are the labelled examples. Where neither a list entry
    nor a mined rule fits, also for a NULL or malformed URL, the page is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    verdict = F.lit(None).cast("string")
    for rule, label in rules:
        verdict = F.when(F.col("rule") == rule, label).otherwise(verdict)
    mined = mine_rules(rows.select("tokens", verdict.alias("label")))
    mined = stored(mined.withColumnRenamed("tokens", "needed"))
    best = (
        rows.where("rule is null").select("row", "tokens", F.explode("tokens").alias("rare")).join(mined, "rare")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("row").agg(F.max(F.struct("confidence", "support", "needed", "label")).alias("best"))
    )
    return rows.join(best, "row", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, F.col("best.label"), F.lit("allow")).alias("verdict"), F.col("best.needed").alias("mined"))
