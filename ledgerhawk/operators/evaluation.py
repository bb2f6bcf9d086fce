"""Model evaluation as aggregations and distributed running sums.

Each operator takes a table of (group columns, label, score or prediction) and
returns one small table per group. Curves are built from the per-score counts:
rows are first reduced to one row per (group, distinct score) and then summed
cumulatively in descending score order with ``ordering.running_sums``, so no
group's rows are ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.operators.ordering import running_sums

F1_EPS = 1e-10


def _safe_div(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def confusion_matrix(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                     pred: str = "prediction") -> DataFrame:
    """Four rows per group, actual by predicted, zero-filled."""
    cells = []
    for a in (0, 1):
        for p in (0, 1):
            cells.append(F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"c{a}{p}"))
    wide = df.groupBy(*group_cols).agg(*cells)
    stack = "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (actual, predicted, rows)"
    return wide.select(*group_cols, F.expr(stack)).select(
        *group_cols, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def _counts(df: DataFrame, group_cols: list[str], label: str, pred: str) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def binary_metrics(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                   pred: str = "prediction") -> DataFrame:
    """rows, accuracy and fraud-class precision, recall, F1; any zero denominator gives 0."""
    c = _counts(df, group_cols, label, pred)
    prec = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select(*group_cols, "rows", _safe_div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                   prec.alias("precision"), rec.alias("recall"))
    return out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))


def classification_report(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                          pred: str = "prediction") -> DataFrame:
    """Per class precision / recall / F1 / support, then accuracy, macro and weighted averages."""
    c = _counts(df, group_cols, label, pred)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    wide = c.select(*group_cols, n.alias("n"), (tp + fn).alias("s1"), (tn + fp).alias("s0"),
                    p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                    _safe_div(tp + tn, n).alias("acc"))
    wide = (wide.withColumn("f0", _safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
            .withColumn("f1", _safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))))

    def wavg(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = [
        (F.lit("Legitimate"), F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        (F.lit("Fraud"), F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        (F.lit("accuracy"), F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        (F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        (F.lit("weighted avg"), wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    ]
    structs = F.array(*[F.struct(lbl.alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                                 s.cast("long").alias("support")) for lbl, p, r, f, s in rows])
    return wide.select(*group_cols, F.inline(structs))


def score_counts(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                 score: str = "score") -> DataFrame:
    """Per (group, distinct score): pos, neg, cumulative counts at score >= t, and class totals."""
    per = df.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = running_sums(per, [F.desc("threshold")], ["pos", "neg"], group_cols=group_cols)
    totals = df.groupBy(*group_cols).agg(F.count_if(F.col(label) == 1).alias("P"),
                                         F.count_if(F.col(label) == 0).alias("N"))
    return cum.join(totals, group_cols) if group_cols else cum.crossJoin(F.broadcast(totals))


def roc_curve(df: DataFrame, group_cols: list[str], label: str = "is_fraud", score: str = "score") -> DataFrame:
    """(fpr, tpr) at every distinct score plus the (0, 0) start; groups lacking a class are left out."""
    c = score_counts(df, group_cols, label, score).where((F.col("P") > 0) & (F.col("N") > 0))
    points = c.select(*group_cols, "threshold", (F.col("neg_cum") / F.col("N")).alias("fpr"),
                      (F.col("pos_cum") / F.col("P")).alias("tpr"))
    start = c.select(*group_cols).distinct().select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                                                    F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(start)


def roc_auc(df: DataFrame, group_cols: list[str], label: str = "is_fraud", score: str = "score") -> DataFrame:
    """Share of (fraud, legitimate) pairs ranked correctly, ties one half; NULL without both classes."""
    c = score_counts(df, group_cols, label, score)
    pairs = F.col("neg") * ((F.col("pos_cum") - F.col("pos")) + F.lit(0.5) * F.col("pos"))
    agg = c.groupBy(*group_cols).agg(F.sum(pairs).alias("__pairs"), F.first("P").alias("P"),
                                     F.first("N").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("__pairs") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def pr_curve(df: DataFrame, group_cols: list[str], label: str = "is_fraud", score: str = "score") -> DataFrame:
    """Precision and recall of score >= t at every distinct t, plus the (precision 1, recall 0) end."""
    c = score_counts(df, group_cols, label, score).where(F.col("P") > 0)
    points = c.select(*group_cols, "threshold",
                      (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("precision"),
                      (F.col("pos_cum") / F.col("P")).alias("recall"))
    end = c.select(*group_cols).distinct().select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def average_precision(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                      score: str = "score") -> DataFrame:
    """Step-wise area: sum over t of (fraud at t / all fraud) * precision at t; NULL without fraud."""
    c = score_counts(df, group_cols, label, score)
    term = (F.col("pos") / F.col("P")) * (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum")))
    agg = c.groupBy(*group_cols).agg(F.sum(F.when(F.col("P") > 0, term)).alias("average_precision"),
                                     F.first("P").alias("P"))
    return agg.select(*group_cols, F.when(F.col("P") > 0, F.col("average_precision")).alias("average_precision"))


def ranking_metrics(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                    score: str = "score") -> DataFrame:
    """ROC AUC, average precision and the best F1 over all thresholds, from one ranking of the scores."""
    c = score_counts(df, group_cols, label, score)
    hits, shown = F.col("pos_cum"), F.col("pos_cum") + F.col("neg_cum")
    pairs = F.col("neg") * ((hits - F.col("pos")) + F.lit(0.5) * F.col("pos"))
    precision, recall = hits / shown, _safe_div(hits, F.col("P"))
    agg = c.groupBy(*group_cols).agg(
        F.sum(pairs).alias("pairs"), F.sum(F.try_divide(F.col("pos"), F.col("P")) * precision).alias("ap"),
        F.max(2 * precision * recall / (precision + recall + F.lit(F1_EPS))).alias("best_f1"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*group_cols, F.try_divide("pairs", F.col("P") * F.col("N")).alias("roc_auc"),
                      F.col("ap").alias("pr_auc"), "best_f1")


def held_out_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Precision, recall and F1 of ``prediction``, ROC AUC and average precision of ``fraud_probability``.

    Zero denominators give 0; both areas are None if the rows lack a class.
    """
    hard, ranked = binary_metrics(scored, []).first(), ranking_metrics(scored, [], score="fraud_probability").first()
    both = ranked is not None and ranked["roc_auc"] is not None
    return {**{k: float(hard[k]) for k in ("precision", "recall", "f1")},
            **{k: float(ranked[k]) if both else None for k in ("roc_auc", "pr_auc")}}


def best_f1_threshold(df: DataFrame, group_cols: list[str], label: str = "is_fraud",
                      score: str = "score", default_threshold: float = 0.5) -> DataFrame:
    """Threshold maximising 2PR / (P + R + 1e-10); ties to the lowest threshold; 0.5 if only the end point."""
    c = score_counts(df, group_cols, label, score)
    cand = c.select(*group_cols, "threshold",
                    (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("precision"),
                    _safe_div(F.col("pos_cum"), F.col("P")).alias("recall"))
    end = c.select(*group_cols).distinct().select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    cand = cand.unionByName(end).withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPS)))
    # end point sorts after every real threshold among equal F1 values
    tiebreak = F.when(F.col("threshold").isNull(), F.lit(float("-inf"))).otherwise(-F.col("threshold"))
    best = cand.groupBy(*group_cols).agg(F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                                                  F.struct(F.col("f1"), tiebreak)).alias("b"))
    return best.select(*group_cols, F.coalesce(F.col("b.threshold"), F.lit(default_threshold)).alias("threshold"),
                       F.col("b.f1").alias("f1"), F.col("b.precision").alias("precision"),
                       F.col("b.recall").alias("recall"))
