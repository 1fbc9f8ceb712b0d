"""Profiling and evaluation aggregates: exact quantiles without single-task
groups, pairwise correlations in one pass, histograms, cross-tab margins,
ROC, gains and confusion-based reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.common import global_row_number


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Long form ``(ids..., name, value)`` of the given columns, cast to double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                    method: str = "linear", buckets: int = 32) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` over non-null values.

    ``method='linear'`` interpolates between order statistics at position
    ``p * (n - 1)``; ``'lower'`` takes the order statistic at ``floor(p * (n - 1))``.
    No group is ever held by one task: values are cut into value ranges per
    group (from approximate cut points), ranges are counted, and only the
    ranges holding a wanted position are ranked.  Returns one row per group
    with columns ``q0, q1, ...`` in the order of ``probs``.
    """
    v = long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(group, F.col(value).cast("double").alias("v"))
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = v.groupBy(group).agg(F.percentile_approx("v", cut_probs, 10000).alias("cuts"),
                                F.count(F.lit(1)).alias("n"))
    vb = (v.join(F.broadcast(cuts), group)
          .withColumn("b", F.size(F.array_distinct(F.filter("cuts", lambda c: c < F.col("v"))))))
    counts = vb.groupBy(group, "b").agg(F.count(F.lit(1)).alias("bn"))
    w = Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("start", F.coalesce(F.sum("bn").over(w), F.lit(0))) \
        .withColumn("end", F.col("start") + F.col("bn"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos).cast("long")
        wanted.append(cuts.select(group, "n", F.lit(i).alias("qi"), lo.alias("pos"), (pos - lo).alias("frac")))
        if method == "linear":
            wanted.append(cuts.select(group, "n", F.lit(i).alias("qi"), F.least(lo + 1, F.col("n") - 1).alias("pos"),
                                      F.lit(None).cast("double").alias("frac")))
    want = wanted[0]
    for x in wanted[1:]:
        want = want.unionByName(x)
    need = want.join(offsets, (want[group] == offsets[group]) & (want.pos >= offsets.start) & (want.pos < offsets.end)) \
        .select(want[group].alias(group), "qi", "pos", "frac", "b", "start")
    need_b = need.select(group, "b").distinct()
    ranked = (vb.join(F.broadcast(need_b), [group, "b"], "left_semi")
              .withColumn("r", F.row_number().over(Window.partitionBy(group, "b").orderBy("v")) - 1))
    picked = need.join(ranked.select(group, "b", "r", "v"), [group, "b"]) \
        .where(F.col("r") == F.col("pos") - F.col("start"))
    if method == "linear":
        lo_v = picked.where(F.col("frac").isNotNull()).select(group, "qi", "frac", F.col("v").alias("lo_v"))
        hi_v = picked.where(F.col("frac").isNull()).select(group, "qi", F.col("v").alias("hi_v"))
        vals = lo_v.join(hi_v, [group, "qi"]).select(
            group, "qi", (F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))).alias("q"))
    else:
        vals = picked.select(group, "qi", F.col("v").alias("q"))
    out = vals.groupBy(group).pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return out.select(group, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def describe_columns(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per column."""
    long = unpivot(df, [id_col], cols)
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "feature", "value", [0.25, 0.5, 0.75])
    return basic.join(qs, "feature", "left").select(
        "feature", "count", "nulls", "mean", "stddev", "min", F.col("q0").alias("q1"),
        F.col("q1").alias("median"), F.col("q2").alias("q3"), "max")


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of columns, over rows
    where both are non-null, computed in one aggregation pass.  Zero variance
    gives null."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        # corr() divides by zero under ANSI mode for a constant column, so r is
        # the population covariance over the product of deviations, guarded.
        aggs += [F.count(x).alias(f"n{k}"), F.covar_pop(x, y).alias(f"c{k}"),
                 F.stddev_pop(x).alias(f"sx{k}"), F.stddev_pop(y).alias(f"sy{k}")]
    row = df.agg(*aggs)
    parts = []
    for k, (a, b) in enumerate(pairs):
        sx, sy = F.col(f"sx{k}"), F.col(f"sy{k}")
        r = F.when((sx > 0) & (sy > 0), F.try_divide(F.col(f"c{k}"), sx * sy))
        parts.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{k}").alias("n"), r.alias("r")))
        parts.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"n{k}").alias("n"), r.alias("r")))
    return row.select(F.inline(F.array(*parts))).select("a", "b", F.col("n").cast("long"), F.col("r").cast("double"))


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: str | None = None) -> DataFrame:
    """Counts per equal-width bin between the overall min and max of ``value``;
    bin ``b`` covers ``[lo, hi)`` and the last bin includes the maximum."""
    v = df.where(F.col(value).isNotNull()).withColumn("__v", F.col(value).cast("double"))
    rng = v.agg(F.min("__v").alias("mn"), F.max("__v").alias("mx"))
    width = (F.col("mx") - F.col("mn")) / F.lit(float(bins))

    def edge(b: Column) -> Column:
        return F.col("mn") + b.cast("double") * width

    raw = F.when(width > 0, F.floor((F.col("__v") - F.col("mn")) / width)).otherwise(F.lit(0))
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    keyed = v.withColumn("__k", F.lit(1)).join(F.broadcast(rng.withColumn("__k", F.lit(1))), "__k")
    keyed = keyed.withColumn("b0", b0)
    fix = (F.when((F.col("__v") < edge(F.col("b0"))) & (F.col("b0") > 0), F.col("b0") - 1)
           .when((F.col("b0") < bins - 1) & (F.col("__v") >= edge(F.col("b0") + 1)), F.col("b0") + 1)
           .otherwise(F.col("b0")))
    keyed = keyed.withColumn("bin", fix.cast("int"))
    keys = ([by] if by else []) + ["bin"]
    out = keyed.groupBy(*keys, "mn", "mx").agg(F.count(F.lit(1)).alias("count"))
    w2 = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    return out.select(*keys, (F.col("mn") + F.col("bin") * w2).alias("lo"),
                      (F.col("mn") + (F.col("bin") + 1) * w2).alias("hi"), "count")


def crosstab_margins(df: DataFrame, row: str, col: str) -> DataFrame:
    """Two-way counts with row, column and grand totals (``is_total`` marks margins)."""
    out = df.cube(row, col).agg(F.count(F.lit(1)).alias("count"), F.grouping_id(row, col).alias("g"))
    return out.select(row, col, (F.col("g") > 0).alias("is_total"), "count")


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct score (predict positive when score >= t), a
    start point (0, 0) with null threshold, and the trapezoid AUC on every row."""
    per = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) != 1).cast("long")).alias("neg"))
    per = global_row_number(per, [F.col("threshold").desc()], -F.col("threshold"), name="k")
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    # One row per distinct score: the ordered pass runs over the score domain.
    cum = per.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    pts = cum.withColumn("__k", F.lit(1)).join(F.broadcast(tot.withColumn("__k", F.lit(1))), "__k").select(
        "threshold", "k", F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"))
    start = pts.sparkSession.createDataFrame([(None, 0, 0.0, 0.0)], "threshold double, k long, tpr double, fpr double")
    allp = pts.unionByName(start)
    wo = Window.orderBy("fpr", "tpr", "k")
    area = (allp.withColumn("pf", F.lag("fpr").over(wo)).withColumn("pt", F.lag("tpr").over(wo))
            .select(F.sum(F.coalesce((F.col("fpr") - F.col("pf")) * (F.col("tpr") + F.col("pt")) / 2, F.lit(0.0)))
                    .alias("auc")))
    return allp.withColumn("__k", F.lit(1)).join(F.broadcast(area.withColumn("__k", F.lit(1))), "__k").select(
        "threshold", "tpr", "fpr", "auc")


def grouped_auc(df: DataFrame, group: str, score: str, label: str, ranges: int = 64) -> DataFrame:
    """(group, auc): area under the ROC curve of each group's scores, ties
    counting half; null where a group holds one class only.

    Rows of equal score are counted first.  A group's scores are then cut into
    ``ranges`` ranges that are summed up side by side and shifted by the totals
    of the ranges below, so neither a tie nor a group stands in one task."""
    per = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(group, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) != 1).cast("long")).alias("neg"))
    cuts = per.groupBy(group).agg(F.percentile_approx(score, [i / ranges for i in range(1, ranges)]).alias("cuts"))
    keyed = per.join(cuts, group).withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col(score)))).drop("cuts")
    below = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy(group, "range").agg(F.sum("neg").alias("n")).select(
        group, "range", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"))
    inside = Window.partitionBy(group, "range").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    ranked = keyed.withColumn("upto", F.sum("neg").over(inside)).join(totals, [group, "range"])
    wins = F.sum(F.col("pos") * (F.col("below") + F.col("upto") - F.col("neg") / 2))
    return ranked.groupBy(group).agg(F.try_divide(wins, F.sum("pos") * F.sum("neg").cast("double")).alias("auc"))


def binary_report(df: DataFrame, label: str, prediction: str, by: str | None = None,
                  all_name: str = "ALL") -> DataFrame:
    """Confusion counts, accuracy, per-class precision/recall/F1 and Matthews
    correlation per group and overall; zero denominators give null."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"), F.sum(((y != 1) & (p == 1)).cast("long")).alias("fp"),
            F.sum(((y != 1) & (p != 1)).cast("long")).alias("tn"), F.sum(((y == 1) & (p != 1)).cast("long")).alias("fn")]
    if by:
        grouped = df.rollup(by).agg(*aggs, F.grouping(by).alias("g"))
        grouped = grouped.withColumn(by, F.when(F.col("g") == 1, F.lit(all_name)).otherwise(F.col(by))).drop("g")
    else:
        grouped = df.agg(*aggs)
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    div = F.try_divide
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)

    def f1(p_: Column, r_: Column) -> Column:
        return F.when((p_ + r_) > 0, 2 * p_ * r_ / (p_ + r_))

    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    cols = ([by] if by else []) + ["tp", "fp", "tn", "fn"]
    return grouped.select(*cols, div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                          p1.alias("precision_1"), r1.alias("recall_1"), f1(p1, r1).alias("f1_1"),
                          p0.alias("precision_0"), r0.alias("recall_0"), f1(p0, r0).alias("f1_0"),
                          F.when(den > 0, (tp * tn - fp * fn) / den).alias("mcc"))


def multiclass_report(df: DataFrame, actual: str, predicted: str, labels: Sequence[str]) -> DataFrame:
    """Every (actual, predicted) pair over ``labels`` with its count (zeros
    included), the actual class's precision, recall, F1 and support, and the
    overall accuracy."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], f"{actual} string, {predicted} string")
    counts = df.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    cm = grid.join(counts, [actual, predicted], "left").fillna(0, ["count"])
    support = cm.groupBy(actual).agg(F.sum("count").alias("support"))
    predicted_n = cm.groupBy(F.col(predicted).alias(actual)).agg(F.sum("count").alias("pred_n"))
    correct = cm.where(F.col(actual) == F.col(predicted)).select(actual, F.col("count").alias("tp"))
    per = support.join(predicted_n, actual).join(correct, actual)
    per = per.select(actual, "support", F.try_divide(F.col("tp").cast("double"), F.col("pred_n")).alias("precision"),
                     F.try_divide(F.col("tp").cast("double"), F.col("support")).alias("recall"), "tp")
    per = per.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    acc = per.agg(F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"))
    out = cm.join(per, actual).withColumn("__k", F.lit(1)).join(F.broadcast(acc.withColumn("__k", F.lit(1))), "__k")
    return out.select(actual, predicted, F.col("count").cast("long"), "precision", "recall", "f1",
                      F.col("support").cast("long"), "accuracy")
