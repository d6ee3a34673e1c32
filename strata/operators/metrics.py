"""Evaluation metrics as aggregates: regression (rmse, rsq, mae), class
metrics (accuracy, kappa, confusion cells and their summary) and ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.rank import running_sums


def long_format(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                name_col: str = "metric", value_col: str = "estimate") -> DataFrame:
    """Unpivot ``value_cols`` into (name, value) rows, in the given order."""
    structs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in value_cols]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL (never an
    error) when either side is constant or there are no such rows."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(den > 0, F.try_divide(F.covar_pop(x, y), den))


def regression_aggregates(truth: str, estimate: str) -> list[Column]:
    """rmse, rsq (squared Pearson correlation, NULL when either side is
    constant or fewer than two rows) and mae, plus the row count n."""
    y, p = F.col(truth).cast("double"), F.col(estimate).cast("double")
    e = y - p
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(y) > 0) & (F.var_pop(p) > 0)
    return [
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(ok, F.pow(safe_corr(y, p), 2)).alias("rsq"),
        F.avg(F.abs(e)).alias("mae"),
        F.count(F.lit(1)).alias("n"),
    ]


def regression_metrics(df: DataFrame, truth: str, estimate: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, metric) with columns metric, estimate, n."""
    agg = df.groupBy(*group_cols).agg(*regression_aggregates(truth, estimate))
    return long_format(agg, [*group_cols, "n"], ["rmse", "rsq", "mae"]).select(
        *group_cols, "metric", "estimate", "n"
    )


def confusion_cells(df: DataFrame, prediction: str, truth: str, event: str,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn and n per group for a two-class problem."""
    pe = F.col(prediction) == F.lit(event)
    te = F.col(truth) == F.lit(event)
    return df.groupBy(*group_cols).agg(
        F.count_if(pe & te).alias("tp"),
        F.count_if(pe & ~te).alias("fp"),
        F.count_if(~pe & te).alias("fn"),
        F.count_if(~pe & ~te).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def class_metric_columns() -> dict[str, Column]:
    """Two-class summary statistics from double columns tp, fp, fn, tn, n."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    acc = _div(tp + tn, n)
    pe = _div((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    kap = F.when(pe != 1, (acc - pe) / (F.lit(1.0) - pe))
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    ppv = _div(tp, tp + fp)
    npv = _div(tn, tn + fn)
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = _div(tp * tn - fp * fn, mcc_den)
    f1 = F.when((ppv + sens) != 0, 2 * ppv * sens / (ppv + sens))
    return {
        "accuracy": acc, "kap": kap, "sens": sens, "spec": spec, "ppv": ppv, "npv": npv,
        "mcc": mcc, "j_index": sens + spec - 1, "bal_accuracy": (sens + spec) / 2,
        "detection_prevalence": _div(tp + fp, n), "precision": ppv, "recall": sens, "f_meas": f1,
    }


def classification_summary(cells: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Selected class metrics in long form (group..., metric, estimate, n)."""
    cols = class_metric_columns()
    wide = cells.select(*group_cols, "n", *[cols[m].alias(m) for m in names])
    return long_format(wide, [*group_cols, "n"], list(names))


def confusion_matrix(df: DataFrame, prediction: str, truth: str, levels: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts per (prediction, truth) over all level pairs, zero cells included.
    The level grid (levels squared) is built from the cell counts in one
    aggregate, so no join to a separate grid table is needed."""
    aggs = []
    names = []
    for p in levels:
        for t in levels:
            name = f"_{len(names)}"
            names.append((p, t, name))
            aggs.append(F.count_if((F.col(prediction) == p) & (F.col(truth) == t)).alias(name))
    wide = df.groupBy(*group_cols).agg(*aggs)
    structs = [F.struct(F.lit(p).alias("prediction"), F.lit(t).alias("truth"), F.col(nm).cast("long").alias("n"))
               for p, t, nm in names]
    return wide.select(*group_cols, F.inline(F.array(*structs)))


def roc_auc(df: DataFrame, score: str, truth: str, event: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve with ties counting one half.

    Rows are reduced to counts per distinct score, then each score's positives
    are paired with the negatives ranked below it by a distributed running sum
    over the reduced table. Returns auc, n_event, n_other.
    """
    g = list(group_cols)
    pos = (F.col(truth) == F.lit(event)).cast("long")
    per = df.filter(F.col(score).isNotNull() & F.col(truth).isNotNull()).groupBy(*g, score).agg(
        F.sum(pos).alias("_p"), F.sum(F.lit(1) - pos).alias("_q")
    )
    per = running_sums(per, score, ["_q"], g, inclusive=False).withColumnRenamed("cum__q", "_below")
    agg = per.groupBy(*g).agg(
        F.sum(F.col("_p") * (F.col("_below") + F.col("_q") / 2.0)).alias("_num"),
        F.sum("_p").alias("n_event"),
        F.sum("_q").alias("n_other"),
    )
    auc = F.when((F.col("n_event") > 0) & (F.col("n_other") > 0),
                 F.col("_num") / (F.col("n_event").cast("double") * F.col("n_other")))
    return agg.select(*g, auc.alias("auc"), F.col("n_event").cast("long"), F.col("n_other").cast("long"))
