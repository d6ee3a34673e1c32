"""Democracy models on the governance table: labels and features, a
stand-in classifier's metrics, normalisation, collinearity screening and a
logistic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import DEMOCRACY_LEVELS
from strata.operators import metrics as M
from strata.operators.features import correlation_filter_plan, fit_scaler, pairwise_correlations
from strata.operators.logistic import fit_logistic
from strata.operators.profile import variance_inflation as vif_table
from strata.operators.splits import hash_split, modulo_split
from strata.sources.governance import RANKS, governance_rows

EVENT = DEMOCRACY_LEVELS[0]
KNN_SEED = 1561
VIF_PREDICTORS = ["stability", "goveff", "ruleoflaw", "hdi21", "efidx"]
FILTER_CANDIDATES = ["stability", "goveff", "ruleoflaw", "pop21", "literacy", "hdi21", "gdpgrowth", "gini", "efidx"]


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class democracy label per unit (NULL regime stays NULL)."""
    return governance_rows(spark, data_dir).select("unit_id", "label")


def log10_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 of income per head; NULL for missing or non-positive income."""
    return governance_rows(spark, data_dir).select("unit_id", "logpcgdp")


def _stand_in(spark, data_dir) -> DataFrame:
    """Rows scored by the stand-in rule 'Democracy if goveff >= 50'."""
    rows = governance_rows(spark, data_dir).filter(F.col("label").isNotNull() & F.col("goveff").isNotNull())
    pred = F.when(F.col("goveff") >= 50, F.lit("Democracy")).otherwise(F.lit("Other"))
    return rows.select("unit_id", F.col("label").alias("truth"), pred.alias("prediction"), "goveff")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and Cohen's kappa of the stand-in classifier."""
    cells = M.confusion_cells(_stand_in(spark, data_dir), "prediction", "truth", EVENT)
    return M.classification_summary(cells, ["accuracy", "kap"]).select("metric", "estimate", F.col("n").cast("long"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction x truth counts of the stand-in classifier, zero cells included."""
    return M.confusion_matrix(_stand_in(spark, data_dir), "prediction", "truth", DEMOCRACY_LEVELS)


SUMMARY_METRICS = ["accuracy", "kap", "sens", "spec", "ppv", "npv", "mcc", "j_index", "bal_accuracy",
                   "detection_prevalence", "precision", "recall", "f_meas"]


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class summary statistics of the stand-in classifier (Democracy the event)."""
    cells = M.confusion_cells(_stand_in(spark, data_dir), "prediction", "truth", EVENT)
    return M.classification_summary(cells, SUMMARY_METRICS).select("metric", "estimate")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of goveff as a score for Democracy."""
    return M.roc_auc(_stand_in(spark, data_dir), "goveff", "truth", EVENT)


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of the five governance predictors over complete rows."""
    rows = governance_rows(spark, data_dir)
    cond = F.lit(True)
    for c in VIF_PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    return vif_table(rows.filter(cond), VIF_PREDICTORS)


def split_stratified_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """75/25 split within each democracy label (seed 1561)."""
    rows = governance_rows(spark, data_dir).filter(F.col("label").isNotNull())
    return hash_split(rows, KNN_SEED, "unit_id", 0.75, ["label"]).select("unit_id", "label", "is_train")


def _modulo_rows(spark, data_dir, seed=KNN_SEED) -> DataFrame:
    return modulo_split(governance_rows(spark, data_dir), seed, "unit_id", 4, [0])


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ranks standardised with training means and sample sds."""
    rows = _modulo_rows(spark, data_dir)
    scaler = fit_scaler(rows.filter("is_train"), RANKS)
    return rows.select("unit_id", "is_train", *[scaler.expr(c).alias(c) for c in RANKS])


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidate predictors survive removal of highly correlated ones."""
    rows = _modulo_rows(spark, data_dir).filter("is_train")
    corr = pairwise_correlations(rows, FILTER_CANDIDATES)
    keep, max_r = correlation_filter_plan(corr, FILTER_CANDIDATES, 0.9)
    return spark.createDataFrame(
        list(zip(FILTER_CANDIDATES, keep, max_r)), "predictor string, kept boolean, max_abs_r double"
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of P(Other) on the three raw ranks over training units."""
    rows = modulo_split(governance_rows(spark, data_dir), 10, "unit_id", 4, [0])
    cond = F.col("label").isNotNull()
    for c in RANKS:
        cond = cond & F.col(c).isNotNull()
    train = rows.filter(cond & F.col("is_train")).select(
        *RANKS, (F.col("label") == "Other").cast("double").alias("y")
    ).persist()
    fit = fit_logistic(train, "y", RANKS)
    train.unpersist()
    return fit.coefficient_table(spark)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABELLED_UNITS = """
WITH g AS (
  SELECT unit_id, regime,
    CASE WHEN regime IN ('Full Democracy', 'Flawed Democracy') THEN 'Democracy'
         WHEN regime IS NOT NULL THEN 'Other' END AS label,
    CASE WHEN isnan(goveff) OR lower(goveff::VARCHAR) LIKE '%nan%' THEN NULL ELSE goveff END AS goveff,
    CASE WHEN isnan(stability) OR lower(stability::VARCHAR) LIKE '%nan%' THEN NULL ELSE stability END AS stability,
    CASE WHEN isnan(ruleoflaw) OR lower(ruleoflaw::VARCHAR) LIKE '%nan%' THEN NULL ELSE ruleoflaw END AS ruleoflaw,
    CASE WHEN isnan(gdppercap) OR lower(gdppercap::VARCHAR) LIKE '%nan%' THEN NULL ELSE gdppercap END AS gdppercap
  FROM governance
), s AS (
  SELECT unit_id, label AS truth, CASE WHEN goveff >= 50 THEN 'Democracy' ELSE 'Other' END AS prediction, goveff
  FROM g WHERE label IS NOT NULL AND goveff IS NOT NULL
), cells AS (
  SELECT count(*) FILTER (WHERE prediction = 'Democracy' AND truth = 'Democracy')::DOUBLE AS tp,
         count(*) FILTER (WHERE prediction = 'Democracy' AND truth = 'Other')::DOUBLE AS fp,
         count(*) FILTER (WHERE prediction = 'Other' AND truth = 'Democracy')::DOUBLE AS fn,
         count(*) FILTER (WHERE prediction = 'Other' AND truth = 'Other')::DOUBLE AS tn,
         count(*) AS n FROM s
)
"""

DEMOCRACY_LABEL_SQL = _LABELLED_UNITS + "SELECT unit_id, label FROM g"

INCOME_LOG10_SQL = _LABELLED_UNITS + "SELECT unit_id, CASE WHEN gdppercap > 0 THEN log10(gdppercap) END AS logpcgdp FROM g"

STAND_IN_CONFUSION_SQL = _LABELLED_UNITS + """
SELECT p.l AS prediction, t.l AS truth, count(s.unit_id) AS n
FROM (VALUES ('Democracy'), ('Other')) p(l) CROSS JOIN (VALUES ('Democracy'), ('Other')) t(l)
LEFT JOIN s ON s.prediction = p.l AND s.truth = t.l GROUP BY p.l, t.l
"""

STAND_IN_ACCURACY_KAPPA_SQL = _LABELLED_UNITS + """
, m AS (SELECT (tp + tn) / n AS acc,
    ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n) AS pe, n FROM cells)
SELECT * FROM (VALUES ('accuracy'), ('kap')) v(metric),
LATERAL (SELECT CASE WHEN v.metric = 'accuracy' THEN acc ELSE (acc - pe) / (1 - pe) END AS estimate, n FROM m)
"""

STAND_IN_SUMMARY_SQL = _LABELLED_UNITS + """
, m AS (SELECT tp, fp, fn, tn, tp + fp + fn + tn AS n,
    tp / nullif(tp + fn, 0) AS sens, tn / nullif(tn + fp, 0) AS spec,
    tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv FROM cells)
, r AS (SELECT (tp + tn) / n AS accuracy,
    ((tp + tn) / n - ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n))
      / (1 - ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n)) AS kap,
    sens, spec, ppv, npv,
    (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
    sens + spec - 1 AS j_index, (sens + spec) / 2 AS bal_accuracy, (tp + fp) / n AS detection_prevalence,
    ppv AS precision, sens AS recall, 2 * ppv * sens / nullif(ppv + sens, 0) AS f_meas FROM m)
UNPIVOT r ON COLUMNS(*) INTO NAME metric VALUE estimate
"""

GOVEFF_AUC_SQL = _LABELLED_UNITS + """
, pos AS (SELECT goveff FROM s WHERE truth = 'Democracy'), neg AS (SELECT goveff FROM s WHERE truth = 'Other')
SELECT (SELECT sum(CASE WHEN p.goveff > q.goveff THEN 1.0 WHEN p.goveff = q.goveff THEN 0.5 ELSE 0 END)
        FROM pos p, neg q) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS auc,
  (SELECT count(*) FROM pos) AS n_event, (SELECT count(*) FROM neg) AS n_other
"""

LABEL_STRATIFIED_SPLIT_SQL = _LABELLED_UNITS + """
, l AS (SELECT unit_id, label, ('0x' || substr(md5(concat_ws(':', '1561', unit_id)), 1, 13))::BIGINT AS h
        FROM g WHERE label IS NOT NULL)
SELECT unit_id, label, row_number() OVER (PARTITION BY label ORDER BY h, unit_id)
  <= floor(0.75 * count(*) OVER (PARTITION BY label)) AS is_train FROM l
"""

RANK_STANDARDISATION_SQL = _LABELLED_UNITS + """
, t AS (SELECT *, ('0x' || substr(md5(concat_ws(':', '1561', unit_id)), 1, 13))::BIGINT % 4 <> 0 AS is_train FROM g)
, m AS (SELECT avg(stability) AS ms, stddev_samp(stability) AS ss, avg(goveff) AS mg, stddev_samp(goveff) AS sg,
        avg(ruleoflaw) AS mr, stddev_samp(ruleoflaw) AS sr FROM t WHERE is_train)
SELECT unit_id, is_train, (stability - ms) / ss AS stability, (goveff - mg) / sg AS goveff,
  (ruleoflaw - mr) / sr AS ruleoflaw FROM t, m
"""
