"""Training, comparison and the scoring bundle.

Features are the numeric application columns (key and label excepted).
Preprocessing is always fitted on the fitting rows only and applied to
every table through the same fitted parameters; scores leave each model as a
long table (key, model, score, label, amount) so evaluation compares all
models in one pass.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credit_engine.functions.columns import col
from credit_engine.operators import evaluation as ev
from credit_engine.operators import models as md
from credit_engine.operators import sampling as sp
from credit_engine.operators.ordering import hash_positions
from credit_engine.operators.preprocess import fit_medians, fit_scaler, impute, medians_dict, scale
from credit_engine.operators.profile import numeric_features
from credit_engine.sources import tables as tb
from credit_engine.sources.storage import checkpoint_root, files_stamp, new_run_folder, read_if_written, write_table

KEY, LABEL = tb.CLIENT_KEY, tb.LABEL
SEED = 42


def split_train(spark: SparkSession, folder: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, list[str]]:
    """Stratified 80/20 split of the training applicants: (fitting rows, holdout rows, features).

    The split is stored, so that the many jobs on its parts don't plan and rank it again."""
    train = tb.read_table(spark, folder, tb.APPLICATION_TRAIN)
    feats = numeric_features(train)
    parts = write_table(sp.stratified_split(train, KEY, LABEL, 0.2, seed), new_run_folder(spark, "split_train"), "parts")
    fit = parts.where(F.col("part") == "fit").drop("part")
    hold = parts.where(F.col("part") == "holdout").drop("part")
    return fit, hold, feats


def imputed(fit: DataFrame, others: Sequence[DataFrame], feats: list[str]) -> tuple[list[str], DataFrame, list[DataFrame]]:
    """Fit medians on ``fit`` and fill every table; all-null features are dropped."""
    m = medians_dict(fit_medians(fit, feats))
    kept = [f for f in feats if f in m]
    drop = [f for f in feats if f not in m]
    return kept, impute(fit, m, drop), [impute(o, m, drop) for o in others]


def folds(df: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Stratified fold number 0..k-1 per row, from seeded hash positions within each class."""
    return hash_positions(df, KEY, seed, partition=[LABEL], name="__pos").withColumn(
        "fold", ((F.col("__pos") - 1) % k).cast("int")
    ).drop("__pos")


def train_boosted(spark: SparkSession, folder: str, weighted: bool = False) -> DataFrame:
    """Boosted trees (rate 0.1, depth 4, 200 trees) on the fitting rows; holdout scores
    from the saved and reloaded model."""
    fit, hold, feats = split_train(spark, folder)
    kept, fit_i, (hold_i,) = imputed(fit, [hold], feats)
    weight = None
    if weighted:
        w = sp.class_weights(fit, LABEL).select(LABEL, "ratio_weight")
        fit_i = fit_i.join(F.broadcast(w), LABEL)
        weight = "ratio_weight"
    model = md.boosted_trees(kept, LABEL, weight).fit(md.training_frame(fit_i))
    run = new_run_folder(spark, "train_boosted")
    model.write().overwrite().save(f"{run}/model")
    reloaded = PipelineModel.load(f"{run}/model")
    return md.positive_score(reloaded, hold_i, [KEY, LABEL])


def _scaled(fit_i: DataFrame, others: Sequence[DataFrame], kept: list[str]):
    params = {r["feature"]: (r["mean"], r["scale"]) for r in fit_scaler(fit_i, kept).collect()}
    return scale(fit_i, params), [scale(o, params) for o in others]


def _cv_log_loss(df: DataFrame, fit_fn, k: int = 5) -> float:
    """Mean held-out log-loss over the k folds that ``df`` is marked with (fits run concurrently)."""

    def one(i):
        tr = df.where(F.col("fold") != i)
        te = df.where(F.col("fold") == i)
        s = fit_fn(tr)(te, [KEY, LABEL])
        r = ev.log_loss(s.select(F.lit("m").alias("model"), "score", F.col(LABEL).alias("label"))).first()
        return r["log_loss"]

    res = md.fit_all({str(i): (lambda i=i: one(i)) for i in range(k)})
    return sum(res.values()) / k


def train_logistic(spark: SparkSession, folder: str, grid=(0.001, 0.01, 0.1, 1.0)) -> DataFrame:
    """Imputed, scaled, ridge logistic regression; C by 5-fold cross-validated log-loss."""
    fit, hold, feats = split_train(spark, folder)
    kept, fit_i, (hold_i,) = imputed(fit, [hold], feats)
    fit_s, (hold_s,) = _scaled(fit_i, [hold_i], kept)

    def fitter(C):
        def fit_fn(tr):
            m = md.logistic(kept, tr.count(), C, LABEL).fit(tr)
            return lambda te, keep: md.positive_score(m, te, keep)
        return fit_fn

    rows = write_table(folds(fit_s.select(KEY, LABEL, *[col(f) for f in kept])), new_run_folder(spark, "train_logistic"), "folds")
    losses = {C: _cv_log_loss(rows, fitter(C)) for C in grid}
    best = min(grid, key=lambda C: (losses[C], C))
    scores = fitter(best)(rows)(hold_s, [KEY, LABEL])
    return scores.select(KEY, LABEL, "score", F.lit(float(best)).alias("C"))


def train_svm(spark: SparkSession, folder: str, grid=(0.1, 1.0, 10.0)) -> DataFrame:
    """Radial-kernel SVM with Platt probabilities on undersampled fitting rows.

    The kernel's feature map is computed once per row and stored; all fits read
    it.  Margins of held-out folds fit the probabilities and choose C by log-loss."""
    fit, hold, feats = split_train(spark, folder)
    fit = sp.undersample(fit, KEY, LABEL, SEED)
    kept, fit_i, (hold_i,) = imputed(fit, [hold], feats)
    fit_s, (hold_s,) = _scaled(fit_i, [hold_i], kept)
    out = new_run_folder(spark, "train_svm")
    kernel = md.FourierFeatures(len(kept), gamma=1.0 / max(len(kept), 1))
    mapped = write_table(folds(kernel.mapped(fit_s, kept, [KEY, LABEL])), out, "fit")
    mapped_hold = write_table(kernel.mapped(hold_s, kept, [KEY, LABEL]), out, "holdout")

    def held_out_margins(C: float, fold: int) -> DataFrame:
        return md.fit_svm(mapped.where(F.col("fold") != fold), C, LABEL)(mapped.where(F.col("fold") == fold), [KEY, LABEL])

    parts = md.fit_all({(C, fold): (lambda C=C, fold=fold: held_out_margins(C, fold)) for C in grid for fold in range(5)}, workers=8)
    pooled = {C: write_table(reduce(DataFrame.unionByName, [parts[C, fold] for fold in range(5)]), out, f"margins-{C}") for C in grid}
    platt = md.fit_all({C: (lambda C=C: md.platt_scaling(pooled[C], LABEL)) for C in grid})
    losses = {}
    for C in grid:
        scored = md.positive_score(platt[C], pooled[C], [LABEL])
        losses[C] = ev.log_loss(scored.select(F.lit("m").alias("model"), "score", F.col(LABEL).alias("label"))).first()["log_loss"]
    best = min(grid, key=lambda C: (losses[C], C))
    margins = md.fit_svm(mapped, best, LABEL)(mapped_hold, [KEY, LABEL])
    return md.positive_score(platt[best], margins, [KEY, LABEL]).withColumn("C", F.lit(float(best)))


# ---- the scoring bundle ------------------------------------------------------------


#: Features that new applicants supply beside the numeric ones, and how they follow from an application.
FEMALE_FLAG = "CODE_GENDER_F"
HIGHER_EDUCATION_FLAG = "NAME_EDUCATION_TYPE_Higher education"
REQUEST_FLAGS = {FEMALE_FLAG: ("CODE_GENDER", "F"), HIGHER_EDUCATION_FLAG: ("NAME_EDUCATION_TYPE", "Higher education")}


def with_request_flags(applications: DataFrame) -> DataFrame:
    """Add the 0/1 features for gender and education."""
    flags = {name: F.coalesce((col(source) == value).cast("double"), F.lit(0.0)) for name, (source, value) in REQUEST_FLAGS.items()}
    return applications.select("*", *[flag.alias(name) for name, flag in flags.items()])


def build_bundle(
    spark: SparkSession, folder: str, path: str, top: int = 50, threshold: float = 0.384, trees: int = 200, for_requests: bool = False
) -> DataFrame:
    """Fit medians and weighted boosted trees on all labelled rows, keep the ``top`` most
    important features, refit on them, and save everything a scorer needs under ``path``:
    the model, the medians, the feature list and threshold, 30,000 train and 1,000 test
    sample rows, and the data dictionary.  Returns the kept-feature table.

    With ``for_requests`` the features for gender and education join the kept ones."""
    train, test = (with_request_flags(df) if for_requests else df for df in tb.applicants(spark, folder))
    always = list(REQUEST_FLAGS) if for_requests else []
    feats = numeric_features(train)
    medians = fit_medians(train, feats)
    med = medians_dict(medians)
    kept = [f for f in feats if f in med]
    filled = impute(train, med, [f for f in feats if f not in med])
    w = sp.class_weights(train, LABEL).select(LABEL, "ratio_weight")
    weighted = md.training_frame(filled.join(F.broadcast(w), LABEL))
    grow = lambda features: md.boosted_trees(features, LABEL, "ratio_weight", trees=trees).fit(weighted)
    ranked = lambda model, features: sorted(md.importances(model, features), key=lambda t: (-t[1], t[0]))
    if len(kept) > top + len(always):
        choice = [f for f in kept if f not in always]
        kept = [f for f, _ in ranked(grow(choice), choice)[:top]] + always
    final = grow(kept)
    chosen = ranked(final, kept)
    names = [f for f, _ in chosen]
    final.write().overwrite().save(f"{path}/model")
    table = spark.createDataFrame(
        [(f, i + 1, float(v), float(med[f]) if f in med else None) for i, (f, v) in enumerate(chosen)],
        "feature string, rank int, importance double, median double",
    )
    write_table(table, path, "features")
    write_table(medians, path, "medians")
    sample_train = sp.sample_n(train, KEY, 30000, SEED)
    sample_test = sp.sample_n(test, KEY, 1000, SEED)
    write_table(sample_train, path, "sample_train")
    write_table(sample_test, path, "sample_test")
    write_table(tb.read_table(spark, folder, tb.COLUMNS_DESCRIPTION), path, "columns_description")
    settings = spark.createDataFrame([(json.dumps({"threshold": threshold, "features": names}),)], "settings string")
    write_table(settings.coalesce(1), path, "settings")
    return spark.read.parquet(f"{path}/features")


class Bundle:
    """A saved scoring bundle: model, medians, features and threshold."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.model = PipelineModel.load(f"{path}/model")
        self.medians = medians_dict(spark.read.parquet(f"{path}/medians"))
        s = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
        self.features: list[str] = s["features"]
        self.threshold: float = s["threshold"]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Fill missing features with the training medians and score."""
        ready = df.select(
            *[col(k) for k in keep],
            *[F.coalesce(col(f).cast("double"), F.lit(float(self.medians.get(f, 0.0)))).alias(f) for f in self.features],
        )
        return md.positive_score(self.model, ready, keep)


def bundle_for(spark: SparkSession, folder: str, for_requests: bool = False) -> str:
    """The bundle trained on this folder's tables as they are now.

    Its path follows from the files of these tables, so changed data gets a new
    bundle and a finished one is never changed.  Settings are written last and
    mark a bundle as finished."""
    stamp = files_stamp(spark, *[tb.table_path(folder, n) for n in (tb.APPLICATION_TRAIN, tb.APPLICATION_TEST, tb.COLUMNS_DESCRIPTION)])
    path = f"{checkpoint_root(spark)}/credit_engine/bundles/{stamp[:24]}{'-requests' * for_requests}"
    if read_if_written(spark, f"{path}/settings") is None:
        build_bundle(spark, folder, path, for_requests=for_requests)
    return path


def final_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The kept features of the bundle trained on this folder (built if absent)."""
    return spark.read.parquet(f"{bundle_for(spark, folder)}/features")


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Default probability of every test applicant from the saved bundle."""
    bundle = Bundle(spark, bundle_for(spark, folder))
    test = tb.read_table(spark, folder, tb.APPLICATION_TEST)
    return bundle.score(test, [KEY])


def explain_local(spark: SparkSession, folder: str, samples: int = 500, top: int = 6) -> DataFrame:
    """The six strongest local reasons behind each test applicant's score.

    Missing values are filled with the bundle's medians, as they are for scoring."""
    from credit_engine.operators.explain import explain_local as explain, quartile_edges

    bundle = Bundle(spark, bundle_for(spark, folder))
    train, test = tb.applicants(spark, folder)
    medians = {f: bundle.medians[f] for f in bundle.features}
    edges = quartile_edges(impute(train, medians), bundle.features)
    return explain(impute(test, medians), KEY, bundle.features, edges, bundle.score, samples, top, SEED)
