"""Recommender jobs: train the per-rule classifiers on the labeled profile corpus, test them, score
the columns of a table and suggest rules for it.

The corpus labels come from the label model (weak labels); abstentions count as negatives. Scoring, suggesting
and testing use the stored classifiers in ``rule_classifiers`` and train nothing.

The trained classifiers' parameters are the best of a search of ``N_TRIALS`` trials. A call searches for about
``SEARCH_SECONDS`` and stores its trials in a folder that belongs to the corpus, so jobs with the same output folder
share one search, and the next call goes on where the last one stopped.
"""

from __future__ import annotations

import random
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import labeling as LB
from tidemark.operators import profile as P
from tidemark.operators import recommender as R
from tidemark.operators import training as TR
from tidemark.operators.boosting import TreeParams
from tidemark.operators.stored_trees import score_with_leaves
from tidemark.plans.suggestions import suggested_rules
from tidemark.session import cut_lineage, output_root, run_folder
from tidemark.sources import read_table, write_table

N_TRIALS, SEARCH_SECONDS = 1000, 60
TRIAL = "trial int, loss double, " + ", ".join(f"{name} {'int' if kind is int else 'double'}" for name, (_, _, kind) in R.SEARCH_SPACE.items())


def corpus(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Profiles, binary targets, the table split, and labelled rows to learn from."""
    profiles = read_table(spark, folder, "column_profiles")
    km, db, cmap = (read_table(spark, folder, n) for n in ("kmeans_members", "dbscan_members", "cluster_rule_map"))
    votes = cut_lineage(LB.vote_matrix(LB.attach_clusters(profiles, km, db), LB.cluster_rule_lookup(km, db, cmap)))
    labels = cut_lineage(LB.weak_labels(votes, LB.fit_label_model(LB.vote_overlaps(votes))))
    targets = TR.binarize_labels(labels)
    rows = cut_lineage(R.labelled_profiles(profiles, targets, TR.sample_weights(labels)))
    return {"profiles": profiles, "targets": targets, "split": cut_lineage(TR.split_by_table(profiles)), "rows": rows}


def _side(rows: DataFrame, split: DataFrame, side: str) -> DataFrame:
    return rows.join(split.filter(F.col("split") == side), "table_name", "left_semi")


def split_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """A fifth of the profiled tables, rounded up, held out for testing; whole tables only."""
    return TR.split_by_table(read_table(spark, folder, "column_profiles"))


def _fit(spark: SparkSession, c: dict[str, DataFrame], params: TreeParams, name: str) -> str:
    """Fit the 13 classifiers to the training tables, unweighted, and save their leaves in a new folder."""
    path = run_folder(spark, name)
    write_table(R.fit_classifiers(R.examples(_side(c["rows"], c["split"], "train")), params), path)
    return path


def _saved(spark: SparkSession, path: str) -> DataFrame:
    """Per rule, how many trees and leaves were saved; a rule with a single label has no tree."""
    leaves = spark.read.schema(R.LEAVES).parquet(path)
    return leaves.groupBy("rule_type").agg(F.max("tree_no").alias("trees"), F.count("*").alias("leaves"), F.lit(path).alias("model_path"))


def train_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Default-setting classifiers per rule on the training tables; reports what was saved for each rule."""
    return _saved(spark, _fit(spark, corpus(spark, folder), TreeParams(), "baseline_model"))


def _examples(c: dict[str, DataFrame]):
    """The training rows, in five folds of whole tables."""
    train_tables = c["split"].filter(F.col("split") == "train")
    return R.examples(_side(c["rows"], c["split"], "train"), TR.stratified_folds(train_tables, TR.table_labels(c["targets"])))


def cross_validate(spark: SparkSession, folder: str, params: TreeParams | None = None) -> DataFrame:
    """Mean Hamming loss over five folds of weighted per-rule classifiers, one setting: by default the search's first."""
    (loss,) = R.cross_validate(_examples(corpus(spark, folder)), [params or R.sample_params(random.Random(42))])
    return spark.createDataFrame([(5, loss)], "folds int, mean_hamming_loss double")


def _stored_trials(spark: SparkSession, path: str, n_trials: int) -> DataFrame:
    """The first ``n_trials`` trials of a search, as far as they are stored."""
    try:
        trials = spark.read.schema(TRIAL).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        trials = spark.createDataFrame([], TRIAL)
    return trials.filter(F.col("trial") < n_trials).dropDuplicates(["trial"])  # two runs may have searched at once


def _search(spark: SparkSession, c: dict[str, DataFrame], n_trials: int, seconds: float | None) -> DataFrame:
    """The stored trials over this corpus, after searching on for those of the first ``n_trials`` that are missing."""
    row = F.xxhash64(*TR.KEYS, "metrics", "labels").cast("decimal(38, 0)")
    path = f"{output_root(spark)}/trials-{c['rows'].agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]}"
    done = {r.trial for r in _stored_trials(spark, path, n_trials).select("trial").collect()}  # a number per trial
    if len(done) < n_trials:
        own = f"{path}/{uuid.uuid4().hex[:12]}"
        for trials in R.tune(_examples(c), n_trials, seconds=seconds, done=done):
            write_table(spark.createDataFrame(trials, TRIAL).coalesce(1), own, "append")
    return _stored_trials(spark, path, n_trials)


def _best(trials: DataFrame) -> tuple[float, TreeParams]:
    """The lowest loss and its parameters; ties go to the earlier trial."""
    best = trials.orderBy(F.col("loss"), "trial").first()
    return best["loss"], TreeParams(**{k: best[k] for k in R.SEARCH_SPACE})


def tune_recommender(spark: SparkSession, folder: str, n_trials: int = N_TRIALS, seconds: float | None = SEARCH_SECONDS) -> DataFrame:
    """Seeded random search over the seven tree parameters; every trial is recorded. ``seconds=None`` runs all trials."""
    return _search(spark, corpus(spark, folder), n_trials, seconds)


def train_final(spark: SparkSession, folder: str, n_trials: int = N_TRIALS, seconds: float | None = SEARCH_SECONDS) -> DataFrame:
    """Refit the best parameters on all training tables, unweighted, and save the 13 classifiers for scoring."""
    c = corpus(spark, folder)
    return _saved(spark, _fit(spark, c, _best(_search(spark, c, n_trials, seconds))[1], "recommender"))


def _test_loss(c: dict[str, DataFrame], leaves: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hamming loss of classifiers on the held-out tables; a column profiled more than once counts with each profile."""
    scores = score_with_leaves(_side(c["profiles"], c["split"], "test"), leaves)
    pairs = scores.join(c["targets"].groupBy(*TR.KEYS, "rule_type").agg(F.max("target").alias("target")), [*TR.KEYS, "rule_type"])
    return TR.hamming_loss(pairs.withColumn("prediction", (F.col("confidence") > threshold).cast("int")))


def test_split_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Hamming loss of the stored classifiers on the held-out tables."""
    return _test_loss(corpus(spark, folder), read_table(spark, folder, "rule_classifiers"))


def train_recommender(spark: SparkSession, folder: str, n_trials: int = N_TRIALS, seconds: float | None = SEARCH_SECONDS) -> DataFrame:
    """Split, weight, search by 5-fold cross-validation, refit, save, and test on the held-out tables."""
    c = corpus(spark, folder)
    trials = _search(spark, c, n_trials, seconds)
    loss, params = _best(trials)
    path = _fit(spark, c, params, "recommender")
    test = _test_loss(c, spark.read.schema(R.LEAVES).parquet(path)).first()
    return spark.createDataFrame(
        [(trials.count(), loss, int(test["cells"]), test["hamming_loss"], path)],
        "trials int, best_cv_loss double, test_cells bigint, test_hamming_loss double, model_path string",
    )


def score_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the landed table and score all 13 rules for each of its columns with the stored classifiers."""
    profiles = P.profile(read_table(spark, folder, "intake_records"), "intake_records")
    return score_with_leaves(profiles, read_table(spark, folder, "rule_classifiers"))


def suggest_rules(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """From the landed table to its suggested rules: profile, score, keep > threshold, learn, write."""
    return suggested_rules(spark, folder, threshold)
