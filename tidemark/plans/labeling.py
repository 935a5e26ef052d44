"""Weak-labeling jobs over the profile corpus and its cluster assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.vocabulary import METRIC_NAMES
from tidemark.operators import labeling as LB
from tidemark.session import cut_lineage, run_folder
from tidemark.sources import read_table, write_table


def _tables(spark: SparkSession, folder: str):
    return tuple(read_table(spark, folder, n) for n in ("column_profiles", "kmeans_members", "dbscan_members", "cluster_rule_map"))


def attach_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiled column with its k-means and DBSCAN cluster and confidence."""
    profiles, km, db, _ = _tables(spark, folder)
    return LB.attach_clusters(profiles, km, db)


def cluster_rule_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The rules the map gives each cluster label in use."""
    _, km, db, cmap = _tables(spark, folder)
    return LB.cluster_rule_lookup(km, db, cmap)


def votes_of(spark: SparkSession, folder: str) -> DataFrame:
    """All 52 votes for the corpus: four voters for each of 13 rules on every profiled column."""
    profiles, km, db, cmap = _tables(spark, folder)
    return LB.vote_matrix(LB.attach_clusters(profiles, km, db), LB.cluster_rule_lookup(km, db, cmap))


def kmeans_votes(spark: SparkSession, folder: str) -> DataFrame:
    return votes_of(spark, folder).select(*LB.KEYS, "rule_type", "kmeans_high", "kmeans_mid")


def dbscan_votes(spark: SparkSession, folder: str) -> DataFrame:
    return votes_of(spark, folder).select(*LB.KEYS, "rule_type", "dbscan_high", "dbscan_mid")


def vote_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return votes_of(spark, folder)


def vote_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, the share of columns on which each pair of voters fires together."""
    return LB.vote_overlaps(votes_of(spark, folder))


def fit_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, each voter's estimated firing rates by class and its log-odds weight."""
    return LB.fit_label_model(LB.vote_overlaps(votes_of(spark, folder)))


def weak_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and label of every (profiled column, rule) from the fitted label model."""
    votes = cut_lineage(votes_of(spark, folder))
    model = cut_lineage(LB.fit_label_model(LB.vote_overlaps(votes)))
    return LB.weak_labels(votes, model)


def weak_label_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole labeling run; writes the votes, the label model and the labels."""
    out = run_folder(spark, "weak_labels")
    votes = cut_lineage(votes_of(spark, folder))
    write_table(votes, f"{out}/votes")
    model = LB.fit_label_model(LB.vote_overlaps(spark.read.parquet(f"{out}/votes")))
    write_table(model, f"{out}/label_model")
    labels = LB.weak_labels(spark.read.parquet(f"{out}/votes"), spark.read.parquet(f"{out}/label_model"))
    write_table(labels, f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 metrics of every profile row as an array of doubles; NULL and NaN become NaN."""
    profiles = read_table(spark, folder, "column_profiles")
    nan = F.lit(float("nan"))
    feats = F.array(*[F.coalesce(F.col(m).cast("double"), nan) for m in METRIC_NAMES])
    return profiles.select("table_name", "column_name", feats.alias("features"))


def describe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of every metric in every cluster, for whoever decides which rules a cluster gets."""
    profiles, km, db, _ = _tables(spark, folder)
    return LB.describe_clusters(profiles, km, db)
