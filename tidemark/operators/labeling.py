"""Weak labels for the rule recommender, from cluster memberships of profiled columns.

Each profiled column sits in a k-means and a DBSCAN cluster; a hand-made map lists the rules
each cluster suggests. Four voters per rule (each algorithm at high and at mid confidence)
vote 1 when the column's cluster lists the rule and the confidence lies in the voter's band,
and abstain (-1) otherwise. A label model fitted per rule to how often voters fire together
(moment matching, Ratner et al., AAAI 2019) weighs the voters, and the weighted votes give a
probability and a label for every (column, rule).

All steps are joins, one ``explode`` of the 13 rules and aggregations; the label model is
fitted on 16 moments per rule inside one JVM-side expression, so its cost does not grow with
the corpus and no Python runs in any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.vocabulary import METRIC_NAMES, RULE_TYPES
from tidemark.operators.median import exact_quantiles
from tidemark.session import cut_lineage

KEYS = ["table_name", "column_name"]
VOTERS = ["kmeans_high", "kmeans_mid", "dbscan_high", "dbscan_mid"]
ALGORITHMS = ["kmeans", "dbscan"]
HIGH = 0.8
MID = 0.5

# Tables at most this long are broadcast to the side they are joined with.
BROADCAST_ROWS = 100_000


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when counting shows it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def attach_clusters(profiles: DataFrame, kmeans: DataFrame, dbscan: DataFrame) -> DataFrame:
    """Profiles left-joined to their k-means and DBSCAN memberships on (table, column).

    Repeated rows on either side multiply; unmatched profiles keep NULL clusters. A key that
    is heavily repeated is split by adaptive skew-join handling. The members are merged, not broadcast: they grow with
    the profiles, and small files of them take up to forty times their size in every task's memory.
    """
    km = kmeans.select(*KEYS, "kmeans_cluster", F.col("kmeans_confidence").cast("double"))
    db = dbscan.select(*KEYS, "dbscan_cluster", F.col("dbscan_confidence").cast("double"))
    return (
        profiles.select(*KEYS, "semantic_dtype")
        .join(km.hint("merge"), KEYS, "left")
        .join(db.hint("merge"), KEYS, "left")
        .select(*KEYS, "semantic_dtype", "kmeans_cluster", "kmeans_confidence", "dbscan_cluster", "dbscan_confidence")
    )


def cluster_rule_lookup(kmeans: DataFrame, dbscan: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """``(algorithm, cluster, rules)`` for every cluster label in use; unknown clusters get ``[]``.

    ``<type>_<id>``: the text before the first '_' is the type, the rest read as an integer.
    """
    used = (
        kmeans.select(F.lit("kmeans").alias("algorithm"), F.col("kmeans_cluster").alias("cluster"))
        .unionByName(dbscan.select(F.lit("dbscan").alias("algorithm"), F.col("dbscan_cluster").alias("cluster")))
        .filter(F.col("cluster").isNotNull())
        .distinct()
    )
    sep = F.instr(F.col("cluster"), "_")
    parsed = used.select(
        "algorithm",
        "cluster",
        F.when(sep > 0, F.substring_index(F.col("cluster"), "_", 1)).alias("cluster_type"),
        F.when(sep > 0, F.expr("substr(cluster, instr(cluster, '_') + 1)").try_cast("int")).alias("cluster_id"),
    )
    mapping = cluster_map.select("algorithm", "cluster_type", F.col("cluster_id").cast("int"), "rule_type")
    joined = parsed.join(small(mapping), ["algorithm", "cluster_type", "cluster_id"], "left")
    return joined.groupBy("algorithm", "cluster").agg(
        F.array_sort(F.array_distinct(F.collect_list("rule_type"))).alias("rules")
    )


def vote_matrix(attached: DataFrame, lookup: DataFrame, voters: list[str] | None = None, extra_voters: dict | None = None) -> DataFrame:
    """Four votes (1 or -1) per row of ``attached`` and each of the 13 rules.

    ``extra_voters`` adds labeling functions: name -> Column over the attached row and its
    ``rule_type`` that is true where the voter votes 1 (it abstains elsewhere).
    """
    voters = voters or VOTERS
    lk = small(lookup)
    frame = attached
    for algo in ALGORITHMS:
        rules = lk.filter(F.col("algorithm") == algo).select(
            F.col("cluster").alias(f"{algo}_cluster"), F.col("rules").alias(f"{algo}_rules")
        )
        frame = frame.join(rules, f"{algo}_cluster", "left")
    frame = frame.select("*", F.explode(F.array(*[F.lit(r) for r in RULE_TYPES])).alias("rule_type"))

    def vote(algo: str, band: str):
        conf = F.col(f"{algo}_confidence")
        in_band = conf >= HIGH if band == "high" else (conf >= MID) & (conf < HIGH)
        listed = F.array_contains(F.col(f"{algo}_rules"), F.col("rule_type"))
        return F.when(F.coalesce(in_band & listed, F.lit(False)), F.lit(1)).otherwise(F.lit(-1))

    extra = [
        F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(-1)).alias(name) for name, cond in (extra_voters or {}).items()
    ]
    return frame.select(*KEYS, "rule_type", *[vote(v.split("_")[0], v.split("_")[1]).alias(v) for v in voters], *extra)


def vote_overlaps(votes: DataFrame) -> DataFrame:
    """``(rule_type, voter_a, voter_b, share)``: share of rows where both voters vote 1."""
    fired = {v: (F.col(v) == 1).cast("int") for v in VOTERS}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in VOTERS:
        for b in VOTERS:
            aggs.append(F.sum(fired[a] * fired[b]).alias(f"{a}|{b}"))
    agg = votes.groupBy("rule_type").agg(*aggs)
    items = [
        F.struct(F.lit(a).alias("voter_a"), F.lit(b).alias("voter_b"), (F.col(f"`{a}|{b}`") / F.col("_n")).alias("share"))
        for a in VOTERS
        for b in VOTERS
    ]
    return agg.select("rule_type", F.inline(F.array(*items)))


MODEL_DDL = "rule_type string, voter string, mu_pos double, mu_neg double, weight double"
LOW, HIGH_CLIP = 0.001, 0.999


def _clip(c):
    return F.least(F.greatest(c, F.lit(LOW)), F.lit(HIGH_CLIP))


def fit_label_model(overlaps: DataFrame, epochs: int = 500, step: float = 0.01, seed: int = 42) -> DataFrame:
    """``(rule_type, voter, mu_pos, mu_neg, weight)``: each voter's estimated reliability per rule.

    Moment matching: P(voter j fires | class y) = mu[j][y] with class prior 1/2 is fitted so
    that 1/2 sum_y mu[j][y] mu[k][y] matches how often voters j and k fire together (j != k)
    and 1/2 sum_y mu[j][y] matches how often j fires. It starts at precision 0.7
    (mu = 1.4 and 0.6 times the firing share), takes ``epochs`` gradient steps of ``step`` and
    clips to [0.001, 0.999]. The descent runs inside one ``aggregate`` expression per rule (a
    JVM-side loop over ``sequence(1, epochs)``), on the 16 moments of each rule; the start
    point and steps are fixed, so the fit is deterministic and ``seed`` is only recorded.
    """
    v = len(VOTERS)
    wide = overlaps.groupBy("rule_type").pivot("voter_a", VOTERS).agg(
        *[F.first(F.when(F.col("voter_b") == b, F.col("share")), ignorenulls=True).alias(b) for b in VOTERS]
    )
    o = [[F.coalesce(F.col(f"{a}_{b}"), F.lit(0.0)) for b in VOTERS] for a in VOTERS]
    o_struct = F.struct(*[o[j][k].alias(f"o{j}{k}") for j in range(v) for k in range(v)])
    diag = [F.col("_o")[f"o{j}{j}"] for j in range(v)]
    start = F.struct(
        *[_clip(F.lit(0.6) * diag[j]).alias(f"n{j}") for j in range(v)],
        *[_clip(F.lit(1.4) * diag[j]).alias(f"p{j}") for j in range(v)],
    )

    def update(acc, _i):
        mu = [[acc[f"n{j}"], acc[f"p{j}"]] for j in range(v)]
        oo = [[F.col("_o")[f"o{j}{k}"] for k in range(v)] for j in range(v)]
        resid = [
            [(F.lit(0.5) * (mu[j][0] * mu[k][0] + mu[j][1] * mu[k][1]) - oo[j][k]) if j != k else None for k in range(v)]
            for j in range(v)
        ]
        fields = []
        for y, tag in ((0, "n"), (1, "p")):
            for j in range(v):
                grad = F.lit(0.5) * (mu[j][0] + mu[j][1]) - oo[j][j]
                for k in range(v):
                    if k != j:
                        grad = grad + F.lit(2.0) * resid[j][k] * mu[k][y]
                fields.append((f"{tag}{j}", _clip(mu[j][y] - F.lit(step) * grad)))
        order = [f"n{j}" for j in range(v)] + [f"p{j}" for j in range(v)]
        by_name = dict(fields)
        return F.struct(*[by_name[name].alias(name) for name in order])

    fitted = wide.select("rule_type", o_struct.alias("_o")).select(
        "rule_type", F.aggregate(F.sequence(F.lit(1), F.lit(epochs)), start, update).alias("mu")
    )
    per_voter = F.array(
        *[
            F.struct(F.lit(name).alias("voter"), F.col(f"mu.p{j}").alias("mu_pos"), F.col(f"mu.n{j}").alias("mu_neg"))
            for j, name in enumerate(VOTERS)
        ]
    )
    return fitted.select("rule_type", F.inline(per_voter)).withColumn("weight", F.log(F.col("mu_pos") / F.col("mu_neg")))


def weak_labels(votes: DataFrame, model: DataFrame) -> DataFrame:
    """``(table_name, column_name, rule_type, prob, label)`` from the fitted voter weights.

    The log-odds sum the weights of the voters that fired; no fired voter gives prob 0.5 and
    label -1 (abstain), otherwise the likelier class.
    """
    weights = model.groupBy("rule_type").pivot("voter", VOTERS).agg(F.first("weight"))
    joined = votes.join(F.broadcast(weights.select("rule_type", *[F.col(v).alias(f"w_{v}") for v in VOTERS])), "rule_type", "left")
    logit = sum((F.when(F.col(v) == 1, F.col(f"w_{v}")).otherwise(F.lit(0.0)) for v in VOTERS), F.lit(0.0))
    fired = sum(((F.col(v) == 1).cast("int") for v in VOTERS), F.lit(0))
    prob = F.when(fired == 0, F.lit(0.5)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))
    label = F.when((fired == 0) | (prob == 0.5), F.lit(-1)).when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))
    return joined.select(*KEYS, "rule_type", prob.alias("prob"), label.alias("label"))


def describe_clusters(profiles: DataFrame, kmeans: DataFrame, dbscan: DataFrame) -> DataFrame:
    """``(algorithm, cluster, metric, members, present, q1, median, q3, type_median)`` for clusters with members.

    Members are profile rows, repeats included; a repeated assignment counts once. ``present`` counts the metric's
    values other than NULL and NaN, over which its exact quartiles are taken. ``type_median`` is the metric's median over
    all profiles of the cluster's type, the text before the first '_' of its name.
    """
    assigned = [m.select(*KEYS, F.lit(a).alias("algorithm"), F.col(f"{a}_cluster").alias("cluster")) for a, m in (("kmeans", kmeans), ("dbscan", dbscan))]
    assigned = assigned[0].unionByName(assigned[1]).filter(F.col("cluster").isNotNull()).distinct()
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.nanvl(F.col(m).cast("double"), F.lit(None)).alias("value")) for m in METRIC_NAMES])
    rows = profiles.select(*KEYS, "semantic_dtype", metrics.alias("metrics"))
    groups = rows.join(assigned, KEYS).select("algorithm", "cluster", "metrics").unionByName(rows.select(F.lit("").alias("algorithm"), F.col("semantic_dtype").alias("cluster"), "metrics"))
    values = cut_lineage(groups).select("algorithm", "cluster", F.inline("metrics"))
    keys = ["algorithm", "cluster", "metric"]
    quartiles = cut_lineage(exact_quantiles(values, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}))
    counts = values.filter("algorithm != ''").groupBy(*keys).agg(F.count(F.lit(1)).alias("members"), F.count("value").alias("present"))
    types = quartiles.filter("algorithm = ''").select(F.col("cluster").alias("_type"), "metric", F.col("median").alias("type_median"))
    out = counts.join(quartiles, keys, "left").withColumn("_type", F.substring_index("cluster", "_", 1)).join(types, ["_type", "metric"], "left")
    return out.select(*keys, "members", "present", "q1", "median", "q3", "type_median")
