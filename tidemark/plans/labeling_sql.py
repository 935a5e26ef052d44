"""Oracle SQL (DuckDB dialect) stating what the weak-labeling jobs return."""

from __future__ import annotations

from tidemark.functions.vocabulary import RULE_TYPES

_RULES = "[" + ", ".join(f"'{r}'" for r in RULE_TYPES) + "]"

ATTACH_CLUSTERS_SQL = """
SELECT p.table_name, p.column_name, p.semantic_dtype,
       k.kmeans_cluster, CAST(k.kmeans_confidence AS DOUBLE) AS kmeans_confidence,
       d.dbscan_cluster, CAST(d.dbscan_confidence AS DOUBLE) AS dbscan_confidence
FROM column_profiles p
LEFT JOIN kmeans_members k ON p.table_name = k.table_name AND p.column_name = k.column_name
LEFT JOIN dbscan_members d ON p.table_name = d.table_name AND p.column_name = d.column_name
"""

_LOOKUP = """
used AS (
  SELECT DISTINCT 'kmeans' AS algorithm, kmeans_cluster AS cluster FROM kmeans_members WHERE kmeans_cluster IS NOT NULL
  UNION
  SELECT DISTINCT 'dbscan', dbscan_cluster FROM dbscan_members WHERE dbscan_cluster IS NOT NULL
),
parsed AS (
  SELECT algorithm, cluster,
         CASE WHEN strpos(cluster, '_') > 0 THEN split_part(cluster, '_', 1) END AS cluster_type,
         CASE WHEN strpos(cluster, '_') > 0 THEN TRY_CAST(substr(cluster, strpos(cluster, '_') + 1) AS INTEGER) END AS cluster_id
  FROM used
),
lookup AS (
  SELECT p.algorithm, p.cluster,
         coalesce(list_sort(list_distinct(list(m.rule_type) FILTER (WHERE m.rule_type IS NOT NULL))), []) AS rules
  FROM parsed p LEFT JOIN cluster_rule_map m
    ON m.algorithm = p.algorithm AND m.cluster_type = p.cluster_type AND m.cluster_id = p.cluster_id
  GROUP BY p.algorithm, p.cluster
)
"""

CLUSTER_RULE_LOOKUP_SQL = "WITH " + _LOOKUP + "SELECT algorithm, cluster, rules FROM lookup"

VOTES = (
    "WITH "
    + _LOOKUP
    + f""",
attached AS ({ATTACH_CLUSTERS_SQL}),
per_rule AS (SELECT *, unnest({_RULES}) AS rule_type FROM attached),
votes AS (
  SELECT a.table_name, a.column_name, a.rule_type,
    CASE WHEN a.kmeans_confidence >= 0.8 AND list_contains(k.rules, a.rule_type) THEN 1 ELSE -1 END AS kmeans_high,
    CASE WHEN a.kmeans_confidence >= 0.5 AND a.kmeans_confidence < 0.8 AND list_contains(k.rules, a.rule_type) THEN 1 ELSE -1 END AS kmeans_mid,
    CASE WHEN a.dbscan_confidence >= 0.8 AND list_contains(d.rules, a.rule_type) THEN 1 ELSE -1 END AS dbscan_high,
    CASE WHEN a.dbscan_confidence >= 0.5 AND a.dbscan_confidence < 0.8 AND list_contains(d.rules, a.rule_type) THEN 1 ELSE -1 END AS dbscan_mid
  FROM per_rule a
  LEFT JOIN lookup k ON k.algorithm = 'kmeans' AND k.cluster = a.kmeans_cluster
  LEFT JOIN lookup d ON d.algorithm = 'dbscan' AND d.cluster = a.dbscan_cluster
)
"""
)

VOTE_MATRIX_SQL = VOTES + "SELECT * FROM votes"

_VOTERS = ["kmeans_high", "kmeans_mid", "dbscan_high", "dbscan_mid"]

VOTE_OVERLAPS_SQL = (
    VOTES
    + "SELECT rule_type, voter_a, voter_b, share FROM ("
    + " UNION ALL ".join(
        f"SELECT rule_type, '{a}' AS voter_a, '{b}' AS voter_b, "
        f"CAST(count_if({a} = 1 AND {b} = 1) AS DOUBLE) / count(*) AS share FROM votes GROUP BY rule_type"
        for a in _VOTERS
        for b in _VOTERS
    )
    + ")"
)
