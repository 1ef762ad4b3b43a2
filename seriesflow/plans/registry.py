"""Registry jobs: metadata checks, search, conflicts, latest models and snapshot upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from seriesflow.operators import registry
from seriesflow.session import scratch_path
from seriesflow.sources.tables import read_table


def registry_search(spark: SparkSession, root: str) -> DataFrame:
    """For every search term, the models whose display name contains it."""
    reg = read_table(spark, root, "model_registry")
    terms = read_table(spark, root, "search_terms").select("term_id", "term")
    names = reg.select(
        "model_id", registry.display_name(F.col("name"), F.col("model_id")).alias("display_name")
    )
    m = registry.substring_matches(names, "display_name", terms, "term")
    return m.select("term_id", "model_id", "display_name")


def upsert_batch_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids requested more than once in a batch, after trimming and lower-casing."""
    u = read_table(spark, root, "model_upserts")
    g = u.groupBy("batch_id", F.lower(F.trim("model_id")).alias("norm_id")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("model_id").alias("spellings")
    )
    return g.where(F.col("requests") > 1)


# Reference SQL (DuckDB dialect) for the jobs above.
REGISTRY_SEARCH_SQL = """
SELECT t.term_id, r.model_id, coalesce(r.name, r.model_id) AS display_name
FROM search_terms t JOIN model_registry r ON contains(coalesce(r.name, r.model_id), t.term)
"""

UPSERT_BATCH_CONFLICTS_SQL = """
SELECT batch_id, lower(trim(model_id)) AS norm_id, count(*) AS requests, count(DISTINCT model_id) AS spellings
FROM model_upserts GROUP BY ALL HAVING count(*) > 1
"""

# Strict JSON in DuckDB: valid text, no bare NaN or Infinity, no repeated key
# at the top level (the stored metadata has no nested objects to check).
_STRICT_META = """
  CASE WHEN json_valid(meta) AND NOT regexp_matches(meta, '(^|[^"A-Za-z0-9_])-?(NaN|Infinity)([^"A-Za-z0-9_]|$)')
       THEN json_type(meta) <> 'OBJECT' OR len(json_keys(meta)) = len(list_distinct(json_keys(meta)))
       ELSE false END
"""

PARSE_METADATA_SQL = """
WITH v AS (SELECT model_id, meta, """ + _STRICT_META + """ AS valid FROM model_registry),
o AS (SELECT *, valid AND json_type(meta) = 'OBJECT' AS obj FROM v)
SELECT model_id, valid,
  CASE WHEN obj AND json_type(meta, '$.asset') = 'VARCHAR' THEN meta->>'$.asset' END AS asset,
  CASE WHEN obj AND json_type(meta, '$.bin_size') = 'VARCHAR' THEN meta->>'$.bin_size' END AS bin_size,
  CASE WHEN obj AND json_type(meta, '$.time_step') IN ('UBIGINT', 'BIGINT') THEN CAST(meta->>'$.time_step' AS BIGINT) END AS time_step,
  CASE WHEN obj AND json_type(meta, '$.lo') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(meta->>'$.lo' AS DOUBLE) END AS lo,
  CASE WHEN obj AND json_type(meta, '$.hi') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(meta->>'$.hi' AS DOUBLE) END AS hi
FROM o
"""

REGISTRY_LATEST_PER_SERIES_SQL = """
WITH v AS (SELECT *, """ + _STRICT_META + """ AS valid FROM model_registry),
c AS (
  SELECT meta->>'$.asset' AS asset, meta->>'$.bin_size' AS bin_size, model_id, created_at FROM v
  WHERE valid AND json_type(meta) = 'OBJECT'
    AND json_type(meta, '$.asset') = 'VARCHAR' AND json_type(meta, '$.bin_size') = 'VARCHAR'
)
SELECT asset, bin_size, arg_max(model_id, (created_at, model_id)) AS model_id,
       max(created_at) AS created_at, count(*) AS models
FROM c GROUP BY asset, bin_size
"""

REGISTRY_UPSERT_SQL = """
WITH u AS (
  SELECT * FROM model_upserts
  WHERE bytes IS NOT NULL AND meta IS NOT NULL AND """ + _STRICT_META + """
),
last AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY batch_id DESC, requested_at DESC, upsert_id DESC) = 1
)
SELECT model_id, 'onnx' AS framework, bytes, meta, requested_at AS created_at FROM last
UNION ALL
SELECT model_id, framework, bytes, meta, created_at FROM model_registry
WHERE model_id NOT IN (SELECT model_id FROM last)
"""

REGISTRY_SNAPSHOT_DIFF_SQL = """
WITH u AS (
  SELECT * FROM model_upserts
  WHERE bytes IS NOT NULL AND meta IS NOT NULL AND """ + _STRICT_META + """
),
last AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY batch_id DESC, requested_at DESC, upsert_id DESC) = 1
),
new AS (
  SELECT model_id, NULL::VARCHAR AS name, 'onnx' AS framework, bytes, meta, requested_at AS created_at FROM last
  UNION ALL
  SELECT model_id, name, framework, bytes, meta, created_at FROM model_registry
  WHERE model_id NOT IN (SELECT model_id FROM last)
)
SELECT coalesce(o.model_id, n.model_id) AS model_id,
  CASE WHEN o.model_id IS NULL THEN 'inserted'
       WHEN n.model_id IS NULL THEN 'removed'
       WHEN o.name IS NOT DISTINCT FROM n.name AND o.framework IS NOT DISTINCT FROM n.framework
        AND o.bytes IS NOT DISTINCT FROM n.bytes AND o.meta IS NOT DISTINCT FROM n.meta
        AND o.created_at IS NOT DISTINCT FROM n.created_at THEN 'unchanged'
       ELSE 'replaced' END AS change,
  o.created_at AS old_created_at, n.created_at AS new_created_at
FROM model_registry o FULL OUTER JOIN new n ON o.model_id = n.model_id
"""
