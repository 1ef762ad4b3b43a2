"""Jobs over reported training results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import runs
from seriesflow.session import scratch_path
from seriesflow.sources.snapshots import SnapshotStore
from seriesflow.sources.tables import read_table


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each run named by its trainer and UTC finish second."""
    r = read_table(spark, root, "run_results")
    return r.select("result_id", runs.run_stamp(F.col("trainer"), F.col("finished_at")).alias("run_name"))


def metrics_json(spark: SparkSession, root: str) -> DataFrame:
    """Valid metrics text as a nested map split -> metric -> number."""
    c = runs.checked_results(read_table(spark, root, "run_results"))
    return c.where(F.col("metrics_map").isNotNull()).select(
        "result_id", F.col("metrics_map").alias("metrics")
    )


def training_results(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Valid results flattened to one row per (run, split, metric).

    Rejected results are written with their reasons as the next snapshot in
    ``<folder>/quarantine`` (by default in the shared folder).
    """
    rows, rejected = runs.flatten_results(read_table(spark, root, "run_results"))
    SnapshotStore(spark, f"{folder or scratch_path(spark, 'results')}/quarantine").write(rejected)
    return rows


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and bin size: the run with the best validation R²."""
    return runs.leaderboard(read_table(spark, root, "run_results"))


RUN_STAMP_SQL = """
SELECT result_id, trainer || '_' || strftime(finished_at, '%Y%m%d_%H%M%S') AS run_name FROM run_results
"""

# Strict metrics in DuckDB: valid text without bare NaN or Infinity, an object
# of objects of numbers, no repeated key at either level.
_VALID_METRICS = """
  CASE WHEN json_valid(metrics) AND NOT regexp_matches(metrics, '(^|[^"A-Za-z0-9_])-?(NaN|Infinity)([^"A-Za-z0-9_]|$)')
            AND json_type(metrics) = 'OBJECT'
       THEN len(json_keys(metrics)) = len(list_distinct(json_keys(metrics)))
        AND list_bool_and(list_transform(json_keys(metrics), lambda k:
              json_type(json_extract(metrics, '$."' || k || '"')) = 'OBJECT'
              AND len(json_keys(json_extract(metrics, '$."' || k || '"')))
                  = len(list_distinct(json_keys(json_extract(metrics, '$."' || k || '"'))))
              AND coalesce(list_bool_and(list_transform(json_keys(json_extract(metrics, '$."' || k || '"')), lambda m:
                    json_type(json_extract(metrics, '$."' || k || '"."' || m || '"')) IN ('DOUBLE', 'UBIGINT', 'BIGINT'))), true)))
       ELSE false END
"""

RUN_LEADERBOARD_SQL = """
WITH c AS (
  SELECT *, CAST(json_extract(metrics, '$.val.r2') AS DOUBLE) AS val_r2 FROM run_results
  WHERE model_dir IS NOT NULL AND """ + _VALID_METRICS + """
    AND json_type(json_extract(metrics, '$.val.r2')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
)
SELECT asset, bin_size,
       arg_max(result_id, (val_r2, -epoch_us(finished_at), -result_id)) AS result_id,
       arg_max(model_dir, (val_r2, -epoch_us(finished_at), -result_id)) AS model_dir,
       arg_max(trainer, (val_r2, -epoch_us(finished_at), -result_id)) AS trainer,
       max(val_r2) AS val_r2, count(*) AS runs
FROM c GROUP BY asset, bin_size
"""

TRAINING_RESULTS_SQL = """
WITH c AS (SELECT * FROM run_results WHERE model_dir IS NOT NULL AND """ + _VALID_METRICS + """),
s AS (SELECT result_id, model_dir, metrics, unnest(json_keys(metrics)) AS split FROM c),
m AS (SELECT *, unnest(json_keys(json_extract(metrics, '$."' || split || '"'))) AS metric FROM s)
SELECT result_id, model_dir, split, metric,
       CAST(json_extract(metrics, '$."' || split || '"."' || metric || '"') AS DOUBLE) AS value
FROM m
"""
