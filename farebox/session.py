"""Session helpers: the shared scratch folder and catalog namespaces.

Jobs that write tables keep them under the folder the cluster names in
``spark.checkpoint.dir`` so every executor can reach them; each run takes a
fresh sub-folder, so reruns never collide and nothing has to be deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Masters that run everything on this machine: local, local[4], local[*, 2].
_LOCAL_MASTER = re.compile(r"local(\[[^,\]]*(,\s*\d+)?\])?")


def quoted(name: str) -> str:
    """A dotted table or database name as quoted SQL identifiers: a.b -> `a`.`b`."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_text(value: str) -> str:
    """A string as a SQL literal, quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Where it is not set, a session on one machine gets a temporary folder. A
    cluster session raises, since other machines could not reach such a folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _LOCAL_MASTER.fullmatch(spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create catalog database ``name`` if missing, stored under the shared folder.

    The location is unique to this session, so managed tables never clash with
    folders left behind by earlier sessions.
    """
    if not spark.catalog.databaseExists(name):
        location = run_dir(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {sql_text(location)}")
    return name


# Target bytes per shuffle partition and per input split on large runs.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def tune_for_input(spark: SparkSession, input_bytes: int, max_partitions: int = 100_000) -> dict[str, str]:
    """Size shuffles and scans for an input of ``input_bytes`` and return the settings applied.

    Starts with about one shuffle partition per 128 MB of input (at least 200)
    and lets adaptive execution coalesce small partitions and split skewed
    ones at runtime, so one hot key does not leave a single task with a third
    of the data. Scans split files into 128 MB pieces.
    """
    partitions = max(200, min(max_partitions, input_bytes // TARGET_PARTITION_BYTES + 1))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
