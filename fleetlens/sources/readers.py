"""Readers for exported telemetry tables, in batch and as streams.

A table lives at ``<root>/<name>.parquet``: either one file or a folder of
part files, as written by Spark.  Every read uses the declared schema from
:mod:`fleetlens.sources.schemas`.  An unreadable export file, or one whose
columns have other types, stops the read with an error that names the file: no
report is made from part of its data.  Jobs that go on without such files find
them first (:func:`read_readable`) and list them in a table.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one exported table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def _fault(spark: SparkSession, files: list[str], schema: StructType) -> str | None:
    """Why the files can't be read with ``schema``; None if they can.

    Spark reads the footers of all files in parallel and merges their columns.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(*files).schema
    except Exception as error:  # whatever is wrong with a file, the others are still to be read
        return str(error).split("\n")[0]
    types = {f.name: f.dataType for f in found.fields}
    wrong = [f"{f.name} is {types[f.name].simpleString()}, not {f.dataType.simpleString()}" for f in schema.fields if types.get(f.name, f.dataType) != f.dataType]
    return "; ".join(wrong) or None


def read_readable(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """One exported table without its unreadable files, and those as (table, path, reason).

    A file is left out whole if it is no complete Parquet file or a column has another type; columns that it
    lacks are NULL.  All files are checked at once; only if that fails are they halved until the faulty ones are
    found, so a sound export costs one pass over the footers.
    """
    files = sorted(unquote(file) for file in read_table(spark, root, name).inputFiles())
    good, rejects, todo = [], [], [files] if files else []
    while todo:
        part = todo.pop()
        fault = _fault(spark, part, TABLES[name])
        if fault is None:
            good += part
        elif len(part) == 1:
            rejects.append((name, part[0], fault))
            logging.getLogger(__name__).warning("skipped %s: %s", part[0], fault)
        else:
            todo += [part[: len(part) // 2], part[len(part) // 2 :]]
    if not rejects:
        return read_table(spark, root, name), []
    return spark.read.schema(TABLES[name]).parquet(*good) if good else spark.createDataFrame([], TABLES[name]), sorted(rejects)


def write_rejected_files(spark: SparkSession, rejects: list[tuple[str, str, str]], path: str) -> None:
    """Write the unreadable files found by :func:`read_readable` to a table of table_name, path and reason."""
    spark.createDataFrame(rejects, "table_name string, path string, reason string").coalesce(1).write.mode("append").parquet(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Streaming scan of one exported table.

    New export files dropped into the table's folder are picked up by later
    micro-batches, ``max_files_per_trigger`` at a time, so that a backlog is
    worked off in batches of bounded size.  When the table is a single file beside other tables, the
    stream watches ``root`` and filters on the file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), which on a cluster names storage every executor can reach.
    Each call returns a new, unique sub-folder, so a run never touches files
    written by another run.  Only in local mode, where every executor is this
    process, is an unset setting filled with a fresh local folder; on a
    cluster it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="fleetlens-work-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by all executors"
        )
    return f"{base.rstrip('/')}/fleetlens/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` on its file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return found is not None and len(found) > 0


def batch_marker(path: str, batch_id: int | str) -> str:
    """Commit marker of micro-batch ``batch_id``, or of one attempt at it, in the table at ``path``.

    Markers live under ``_batches``, which Spark's readers skip, like every
    folder whose name starts with an underscore.
    """
    return f"{path.rstrip('/')}/_batches/batch_id={batch_id}"


def mark_batch_committed(spark: SparkSession, path: str, batch_id: int | str) -> None:
    """Record that micro-batch ``batch_id`` has been written to the table at ``path``.

    A write job commits all of its files at once, so writing the marker after
    it succeeds lets a replay of the same batch skip the write instead of
    removing and rewriting files.  The marker gets its name only when it is
    complete, and has a line of text, as Spark's readers skip empty files.
    """
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    marker = new_path(batch_marker(path, batch_id))
    unnamed = new_path(marker.getParent(), f".{uuid.uuid4().hex}")
    store = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(unnamed)
    out.writeBytes("committed\n")
    out.close()
    store.rename(unnamed, marker)

