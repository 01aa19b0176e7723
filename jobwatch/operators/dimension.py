"""The insert-only job dimension and the do-not-monitor list.

A job gets its surrogate key the first time a capture sees it running. Keys
never change afterwards, and a renamed job keeps the name it had then; the
catalog snapshot and the rename audit show what the dimension hides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import norm_id
from jobwatch.functions.ranking import number_rows_by_prefix

DIM_COLUMNS = ["job_key", "job_id", "job_name", "created_date", "modified_date", "version_number"]


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """The catalog with lower-case ids."""
    return catalog.withColumn("job_id", norm_id("job_id"))


def conform_dim(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("job_key").cast("long").alias("job_key"), norm_id("job_id").alias("job_id"),
                      "job_name", "created_date", "modified_date", F.col("version_number").cast("int"))


def max_key(dim: DataFrame, column: str = "job_key") -> int:
    """The highest key in use, or 0: a single scalar read before new keys are handed out."""
    value = dim.agg(F.max(column)).first()[0]
    return int(value or 0)


def new_jobs(catalog: DataFrame, seen: DataFrame, dim: DataFrame) -> DataFrame:
    """Catalog rows of jobs in ``seen`` (lower-case ``job_id``) that the dimension lacks.

    A seen job missing from the catalog cannot be described and gets no row.
    """
    ids = seen.select("job_id").distinct()
    known = dim.select(norm_id("job_id").alias("job_id"))
    return (catalog_ids(catalog).join(ids, "job_id", "left_semi").join(known, "job_id", "left_anti")
            .select("job_id", "name", "date_created", "date_modified", "version_number"))


def _as_dim_rows(new: DataFrame) -> DataFrame:
    return new.select("job_key", "job_id", F.col("name").alias("job_name"),
                      F.col("date_created").alias("created_date"),
                      F.col("date_modified").alias("modified_date"), "version_number")


def job_dim_additions(dim: DataFrame, new: DataFrame, start_key: int | None = None) -> DataFrame:
    """Dimension rows for ``new`` jobs, keyed after the current highest key in ``job_id`` order."""
    offset = max_key(dim) if start_key is None else start_key
    keyed = number_rows_by_prefix(new, [], "job_id", "job_key", offset=F.lit(offset).cast("long"))
    return _as_dim_rows(keyed)


def job_dim_load(dim: DataFrame, new: DataFrame) -> DataFrame:
    """The whole dimension after an insert-only load: old rows untouched, new rows appended."""
    return conform_dim(dim).unionByName(job_dim_additions(dim, new))


def job_dim_additions_first_seen(dim: DataFrame, catalog: DataFrame, seen: DataFrame) -> DataFrame:
    """Dimension rows for jobs first seen across many snapshots, as sequential loads would key them.

    ``seen`` has ``snapshot_key`` and lower-case ``job_id``. Loading one
    snapshot after the other numbers each snapshot's new jobs by id after the
    keys handed out before, so the key order is (first snapshot, job id).
    """
    first = seen.groupBy("job_id").agg(F.min("snapshot_key").alias("_first"))
    new = new_jobs(catalog, first, dim).join(first, "job_id")
    keyed = number_rows_by_prefix(new, [F.col("_first")], "job_id", "job_key",
                                  offset=F.lit(max_key(dim)).cast("long"))
    return keyed.select("job_key", "job_id", F.col("name").alias("job_name"),
                        F.col("date_created").alias("created_date"),
                        F.col("date_modified").alias("modified_date"), "version_number",
                        F.col("_first").alias("first_snapshot_key"))


def job_key_lookup(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``job_key``; a job the dimension lacks keeps a NULL key and stays in the output."""
    keys = conform_dim(dim).select("job_id", "job_key")
    return rows.join(keys, "job_id", "left")


def job_catalog_snapshot(running: DataFrame, catalog: DataFrame, dim: DataFrame) -> DataFrame:
    """Current catalog name and version of each catalogued running job, beside the dimension's name."""
    ids = running.select("job_id").distinct()
    names = conform_dim(dim).select("job_id", F.col("job_name").alias("dim_job_name"))
    rows = catalog_ids(catalog).join(ids, "job_id", "left_semi").join(names, "job_id", "left")
    renamed = F.col("dim_job_name").isNotNull() & (F.col("dim_job_name") != F.col("name"))
    return rows.select("job_id", F.col("name").alias("job_name"), "version_number", "date_modified",
                       "dim_job_name", F.coalesce(renamed, F.lit(False)).alias("renamed"))


def job_rename_audit(dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dimension jobs that left the catalog (``deleted``) or whose stored name differs (``renamed``)."""
    current = catalog_ids(catalog).select(
        "job_id", F.col("name").alias("catalog_name"), F.col("version_number").alias("catalog_version"),
        F.lit(True).alias("_in_catalog"))
    rows = conform_dim(dim).join(current, "job_id", "left")
    status = (F.when(F.col("_in_catalog").isNull(), "deleted")
              .when(F.col("job_name") != F.col("catalog_name"), "renamed"))
    return (rows.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("job_key", "job_id", F.col("job_name").alias("dim_name"), "catalog_name",
                    "catalog_version", "status"))


def ever_active_jobs(mart_active: DataFrame, running: DataFrame) -> DataFrame:
    """Distinct jobs in the stored snapshots or running now, with how many snapshots list each."""
    stored = (mart_active.select("snapshot_key", norm_id("job_id").alias("job_id")).distinct()
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("snapshots_seen")))
    now = running.select("job_id").distinct()
    return (stored.join(now, "job_id", "full")
            .select("job_id", F.coalesce("snapshots_seen", F.lit(0)).cast("long").alias("snapshots_seen")))


def job_dim_rebuild(mart_active: DataFrame, catalog: DataFrame, old_dim: DataFrame) -> DataFrame:
    """A fresh dimension of every job ever seen running that the catalog still has.

    Keys are renumbered from 1 in job id order and carry current catalog
    attributes; ``old_job_key`` maps each to the key the stored facts use.
    """
    seen = mart_active.select(norm_id("job_id").alias("job_id")).distinct()
    rows = catalog_ids(catalog).join(seen, "job_id", "left_semi")
    keyed = number_rows_by_prefix(rows, [], "job_id", "job_key")
    old = conform_dim(old_dim).select("job_id", F.col("job_key").alias("old_job_key"))
    return (keyed.join(old, "job_id", "left")
            .select("job_key", "job_id", F.col("name").alias("job_name"),
                    F.col("date_created").alias("created_date"),
                    F.col("date_modified").alias("modified_date"), "version_number", "old_job_key"))


def exclusion_add(excluded: DataFrame, job_ids: DataFrame) -> DataFrame:
    """The list after adding ``job_ids``: one lower-case row per job, unknown ids kept."""
    current = excluded.select(norm_id("job_id").alias("job_id"))
    added = job_ids.select(norm_id("job_id").alias("job_id"))
    return current.unionByName(added).filter(F.col("job_id").isNotNull()).distinct()


def maintenance_jobs(catalog: DataFrame, category: str = "Database Maintenance") -> DataFrame:
    """Catalog jobs of one category, the usual candidates for the do-not-monitor list."""
    return catalog.filter(F.col("category_name") == category).select(norm_id("job_id").alias("job_id"))

