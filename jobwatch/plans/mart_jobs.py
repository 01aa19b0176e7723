"""Jobs over a stored mart: reading it back, registering headers, reports, and the dimension rebuild.

Each takes ``(spark, mart_root, ...)``; the mart is the folder a capture,
the poll stream or a backfill writes (``sources.mart.Mart``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.operators import activity, dimension, forecast, reports
from jobwatch.plans.capture import EXTRACT_AS_OF
from jobwatch.session import checkpointed
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables


def mart_scan(spark: SparkSession, mart_root: str) -> DataFrame:
    """Committed running-job rows under the current schema; facts of a snapshot without a header stay hidden."""
    return Mart(spark, mart_root).read("active_jobs").select(
        "snapshot_key", "job_id", "job_key", "job_average_duration", "estimated_completion_date")


def latest_snapshot(spark: SparkSession, mart_root: str) -> DataFrame:
    return reports.latest_snapshot(Mart(spark, mart_root).read("snapshots"))


def snapshot_summary(spark: SparkSession, mart_root: str) -> DataFrame:
    mart = Mart(spark, mart_root)
    return reports.snapshot_summary(mart.read("snapshots"), mart.read("active_jobs"))


def snapshot_slice(spark: SparkSession, mart_root: str, first_key: int, last_key: int | None = None,
                   job_key=None, label: str | None = "slice", table: str = "active_jobs") -> DataFrame:
    rows = reports.snapshot_slice(Mart(spark, mart_root).read(table, first_key, last_key or first_key),
                                  first_key, last_key, job_key, label)
    if table == "active_jobs":
        rows = rows.select("snapshot_key", "job_id", "job_key", "job_duration", "estimated_completion_date",
                           *(["label"] if label is not None else []))
    return rows


def active_jobs_report(spark: SparkSession, mart_root: str, snapshot_key: int | None = None) -> DataFrame:
    """One snapshot's running jobs with their dimension name; the latest snapshot by default."""
    mart = Mart(spark, mart_root)
    key = mart.highest_key() if snapshot_key is None else snapshot_key
    return reports.active_jobs_report(mart.read("active_jobs", key, key), dimension.conform_dim(mart.dimension()),
                                      key)


def job_progress_timeline(spark: SparkSession, mart_root: str, job_key: int | None = None,
                          first_key: int | None = None, last_key: int | None = None) -> DataFrame:
    """One job across snapshots; by default the job followed in the most snapshots."""
    mart = Mart(spark, mart_root)
    facts = mart.read("active_jobs", first_key, last_key)
    if job_key is None:
        top = reports.most_followed_job(facts).first()
        job_key = None if top is None else top[0]
    return reports.job_progress_timeline(facts, mart.read("snapshots"), dimension.conform_dim(mart.dimension()),
                                         job_key, first_key, last_key)


def ever_active_jobs(spark: SparkSession, mart_root: str, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Jobs in any stored snapshot or running now, with the number of snapshots listing each."""
    tables = SchedulerTables(spark, source_dir)
    now = activity.monitored_jobs(tables.activity, tables.sessions, tables.excluded)
    return dimension.ever_active_jobs(Mart(spark, mart_root).read("active_jobs"), now)


def snapshot_register(spark: SparkSession, mart_root: str, as_of) -> DataFrame:
    """Append a header with the next key and the capture time; return that header."""
    mart = Mart(spark, mart_root)
    key = mart.register(as_of)
    return mart.read("snapshots", key, key)


def store_overrun_alerts(mart: Mart, first_key: int, last_key: int, factor: float = 1.0, min_runs: int = 1) -> None:
    """Store the overrun alerts of a range of snapshots, each under its own key; doing so again replaces them."""
    active, base = (mart.read(table, first_key, last_key) for table in ("active_jobs", "job_baseline"))
    mart.write_facts("long_running_alerts", forecast.long_running_jobs(active.drop("average_duration"), base, factor, min_runs),
                     list(range(first_key, last_key + 1)))


def overrun_alert_report(spark: SparkSession, mart_root: str) -> DataFrame:
    """Per run with stored alerts: since when, how often and by how much it was overdue, and whether it still runs.

    Snapshots that have no alerts stored yet get theirs first.
    """
    mart = Mart(spark, mart_root)
    last = mart.highest_key()
    stored = mart.raw("alerted_snapshots").agg(F.max("snapshot_key")).first()[0] or 0
    if last > stored:
        store_overrun_alerts(mart, stored + 1, last)
        mart.write_facts("alerted_snapshots", mart.read("snapshots", last, last))
    return reports.overrun_alert_report(mart.read("long_running_alerts"), mart.read("active_jobs", last, last), mart.dimension())


def mart_history_compact(spark: SparkSession, mart_root: str) -> DataFrame:
    """Each history row that the poll stream's snapshots hold, once for every unbroken range of snapshots holding it."""
    mart = Mart(spark, mart_root)
    heads = mart.read("snapshots")
    return reports.history_ranges(mart.history_store().finished("rows"), mart.read("active_jobs"), heads)


def snapshot_history(spark: SparkSession, mart_root: str, snapshot_key: int) -> DataFrame:
    """The history rows that one snapshot of the poll stream holds: those of its jobs that had ended by then."""
    mart = Mart(spark, mart_root)
    active = mart.read("active_jobs", snapshot_key, snapshot_key).select("job_id", "job_key")
    taken = mart.read("snapshots", snapshot_key, snapshot_key).select("created_date")
    return (mart.history_store().finished("rows").join(active, "job_id").join(F.broadcast(taken), F.col("end_date") <= F.col("created_date"))
            .drop("created_date", "visible_key"))


KEYED_FACTS = ("active_jobs", "active_step_history", "active_job_history", "job_baseline", "step_baseline")


def job_dim_rebuild(spark: SparkSession, mart_root: str, source_dir: str) -> DataFrame:
    """Rebuild the stored dimension from every job ever seen running and re-key the stored facts.

    Keys are renumbered from 1 in job id order with current catalog
    attributes. The old-to-new map is stored as ``job_key_map``. Each fact
    table gets its keys anew by job id, so a rebuild that stopped half way can
    be run again (a job that left the catalog keeps its rows with a NULL key).
    Every rewritten table is checkpointed first, because its plan reads the
    files being replaced.
    """
    mart = Mart(spark, mart_root)
    catalog = SchedulerTables(spark, source_dir).catalog
    rebuilt = checkpointed(dimension.job_dim_rebuild(mart.read("active_jobs"), catalog, mart.dimension()))
    key_map = rebuilt.filter(F.col("old_job_key").isNotNull()).select("old_job_key", "job_key")
    key_map.write.mode("overwrite").parquet(mart.path("job_key_map"))
    for table in KEYED_FACTS:
        if not mart.has(table):
            continue
        rekeyed = checkpointed(mart.raw(table).drop("job_key").join(rebuilt.select("job_id", "job_key"), "job_id", "left")
                               .select(*schemas.MART_SCHEMAS[table].fieldNames()))
        mart.write_facts(table, rekeyed)
    mart.overwrite_dimension(rebuilt.select(*schemas.JOBS.fieldNames()))
    return rebuilt.select("job_key", "job_id", "job_name", "created_date", "modified_date", "version_number",
                          "old_job_key")
