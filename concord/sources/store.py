"""The store: Parquet tables under one root folder, published in the catalog.

A store holds the vocabulary (``concept``), ``participant``,
``reported_ethnicity`` and ``predicted_ancestry``, plus two logs written by
loads: ``quarantine/<load>`` (rejected rows with a reason) and
``loads/<run>/<table>`` (the rows each run appended). Each table is a folder
of Parquet files at ``<root>/<table>``; the catalog gets external tables over
those folders and the resolved-ethnicity view, so the store can be queried
with Spark SQL.

Parquet enforces no keys and has no MERGE, so every load validates before
its first write, stages what it will write, and only then replaces or
appends. Participants lie in hash buckets and reports in one folder per year,
so a load reads and rewrites only the buckets and years it touches. What it
replaces is written whole beside the old files before these are moved away.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from concord import schemas
from concord.functions.bins import hash_bucket
from concord.operators.resolve import resolution_sql
from concord.operators.vocabulary import concept_uid
from concord.policy import DEFAULT_POLICY, ResolutionPolicy

log = logging.getLogger(__name__)

STORE_TABLES = {
    "concept": schemas.CONCEPT,
    "participant": schemas.PARTICIPANT,
    "reported_ethnicity": schemas.REPORTED_ETHNICITY,
    "predicted_ancestry": schemas.PREDICTED_ANCESTRY,
}
RESOLVED_VIEW = "vw_participant_ethnicity"
SNAPSHOT_TABLES = ("concept", "participant", "reported_ethnicity")
# What loads keep beside the tables.
LOG_FOLDERS = ("replaced", "replaced-parts", "staging", "loads", "quarantine")
# The folders within a table: participants by hash of their id, reports by year.
PART_COLUMNS = {"participant": "bucket", "reported_ethnicity": "report_year"}
# The folder of rows whose part is null, as Spark names it.
NO_PART = "__HIVE_DEFAULT_PARTITION__"


class StoreExistsError(RuntimeError):
    """A store was created where one already exists."""


class DuplicateConceptError(ValueError):
    """A vocabulary load repeats a (concept_code, codesystem) pair."""


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    p, fs = fs_path(spark, path)
    fs.delete(p, True)


@dataclass(frozen=True)
class Store:
    """A store rooted at ``root`` and published as catalog ``database``.

    ``buckets`` is the number of parts that participants are kept in; keep it
    for the life of the store, and choose it so that a part is quickly rewritten.
    """

    root: str
    database: str = "concord"
    buckets: int = 16

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        restore_table(spark, self, table)
        return (spark.read.schema(STORE_TABLES[table]).option("recursiveFileLookup", True)
                .parquet(self.path(table)))

    def table_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path("concept"))


def _part_of(store: Store, table: str) -> Column:
    """The part that a row of a table in parts belongs to."""
    return (hash_bucket("id", store.buckets) if table == "participant"
            else F.year("source_date")).alias(PART_COLUMNS[table])


def writer(store: Store, table: str, rows: DataFrame) -> DataFrameWriter:
    """A writer of ``rows`` in the table's layout.

    Rows are first dealt out by part: a large part is split over several tasks,
    and small ones share one, so no part ends up in many small files.
    """
    if table not in PART_COLUMNS:
        return rows.write
    part = PART_COLUMNS[table]
    return rows.select("*", _part_of(store, table)).hint("rebalance", part).write.partitionBy(part)


def in_parts(spark: SparkSession, store: Store, table: str) -> bool:
    """Whether all of a table's files lie in its parts.

    Rows that SQL statements insert lie beside them, until a part of the table
    is next replaced.
    """
    path, fs = fs_path(spark, store.path(table))
    return not any(f.isFile() and f.getPath().getName().endswith(".parquet")
                   for f in fs.listStatus(path))


def _in(column: Column, parts: list[int | None]) -> Column:
    """Whether a part is one of ``parts``, where None is the part of rows without a year."""
    found = column.isin([p for p in parts if p is not None])
    return found | column.isNull() if None in parts else found


def read_parts(spark: SparkSession, store: Store, table: str,
               parts: list[int | None]) -> DataFrame:
    """The rows in ``parts`` of a table; the scan lists only the folders of these parts."""
    restore_table(spark, store, table)
    column = PART_COLUMNS[table]
    if not in_parts(spark, store, table):
        return store.read(spark, table).where(_in(_part_of(store, table), parts))
    return (spark.read.schema(StructType([*STORE_TABLES[table], StructField(column, IntegerType())]))
            .parquet(store.path(table)).where(_in(F.col(column), parts)).drop(column))


def touched_parts(store: Store, table: str, rows: DataFrame) -> list[int | None]:
    """The parts that ``rows`` fall in: at most the buckets of the store or the years of a calendar."""
    return [r[0] for r in rows.select(_part_of(store, table)).distinct().collect()]


def seed_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Vocabulary rows ``(concept_code, codesystem, description)`` with a uid each."""
    return vocabulary.select(concept_uid(F.col("codesystem"), F.col("concept_code")).alias("uid"),
                             "concept_code", "codesystem", "description")


def check_unique_concepts(concepts: DataFrame) -> None:
    """Raise :class:`DuplicateConceptError` if a (code, code system) pair repeats."""
    dupes = (concepts.groupBy("concept_code", "codesystem").count()
             .where(F.col("count") > 1).limit(5).collect())
    if dupes:
        raise DuplicateConceptError(
            "repeated (concept_code, codesystem): "
            + ", ".join(f"({r['concept_code']!r}, {r['codesystem']!r})" for r in dupes))


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], STORE_TABLES[table])


def _registered_at(spark: SparkSession, store: Store, table: str) -> str | None:
    """The folder the catalog holds for a table of the store's database, if any."""
    if not spark.catalog.tableExists(f"{store.database}.{table}"):
        return None
    return spark.sql(f"DESCRIBE FORMATTED {store.table_name(table)}").where(
        "col_name = 'Location'").first()["data_type"]


def _same_folder(spark: SparkSession, one: str, other: str) -> bool:
    return (fs_path(spark, one)[0].toUri().getPath()
            == fs_path(spark, other)[0].toUri().getPath())


def publish(spark: SparkSession, store: Store, policy: ResolutionPolicy = DEFAULT_POLICY) -> None:
    """Register the store's tables and resolved view in the session catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}`")
    for table, schema in STORE_TABLES.items():
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + " DEFAULT false" * (f.name == "in_ngrl")
            for f in schema)
        held = _registered_at(spark, store, table)
        if held is None:
            spark.sql(f"CREATE TABLE {store.table_name(table)} ({columns}) USING parquet "
                      f"OPTIONS (recursiveFileLookup 'true') LOCATION '{store.path(table)}'")
        elif not _same_folder(spark, held, store.path(table)):
            raise StoreExistsError(f"database {store.database} names the store at {held}")
        spark.sql(f"REFRESH TABLE {store.table_name(table)}")
    view_sql = resolution_sql(policy, reports=store.table_name("reported_ethnicity"),
                              concept=store.table_name("concept"))
    spark.sql(f"CREATE OR REPLACE VIEW {store.table_name(RESOLVED_VIEW)} AS {view_sql}")


def create_store(spark: SparkSession, store: Store, vocabulary: DataFrame | None = None,
                 exist_ok: bool = False) -> tuple[DataFrame, int]:
    """Create an empty store and seed its vocabulary.

    ``vocabulary`` holds ``concept_code, codesystem, description`` rows (any
    ``uid`` column is ignored); each gets a new uid. Creating a store where
    one exists fails before anything is written unless ``exist_ok`` is set, in
    which case the existing store is only published. Returns the seeded
    vocabulary and its row count.
    """
    if store.exists(spark):
        if not exist_ok:
            raise StoreExistsError(f"a store already exists at {store.root}")
        publish(spark, store)
        concepts = store.read(spark, "concept")
        return concepts, concepts.count()
    seeded = (seed_vocabulary(vocabulary.select("concept_code", "codesystem", "description"))
              if vocabulary is not None else _empty(spark, "concept"))
    check_unique_concepts(seeded)
    for table in ("participant", "reported_ethnicity", "predicted_ancestry"):
        writer(store, table, _empty(spark, table)).mode("errorifexists").parquet(store.path(table))
    seeded.write.mode("errorifexists").parquet(store.path("concept"))
    publish(spark, store)
    concepts = store.read(spark, "concept")
    n = concepts.count()
    log.info("seeded %d concepts into %s", n, store.root)
    return concepts, n


def open_store(spark: SparkSession, store: Store) -> Store:
    """Publish an existing store in this session's catalog."""
    if not store.exists(spark):
        raise FileNotFoundError(f"no store at {store.root}")
    publish(spark, store)
    return store


def drop_store(spark: SparkSession, store: Store) -> DataFrame:
    """Remove the store's view and tables; a new store can then be created at its root.

    The catalog objects go if they belong to this store. Its table and log
    folders move to ``dropped/<time>`` under its root, where they stay until
    the storage's own retention removes them: nothing is deleted here. The
    vocabulary moves last, so a drop that stopped halfway can be repeated.
    Returns what was dropped as ``(name, kind)``.
    """
    dropped = []
    held = _registered_at(spark, store, "concept")
    if held is not None and _same_folder(spark, held, store.path("concept")):
        present = {t.name for t in spark.catalog.listTables(store.database)}
        if RESOLVED_VIEW in present:
            spark.sql(f"DROP VIEW IF EXISTS {store.table_name(RESOLVED_VIEW)}")
            dropped.append((RESOLVED_VIEW, "view"))
        for table in STORE_TABLES:
            if table in present:
                spark.sql(f"DROP TABLE IF EXISTS {store.table_name(table)}")
                dropped.append((table, "table"))
        spark.sql(f"DROP DATABASE IF EXISTS `{store.database}`")
        dropped.append((store.database, "database"))
    if store.exists(spark):
        retired, fs = fs_path(spark, store.path(f"dropped/{time.time_ns():020d}"))
        fs.mkdirs(retired)
        tables = sorted(STORE_TABLES, key=lambda table: table == "concept")
        for folder in (*LOG_FOLDERS, *tables):
            path, _ = fs_path(spark, store.path(folder))
            if fs.exists(path):
                if not fs.rename(path, fs_path(spark, f"{retired}/{folder}")[0]):
                    raise OSError(f"can't move {store.path(folder)}")
                dropped.append((folder, "folder"))
    return spark.createDataFrame(dropped, "name string, kind string")


def load_concepts(spark: SparkSession, store: Store, vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Append vocabulary rows to the store's concept table, each with a new uid.

    Fails, loading nothing, if the rows repeat a (code, code system) pair or
    hold one the store already has. Returns the loaded rows and their count.
    """
    seeded = seed_vocabulary(vocabulary.select("concept_code", "codesystem", "description"))
    check_unique_concepts(seeded)
    held = (seeded.join(store.read(spark, "concept"), ["concept_code", "codesystem"], "left_semi")
            .limit(5).collect())
    if held:
        raise DuplicateConceptError(
            "concepts already in the store: "
            + ", ".join(f"({r['concept_code']!r}, {r['codesystem']!r})" for r in held))
    run = uuid.uuid4().hex
    logged = store.path(f"loads/{run}/concept")
    seeded.write.parquet(logged)
    loaded = spark.read.schema(schemas.CONCEPT).parquet(logged)
    loaded.write.mode("append").parquet(store.path("concept"))
    n = loaded.count()
    log.info("loaded %d concepts into %s", n, store.root)
    return loaded, n


def _restore(spark: SparkSession, place: str, versions_in: str) -> None:
    path, fs = fs_path(spark, place)
    before, _ = fs_path(spark, versions_in)
    if not fs.exists(path) and fs.exists(before):
        versions = sorted(str(f.getPath()) for f in fs.listStatus(before))
        if versions:
            fs.rename(fs_path(spark, versions[-1])[0], path)


def restore_table(spark: SparkSession, store: Store, table: str) -> None:
    """Put the last version of a table or part back if a stop left none in its place."""
    _restore(spark, store.path(table), store.path(f"replaced/{table}"))
    parts, fs = fs_path(spark, store.path(f"replaced-parts/{table}"))
    if fs.exists(parts):
        for part in fs.listStatus(parts):
            name = part.getPath().getName()
            _restore(spark, store.path(f"{table}/{name}"), f"{parts}/{name}")


def replace_table(spark: SparkSession, store: Store, table: str, rows: DataFrame) -> None:
    """Replace a store table with ``rows``, which may be computed from it.

    The new version is written whole to a folder of its own. Only then is the
    old one moved to ``replaced/<table>`` and the new one moved in its place. A
    stop before that leaves the old table as it was, and one between the two
    moves is undone when the table is next read. Old versions are kept until
    the storage's own retention removes them.
    """
    staging = store.path(f"staging/{table}-{uuid.uuid4().hex}")
    writer(store, table, rows).parquet(staging)
    retired, fs = fs_path(spark, store.path(f"replaced-parts/{table}"))
    if fs.exists(retired):  # they belong to the version that is replaced
        fs.rename(retired, fs_path(spark, store.path(f"staging/{table}-parts-{uuid.uuid4().hex}"))[0])
    path, fs = fs_path(spark, store.path(table))
    new, _ = fs_path(spark, staging)
    old, _ = fs_path(spark, store.path(f"replaced/{table}/{time.time_ns():020d}"))
    fs.mkdirs(old.getParent())
    if not fs.rename(path, old):
        raise OSError(f"can't move {store.path(table)}")
    if not fs.rename(new, path):
        restore_table(spark, store, table)
        raise OSError(f"can't move {staging}")
    refresh(spark, store, table)


def replace_parts(spark: SparkSession, store: Store, table: str, rows: DataFrame,
                  parts: list[int | None]) -> None:
    """Replace ``parts`` of a table by ``rows``, which may be computed from them.

    All other parts keep their files. The new rows are written whole first. A
    stop while the parts are exchanged leaves each of them as it was before or
    as it is after, so the caller repeats a replacement that has the same result.
    """
    if not in_parts(spark, store, table):
        elsewhere = store.read(spark, table).where(~F.coalesce(
            _in(_part_of(store, table), parts), F.lit(False)))
        replace_table(spark, store, table, elsewhere.unionByName(rows))
        return
    staging = store.path(f"staging/{table}-{uuid.uuid4().hex}")
    writer(store, table, rows).parquet(staging)
    for part in parts:
        folder = f"{PART_COLUMNS[table]}={NO_PART if part is None else part}"
        place, fs = fs_path(spark, store.path(f"{table}/{folder}"))
        new, _ = fs_path(spark, f"{staging}/{folder}")
        if not fs.exists(new):  # nothing is left of this part
            fs.mkdirs(new)
        if fs.exists(place):
            old, _ = fs_path(spark, store.path(
                f"replaced-parts/{table}/{folder}/{time.time_ns():020d}"))
            fs.mkdirs(old.getParent())
            if not fs.rename(place, old):
                raise OSError(f"can't move {place}")
        if not fs.rename(new, place):
            restore_table(spark, store, table)
            raise OSError(f"can't move {new}")
    refresh(spark, store, table)


def refresh(spark: SparkSession, store: Store, table: str) -> None:
    """Let SQL over the store see a table's new files."""
    if spark.catalog.tableExists(f"{store.database}.{table}"):
        spark.sql(f"REFRESH TABLE {store.table_name(table)}")


def log_rows(spark: SparkSession, store: Store, run: str, table: str, rows: DataFrame,
             schema) -> DataFrame:
    """Write the rows a run will append to ``loads/<run>/<table>`` and read them back.

    A complete log is kept when its run is repeated: the store may hold some of
    its rows by then, and they still belong to this run.
    """
    path = store.path(f"loads/{run}/{table}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stage(spark: SparkSession, store: Store, run: str, name: str, rows: DataFrame) -> DataFrame:
    """Write intermediate rows of a run to ``loads/<run>/<name>`` and read them back.

    Later steps of the run then read the written rows instead of recomputing
    them; the plan's lineage stops here, and the rows survive the loss of the
    executors that computed them.
    """
    path = store.path(f"loads/{run}/{name}")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_rows(store: Store, table: str, rows: DataFrame, run: str | None = None) -> None:
    """Add rows to a store table.

    With ``run``, they go to a folder of that run, which a repeat of the run
    writes anew. This keeps a table without a key free of doubled rows.
    """
    if run is None:
        writer(store, table, rows).mode("append").parquet(store.path(table))
    else:
        rows.write.mode("overwrite").parquet(store.path(f"{table}/run-{run}"))
    refresh(rows.sparkSession, store, table)


def quarantine(store: Store, load: str, run: str, rows: DataFrame) -> DataFrame:
    """Write a run's rejected rows, with their reason, to the load's quarantine log.

    Each run owns the folder ``quarantine/<load>/run_id=<run>``, which a retry
    of the same run overwrites; reading ``quarantine/<load>`` gives every run
    with its ``run_id``. Returns this run's rows as written.
    """
    path = store.path(f"quarantine/{load}/run_id={run}")
    rows.write.mode("overwrite").parquet(path)
    return (rows.sparkSession.read.schema(rows.schema).parquet(path)
            .withColumn("run_id", F.lit(run)))


def bootstrap_store(spark: SparkSession, tables_dir: str, root: str, database: str | None = None,
                    tables: tuple[str, ...] = SNAPSHOT_TABLES) -> Store:
    """A new store at ``root`` holding copies of ``tables`` from ``tables_dir``, others empty.

    The vocabulary keeps its uids, since the copied reports refer to them.
    Used to load into, or replay against, a snapshot of an existing store
    without touching the snapshot.
    """
    from concord.sources.tables import read_table
    store = Store(root, database or f"store_{uuid.uuid4().hex[:12]}")
    if store.exists(spark):
        raise StoreExistsError(f"a store already exists at {root}")
    for table in STORE_TABLES:
        rows = read_table(spark, tables_dir, table) if table in tables else _empty(spark, table)
        writer(store, table, rows).mode("errorifexists").parquet(store.path(table))
    publish(spark, store)
    return store


# The seeded vocabulary as SQL over a concept table, used to cross-check the
# seeding on another engine.
SEEDED_VOCABULARY_SQL = """
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                 substr(h, 21, 12)) AS uid,
       concept_code, codesystem, description
FROM (SELECT md5(concat_ws(':', length(codesystem), codesystem, concept_code)) AS h, concept_code, codesystem,
             description FROM concept) v
"""
