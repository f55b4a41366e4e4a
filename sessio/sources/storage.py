"""Sinks: named result copies, the keyed fact table, the append-only run log.

Everything is written as Parquet under a folder the caller passes in; the
default root is the cluster's shared ``spark.checkpoint.dir``. No writer overwrites
or deletes rows in place: a new version is written to a fresh folder and only then
becomes current, so a stop at any moment leaves the old one readable. The fact is
a table of Spark's catalog whose partitions point at such folders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.audit_chain import CHAIN_FIELDS, link_runs
from .schemas import FACT_SCHEMA, RUN_LOG_SCHEMA


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    A local session with no setting gets a private temporary folder (tests);
    a cluster session without the setting is an error, since a machine-local
    folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sessio-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run's output."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/sessio/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def materialize(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``df`` as a fixed copy and return the copy, so later reads never recompute it."""
    out = df if name is None else df.withColumn("resultado", F.lit(name))
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def checkpoint_table(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` to a fresh folder of the shared work root and reading it back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the small table at ``path``; earlier versions stay beside it."""
    df.write.parquet(f"{path}/{time.time_ns():020d}")
    return current_table(df.sparkSession, path, df.schema)


def current_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The latest version of the table at ``path`` that was written to its end, or no rows."""
    fs, p = _fs(spark, path)
    found = [f.getPath() for f in fs.listStatus(p)] if fs.exists(p) else []
    complete = [str(f) for f in found if path_exists(spark, f"{f}/_SUCCESS")]
    return spark.read.schema(schema).parquet(max(complete)) if complete else spark.createDataFrame([], schema)


# ---- keyed fact table ------------------------------------------------------------
FACT_KEYS = ("id_processo_audiencia", "versao_regra")
FACT_STORED_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "versao_regra"]
    + [
        T.StructField("dt_audiencia", T.TimestampNTZType(), True),
        T.StructField("id_execucao", T.StringType(), True),
        T.StructField("versao_regra", T.StringType(), True),
        T.StructField("mes", T.StringType(), True),
    ]
)
FACT_PARTITIONS = ("versao_regra", "mes")


def month_of_hearing() -> Column:
    return F.coalesce(F.date_format("dt_audiencia", "yyyy-MM"), F.lit("none"))


def partitions_of(rows: DataFrame) -> list[tuple[str, str]]:
    """Partitions that ``rows`` fall into: at most one for each version and month."""
    return [tuple(r) for r in rows.select(*FACT_PARTITIONS).distinct().collect()]


def is_in(partitions: list[tuple[str, str]]) -> Column:
    """Whether a row is of these partitions, as bounds on the partition columns that Spark prunes folders by."""
    by_version: dict[str, list[str]] = {}
    for version, month in partitions:
        by_version.setdefault(version, []).append(month)
    tests = [(F.col("versao_regra") == version) & F.col("mes").isin(months) for version, months in by_version.items()]
    return reduce(Column.__or__, tests, F.lit(False))


class DuplicateKeyError(ValueError):
    """An update batch holds the same key twice; nothing was written."""


class FactTable:
    """The classified fact, keyed by (hearing, rule version), partitioned by version and month.

    Besides the fact columns each row stores the hearing time (for the load
    watermark and range reloads) and the id of the run that wrote it last, so
    that replaying the same run does not count a reprocess twice.

    It is an external table of the session's catalog. Loads write whole partitions to new folders under
    ``path`` and then let the catalog point at them. To go on with a table in a later session, the
    catalog has to outlive sessions, as that of a metastore does.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or f"fato_{hashlib.md5(self.path.encode()).hexdigest()[:16]}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """The rows as they stand; later loads leave the files of this version alone."""
        return self.spark.table(self.name) if self.exists() else self.spark.createDataFrame([], FACT_STORED_SCHEMA)

    def _create(self) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_STORED_SCHEMA)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(FACT_PARTITIONS)}) LOCATION '{self.path}/_table'"
        )

    def _folders(self) -> dict[tuple[str, str], str]:
        """Folder of every partition in the catalog."""
        table = self.spark._jvm.org.apache.spark.sql.catalyst.TableIdentifier(self.name)
        found = self.spark._jsparkSession.sessionState().catalog().listPartitions(table, self.spark._jvm.scala.Option.empty())
        parts = [found.apply(i) for i in range(found.size())]
        return {tuple(p.spec().apply(c) for c in FACT_PARTITIONS): p.location().toString() for p in parts}

    def publish(self, rows: DataFrame, touched: list[tuple[str, str]]) -> None:
        """Let ``rows`` take the place of the ``touched`` partitions; one without rows disappears.

        Nothing changes before all rows are written. If the catalog fails half-way, the partitions
        point at their old folders again.
        """
        data = f"{self.path}/{time.time_ns():020d}"
        rows.select(FACT_STORED_SCHEMA.names).write.partitionBy(*FACT_PARTITIONS).parquet(data)
        self.point_at(data, touched)

    def point_at(self, data: str, touched: list[tuple[str, str]]) -> None:
        """Make the partition folders under ``data`` current for the ``touched`` partitions."""
        self._create()
        folder = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        places = {part: "/".join([data, *map(folder, FACT_PARTITIONS, part)]) for part in touched}
        before = self._folders()
        after = {part: place for part, place in places.items() if path_exists(self.spark, place)}
        try:
            self._move(before, {**{part: place for part, place in before.items() if part not in places}, **after})
        except Exception:
            self._move(self._folders(), before)
            raise

    def _move(self, before: dict[tuple[str, str], str], after: dict[tuple[str, str], str]) -> None:
        quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spec = lambda part: "PARTITION (" + ", ".join(f"{c} = {quoted(v)}" for c, v in zip(FACT_PARTITIONS, part, strict=True)) + ")"
        added = [f"{spec(part)} LOCATION {quoted(place)}" for part, place in after.items() if part not in before]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(added)}")
        for part, place in after.items():
            if part in before and before[part] != place:
                self.spark.sql(f"ALTER TABLE {self.name} {spec(part)} SET LOCATION {quoted(place)}")
        gone = [spec(part) for part in before if part not in after]
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(gone)}")

    def upsert(self, updates: DataFrame, run_id: str, now: dt.datetime) -> None:
        """Insert new keys with count 1; replace existing ones and add 1 to their count.

        Rows already written by ``run_id`` keep their count, so a retry of the
        same run is harmless. Duplicate keys in ``updates`` are rejected before
        anything is written. Only the (version, month) partitions holding an
        updated key, before or after, are rewritten.
        """
        dup = updates.groupBy(*FACT_KEYS).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise DuplicateKeyError("update batch holds a key more than once")
        upd = updates.withColumn("mes", month_of_hearing())
        versions = [r[0] for r in upd.select("versao_regra").distinct().collect()]
        if not versions:
            return
        cur = self.read().where(F.col("versao_regra").isin(*versions))
        keys = upd.select(*FACT_KEYS)
        old_parts = cur.join(keys, list(FACT_KEYS), "left_semi").select(*FACT_PARTITIONS)
        touched = partitions_of(upd.select(*FACT_PARTITIONS).unionByName(old_parts))
        cur_t = cur.where(is_in(touched))
        old = cur_t.select(
            *FACT_KEYS,
            F.col("nro_reprocessamento").alias("_old_n"),
            F.col("data_calculo").alias("_old_calc"),
            F.col("id_execucao").alias("_old_run"),
            F.col("data_ult_reprocessamento").alias("_old_ult"),
        )
        ts = F.lit(now).cast("timestamp")
        merged = upd.join(old, list(FACT_KEYS), "left").select(
            *[c for c in upd.columns if c not in ("nro_reprocessamento", "data_calculo", "data_ult_reprocessamento", "id_execucao")],
            F.when(F.col("_old_n").isNull(), F.lit(1))
            .when(F.col("_old_run") == run_id, F.col("_old_n"))
            .otherwise(F.col("_old_n") + 1)
            .cast("int")
            .alias("nro_reprocessamento"),
            F.coalesce(F.col("_old_calc"), ts).alias("data_calculo"),
            F.when(F.col("_old_run") == run_id, F.col("_old_ult")).otherwise(ts).alias("data_ult_reprocessamento"),
            F.lit(run_id).alias("id_execucao"),
        )
        untouched_rows = cur_t.join(keys, list(FACT_KEYS), "left_anti")
        self.publish(untouched_rows.unionByName(merged.select(*untouched_rows.columns)), touched)

    def prune(self, current: str) -> None:
        """Drop rows of other rule versions that were computed once and whose hearing has a ``current`` row.

        Every hearing keeps a row. Only partitions that lose rows are written again.
        """
        rows = self.read()
        newer = rows.where(F.col("versao_regra") == current).select(FACT_KEYS[0])
        once = (F.col("versao_regra") != current) & (F.col("nro_reprocessamento") == 1)
        gone = checkpoint_table(rows.where(once).join(newer, FACT_KEYS[0], "left_semi").select(*FACT_KEYS, "mes"), "superseded-rows")
        touched = partitions_of(gone)
        if touched:
            self.publish(rows.where(is_in(touched)).join(gone, list(FACT_KEYS), "left_anti"), touched)

    def replace_range(self, version: str, first: dt.date | None, last: dt.date | None, recomputed: DataFrame, run_id: str, now: dt.datetime) -> None:
        """Delete the version's rows whose hearing starts in [first, last] and insert ``recomputed``
        (restricted to that range) with count 1. A missing bound is open. Other rows are kept as they are."""
        in_range = F.lit(True)
        if first:
            in_range &= F.col("dt_audiencia") >= F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz")
        if last:
            in_range &= F.col("dt_audiencia") < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        ts = F.lit(now).cast("timestamp")
        new = recomputed.where(in_range).withColumns({
            "mes": month_of_hearing(), "nro_reprocessamento": F.lit(1), "data_calculo": ts,
            "data_ult_reprocessamento": ts, "id_execucao": F.lit(run_id),
        })
        current = self.read().where(F.col("versao_regra") == version)
        touched = partitions_of(current.where(in_range).select(*FACT_PARTITIONS).union(new.select(*FACT_PARTITIONS)))
        kept = current.where(is_in(touched) & ~in_range)
        self.publish(kept.unionByName(new.select(*kept.columns)), touched)


# ---- append-only run log -----------------------------------------------------------
class RunLog:
    """Append-only audit log of load runs.

    Appending an id again is a no-op, except that a success can follow a failure of the same id. Every
    record is stored with its link in the hash chain of its rule version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return self.read_linked().select(*RUN_LOG_SCHEMA.names)

    def read_linked(self) -> DataFrame:
        """The records with their stored links, as the audit of the chain needs them."""
        schema = T.StructType([*RUN_LOG_SCHEMA.fields, *CHAIN_FIELDS])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        self.spark.catalog.refreshByPath(self.path)
        return self.spark.read.schema(schema).parquet(self.path)

    def has_success(self, run_id: str) -> bool:
        return self.read().where((F.col("id_execucao") == run_id) & (F.col("status") == "SUCESSO")).limit(1).count() > 0

    def append(self, rows: DataFrame) -> None:
        new = rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])
        new = new.dropDuplicates(["id_execucao"])
        if path_exists(self.spark, self.path):
            known = self.read().select(F.col("id_execucao").alias("_id"), F.col("status").alias("_status"))
            again = (F.col("id_execucao") == F.col("_id")) & ((F.col("status") != "SUCESSO") | (F.col("_status") == "SUCESSO"))
            new = new.join(known, again, "left_anti")
        staged = checkpoint_table(link_runs(new, self.read_linked()), "runlog-staging")
        staged.write.mode("append").parquet(self.path)


def run_row(spark: SparkSession, **values) -> DataFrame:
    """One run-log row from keyword values; missing columns are NULL."""
    row = tuple(values.get(f.name) for f in RUN_LOG_SCHEMA.fields)
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


# ---- long-form metrics ---------------------------------------------------------------
METRIC_KEYS = ("id_execucao", "tipo_metrica")


def upsert_metrics(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Keyed upsert of long-form metric rows by (run, metric); returns the table after it."""
    kept = current_table(spark, path, rows.schema).join(rows.select(*METRIC_KEYS), list(METRIC_KEYS), "left_anti")
    return replace_table(kept.unionByName(rows), path)
