"""Typed access to the source tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema.

    The explicit schema keeps Catalyst's column pruning and predicate pushdown
    intact (the scan reads only the columns a job projects) and rejects type
    drift at planning time.
    """
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy, typed DataFrames for every source table under ``base_dir``.

    Each property is a plain lazy scan; nothing is read until an action runs,
    and Catalyst prunes every scan to the columns and rows a job needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)

    @cached_property
    def hearings(self) -> DataFrame:
        return self.table("hearings")

    @cached_property
    def cases(self) -> DataFrame:
        return self.table("cases")

    @cached_property
    def docket_events(self) -> DataFrame:
        return self.table("docket_events")

    @cached_property
    def issued_documents(self) -> DataFrame:
        return self.table("issued_documents")

    @cached_property
    def party_deadlines(self) -> DataFrame:
        return self.table("party_deadlines")

    @cached_property
    def expert_exams(self) -> DataFrame:
        return self.table("expert_exams")

    @cached_property
    def lookups(self) -> DataFrame:
        return self.table("lookups")

    @cached_property
    def rooms(self) -> DataFrame:
        return self.table("rooms")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @cached_property
    def person_documents(self) -> DataFrame:
        return self.table("person_documents")

    @cached_property
    def holiday_rules(self) -> DataFrame:
        return self.table("holiday_rules")

    @cached_property
    def calendar_rules(self) -> DataFrame:
        """Holiday rules with a key, prolonged closures of courts and municipalities included."""
        return self.table("calendar_rules")

    @cached_property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    def lookup_domain(self, domain: str) -> DataFrame:
        """Rows of one lookup domain (id, descricao, in_ativo), broadcast."""
        lk = self.lookups.where(F.col("dominio") == domain).select("id", "descricao", "in_ativo")
        return F.broadcast(lk)
