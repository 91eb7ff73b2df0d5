"""Warehouse tables: Parquet folders under a root folder, one folder per complete version of a table."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import Gold
from strata.schemas import TableSpec
from strata.session import delete_folder, folder_exists, new_workspace, rename_folder, subfolders
from strata.sources.extracts import conform

# Spark adds this file to a folder once all rows are in it.
COMPLETE = "_SUCCESS"


class Warehouse:
    """Tables of the layered warehouse, found by the warehouse's own path.

    A table is the folder ``{root}/{layer}/{table}`` with one subfolder per
    version; readers take the newest complete one.  A write makes a new
    version, so a failed write leaves the earlier rows readable, and running
    queries keep their files.  Versions that this object wrote itself are
    deleted once two newer ones exist; those of earlier applications stay.

    With ``names`` each written table can also be read by name in the session
    catalog, as ``{names}{layer}.{table}``.  The default "" gives
    ``gold.dim_customers`` and so on; None registers nothing.
    """

    def __init__(self, spark: SparkSession, root: str, names: str | None = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = names
        self._written: dict[tuple[str, str], list[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse", named: bool = False) -> "Warehouse":
        """A warehouse in a new folder under the session's shared checkpoint folder.

        Its tables have no names, or with ``named`` names of their own, so it
        never takes over those of a warehouse that others read.
        """
        names = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}_" if named else None
        return cls(spark, new_workspace(spark, label), names)

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        """The catalog name of a table."""
        return f"`{self.names or ''}{layer}`.`{table}`"

    def _versions(self, layer: str, table: str) -> list[str]:
        found = subfolders(self.spark, self.location(layer, table))
        return sorted(name for name in found if re.fullmatch(r"v\d{8}", name))

    def current(self, layer: str, table: str) -> str | None:
        """Folder of the newest complete version, or None before the first write."""
        for version in reversed(self._versions(layer, table)):
            path = f"{self.location(layer, table)}/{version}"
            if folder_exists(self.spark, f"{path}/{COMPLETE}"):
                return path
        return None

    def tables(self, layer: str) -> list[str]:
        """Names of the tables of a layer."""
        return sorted(t for t in subfolders(self.spark, f"{self.root}/{layer}") if self.current(layer, t))

    def write(self, df: DataFrame, layer: str, table: str, spec: TableSpec | None = None) -> int:
        """Replace ``layer.table`` with ``df`` and return the number of rows written.

        The rows are counted while they are written (an observed metric), so
        no second pass over the table is needed.

        With a ``spec`` the columns are bound by name to the declared types and
        strings wider than their declared width fail the write.
        """
        if spec is not None:
            df = conform(df, spec, by_position=False)
        last = self._versions(layer, table)[-1:]
        path = f"{self.location(layer, table)}/v{int(last[0][1:]) + 1 if last else 1:08d}"
        written = Observation(f"{layer}.{table}")
        (df.observe(written, F.count(F.lit(1)).alias("rows"))
           .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path))
        rows = int(written.get["rows"])
        if self.names is not None:
            self.register(layer, table)
        own = self._written.setdefault((layer, table), [])
        own.append(path)
        while len(own) > 2:
            delete_folder(self.spark, own.pop(0))
        return rows

    def append_once(self, df: DataFrame, layer: str, table: str, part: str, spec: TableSpec | None = None) -> None:
        """Add ``df`` to the current rows of ``layer.table``, unless ``part`` has been added already.

        The rows become visible together, when their finished folder is
        renamed.  Like Spark's stream checkpoints, this needs a file system
        that renames folders atomically.
        """
        if spec is not None:
            df = conform(df, spec, by_position=False)
        if self.current(layer, table) is None:
            self.write(self.spark.createDataFrame([], df.schema), layer, table)
        target = f"{self.current(layer, table)}/{part}"
        if folder_exists(self.spark, target):
            return
        staged = f"{self.current(layer, table)}/_staged-{part}-{uuid.uuid4().hex}"
        df.write.parquet(staged)
        rename_folder(self.spark, staged, target)
        if self.names is not None:
            self.spark.catalog.refreshTable(self.name(layer, table))

    def register(self, layer: str, table: str) -> None:
        """Point the catalog name of a table at its current version."""
        name, path = self.name(layer, table), self.current(layer, table)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.names}{layer}`")
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == self.read(layer, table).schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")

    def read(self, layer: str, table: str) -> DataFrame:
        """The current rows of a table; later writes do not change what the returned DataFrame reads."""
        path = self.current(layer, table)
        if path is None:
            raise FileNotFoundError(f"{self.location(layer, table)} holds no complete version of the table")
        return self.spark.read.option("recursiveFileLookup", "true").parquet(path)

    def gold(self) -> Gold:
        """The stored star schema, for running reports without rebuilding any layer."""
        return Gold(lambda: self.read("gold", "dim_customers"), lambda: self.read("gold", "dim_products"),
                    lambda: self.read("gold", "fact_sales"))
