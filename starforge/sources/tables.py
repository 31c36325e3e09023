"""A folder of Parquet tables registered in the session catalog with a quality tier.

Each table is written with overwrite into ``<root>/<name>`` and then registered as an external
table carrying ``quality`` (bronze, silver or gold) and the id of the refresh that wrote it.
Reading tables back by path cuts the lineage between pipeline stages, so each stage is planned
on its own and upstream work is never repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return f"`{name}`"


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files under ``path``, or no rows if there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class TableStore:
    """Durable tables under one root folder (normally below ``spark.checkpoint.dir``)."""

    def __init__(self, spark: SparkSession, root: str, refresh_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.refresh_id = refresh_id or uuid.uuid4().hex

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, tier: str) -> DataFrame:
        """Create the table or replace all its rows, label its tier, and return it read back."""
        path = self.path(name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        self.register(name, path, tier)
        return self.read(name)

    def register(self, name: str, path: str, tier: str, partitioned: bool = False) -> None:
        """(Re)register ``name`` over ``path`` with its tier; data files are never touched.

        Only a table that a store registered is replaced; any other of that name is an error.
        ``partitioned`` says that the files lie in ``column=value`` folders.
        """
        ident = _ident(name)
        if self.spark.catalog.tableExists(name) and "refresh_id" not in self.properties(name):
            raise ValueError(f"table {name} exists and was not made by a table store")
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.sql(
            f"CREATE TABLE {ident} USING parquet LOCATION '{path}' "
            f"TBLPROPERTIES ('quality' = '{tier}', 'refresh_id' = '{self.refresh_id}')"
        )

        if partitioned:
            self.spark.catalog.recoverPartitions(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect()
        return {r["key"]: r["value"] for r in rows}
