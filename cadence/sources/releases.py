"""Publishing several tables as one release, which readers see whole or not at all.

Every release of a table is a folder of its own.  The catalog has a view per table that shows the
release named last in a common log, and the log gets its row once all tables are written.  One small
file thus switches all tables at once, and a failed publish leaves readers where they were.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.storage import child_folders


@dataclass(frozen=True)
class Releases:
    """Releases below ``location``, read as views of the catalog database ``database``."""

    location: str
    database: str

    def publish(self, spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]) -> int:
        """Write the tables, given by name, and switch their views to them; returns the release's number.

        Numbers of failed attempts are not used again.  All releases must have the same tables and
        columns.  Older releases stay until their owner removes them.
        """
        begun = child_folders(spark, self.location, "*/release=*/*")
        number = 1 + max((int(name.removeprefix("release=")) for name in begun), default=0)
        columns = {}
        for name, df in tables:
            df.write.parquet(f"{self.location}/{name}/release={number}")
            columns[name] = ", ".join(f"`{column}`" for column in df.columns)
        spark.createDataFrame([(number,)], "release int").coalesce(1).write.mode("append").parquet(f"{self.location}/log")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, selected in columns.items():
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS SELECT {selected} FROM parquet.`{self.location}/{name}` "
                f"WHERE release = (SELECT max(release) FROM parquet.`{self.location}/log`)"
            )
        return number

    def current(self, spark: SparkSession) -> int:
        """The number of the release that readers see."""
        return spark.read.parquet(f"{self.location}/log").agg({"release": "max"}).first()[0]
