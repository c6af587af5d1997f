"""Each customer's first active and engaged day, kept in a stored table that new days extend.

A new day needs its own sessions, the stored table and the session ids counted before, which tell a
repeated id from a new one; earlier sessions are not read again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.config import DEFAULT_WINDOW, ENGAGED_MIN_SESSIONS, AnalysisWindow
from cadence.functions.timestamps import utc_date
from cadence.operators.kpis import first_paid_days
from cadence.operators.sessions import START_TS, in_window
from cadence.sources.storage import child_folders

STATE = "customer_id bigint, active_day date, engaged_day date, sessions bigint"
COUNTED = "customer_id bigint, session_id bigint, day date"


@dataclass(frozen=True)
class Milestones:
    """The table below ``location``, with a version per addition of days; the latest complete one counts."""

    location: str
    first_day: dt.date = DEFAULT_WINDOW.first_day
    min_sessions: int = ENGAGED_MIN_SESSIONS

    def through(self, spark: SparkSession) -> dt.date | None:
        """The last day that the table covers; None before the first addition."""
        done = child_folders(spark, f"{self.location}/customers", "through=*/_SUCCESS")
        return dt.date.fromisoformat(done[-1].removeprefix("through=")) if done else None

    def state(self, spark: SparkSession) -> DataFrame:
        """Customers with a session so far: first active and engaged day, and distinct sessions."""
        through = self.through(spark)
        return spark.read.schema(STATE).parquet(f"{self.location}/customers/through={through}") if through else spark.createDataFrame([], STATE)

    def add_days(self, sessions: DataFrame, last_day: dt.date) -> bool:
        """Add the days after the covered ones up to ``last_day``; whether there were any.

        A day counts as it is when added.  Sessions of it that land afterwards do not change the table.
        """
        spark, through = sessions.sparkSession, self.through(sessions.sparkSession)
        first = through + dt.timedelta(days=1) if through else self.first_day
        if last_day < first:
            return False
        days = in_window(sessions, AnalysisWindow(first, last_day)).groupBy("customer_id", "session_id").agg(F.min(utc_date(F.col(START_TS))).alias("day"))
        added = f"{self.location}/counted/through={last_day}"
        if through:
            done = child_folders(spark, f"{self.location}/counted", "through=*/_SUCCESS")
            earlier = [f"{self.location}/counted/{name}" for name in done if name <= f"through={through}"]
            counted = spark.read.schema(COUNTED).parquet(*earlier).select(F.col("customer_id").alias("c"), F.col("session_id").alias("s"))
            same = days["customer_id"].eqNullSafe(counted["c"]) & (days["session_id"] == counted["s"])
            days = days.join(counted, same, "left_anti")
        days.write.mode("overwrite").parquet(added)
        new = spark.read.schema(COUNTED).parquet(added).groupBy("customer_id", "day").agg(F.count("session_id").alias("sessions"))
        before = self.state(spark).withColumn("day", F.lit(None).cast("date"))
        rows = before.unionByName(new.withColumns({"active_day": F.col("day"), "engaged_day": F.lit(None).cast("date")}))
        so_far = F.sum("sessions").over(Window.partitionBy("customer_id").orderBy("day"))
        reached = F.min(F.when(F.col("so_far") >= self.min_sessions, F.col("day")))
        (
            rows.withColumn("so_far", so_far).groupBy("customer_id")
            .agg(
                F.min("active_day").alias("active_day"), F.coalesce(F.min("engaged_day"), reached).alias("engaged_day"),
                F.sum("sessions").alias("sessions"),
            )
            .write.mode("overwrite").parquet(f"{self.location}/customers/through={last_day}")
        )
        return True

    def with_paid_day(self, subscriptions: DataFrame) -> DataFrame:
        """The table with each customer's first day on a paid, live plan among the covered ones."""
        spark = subscriptions.sparkSession
        state, through = self.state(spark), self.through(spark) or self.first_day
        paid = first_paid_days(subscriptions, AnalysisWindow(self.first_day, through)).withColumnRenamed("customer_id", "holder")
        return state.join(paid, state["customer_id"].eqNullSafe(paid["holder"]), "left").select("customer_id", "active_day", "engaged_day", "paid_day")
