"""Outbox table of rendered digests awaiting delivery by a mail system."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelwise.session import get_shuffle_partitions


@dataclass(frozen=True)
class Outbox:
    """A Parquet table of (report_date, recipient, subject, html), partitioned by report date."""

    path: str

    def replace(self, report_date: date, digests: DataFrame) -> None:
        """Overwrite only the `report_date` partition, even if `digests` is empty."""
        writer = digests.select("recipient", "subject", "html").write.mode("overwrite")
        writer.parquet(f"{self.path}/report_date={report_date.isoformat()}")

    def replace_dates(self, digests: DataFrame) -> None:
        """Overwrite only the `report_date` partitions present in `digests`."""
        emails = digests.select("report_date", "recipient", "subject", "html")
        writer = emails.repartition(
            get_shuffle_partitions(emails.sparkSession), "report_date"
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy="report_date"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "recipient string, subject string, html string, report_date date"
        digests = spark.read.schema(schema).parquet(self.path)
        return digests.select("report_date", "recipient", "subject", "html")
