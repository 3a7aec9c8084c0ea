"""Reconcile the manually maintained watchlist with detected breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.joins import as_of_join
from barrelwise.plans.indicators.breaches import with_breach_run_ids
from barrelwise.workspace import materialize


def reconcile_breaches(
    readings: DataFrame, rules: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Label breach episodes `logged` or `missed`, and entries outside any episode `unmatched`.

    An episode matches its indicator's entries in the interval [started_at, ended_at). Each episode
    row has the match count (`entries`), the earliest matching entry and the delay to that entry.
    Episodes never overlap, so an as-of join to the most recently started episode is sufficient.
    """
    episodes = materialize(
        with_breach_run_ids(readings, rules)
        .groupBy("kri_id", "run")
        .agg(
            F.expr("min(struct(ts, reading_id)) FILTER (WHERE breach)").alias("first"),
            F.expr("min(ts) FILTER (WHERE NOT breach)").alias("ended_at"),
        )
        .where("first IS NOT NULL")
        .selectExpr("kri_id", "first.ts AS started_at", "ended_at", "first.reading_id")
    )
    nonempty_episodes = episodes.where("ended_at IS DISTINCT FROM started_at")
    entries = watchlist.select("entry_id", "kri_id", "ts").dropna()
    episode_id = F.when(
        F.isnull("ended_at") | (F.col("ts") < F.col("ended_at")), F.col("reading_id")
    )
    joined_entries = materialize(
        as_of_join(entries, nonempty_episodes, "ts", "started_at", ["kri_id"]).select(
            *entries.columns, episode_id.alias("reading_id")
        )
    )
    matches = joined_entries.groupBy("reading_id").agg(
        F.count("*").alias("entries"),
        F.min(F.struct("ts", "entry_id")).alias("earliest"),
    )
    labeled_episodes = episodes.join(matches, "reading_id", "left").selectExpr(
        "if(entries IS NULL, 'missed', 'logged') AS status",
        "kri_id",
        "started_at AS ts",
        "reading_id",
        "earliest.entry_id",
        "coalesce(entries, 0) AS entries",
        "timestampdiff(MICROSECOND, started_at, earliest.ts) / 1e6 AS delay_seconds",
    )
    unmatched = joined_entries.where("reading_id IS NULL").withColumn(
        "status", F.lit("unmatched")
    )
    return labeled_episodes.unionByName(unmatched, allowMissingColumns=True)
