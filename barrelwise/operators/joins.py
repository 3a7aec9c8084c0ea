"""Skew-resistant joins for when one key dominates the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.layout import scatter
from barrelwise.operators.slices import RunningAggregate, Slices, sample_for_slices
from barrelwise.session import get_max_broadcast_bytes, get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit, using its JSON size as a conservative estimate.

    A stored table whose files alone exceed the limit is rejected without being scanned.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        plan.children().isEmpty()
        and df.inputFiles()
        and plan.stats().sizeInBytes() > max_bytes
    ):
        return False
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join skewed `facts` to a `lookup` table with few rows per key.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise. The lookup is
    read twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join with the hot keys of `facts` salted, replicating only their lookup rows."""
    keys = list(keys)
    sample, per_slice = sample_for_slices(
        facts.select(F.struct(*keys).alias("salted_key"))
    )
    if sample is None:
        return facts.join(lookup, keys, how)
    salt_counts = sample.groupBy("salted_key").agg(
        F.ceil(F.count("*") / per_slice).alias("salts")
    )
    skewed = salt_counts.where("salts > 1")
    # Collect once so both sides see the same hot keys. There are fewer of them than slices.
    hot_keys = F.broadcast(
        facts.sparkSession.createDataFrame(skewed.toArrow(), skewed.schema)
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def with_salts(df: DataFrame) -> DataFrame:
        # Struct equality is null-safe, so skewed null keys are salted too.
        return df.withColumn("salted_key", F.struct(*keys)).join(
            hot_keys, "salted_key", "left"
        )

    left = with_salts(facts).select(
        *facts.columns, F.pmod(scatter(facts), num_salts).alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    right = with_salts(lookup).select(*lookup.columns, all_salts.alias("salt"))
    return left.join(right, [*keys, "salt"], how).drop("salt")


def fully_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join with every key salted by a hash of `salt_by`, without sampling or broadcasting.

    A lookup row is replicated only for the salts that occur in its matching facts, so rare keys add
    no overhead. `facts` is read twice, the first time only for its keys.
    """
    num_salts = max(1, get_shuffle_partitions(facts.sparkSession) // 2)
    salted = facts.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    ts_col: str,
    series_ts_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest `series` row with the same `keys` at or before its timestamp.

    Unmatched events get nulls. If series rows share a timestamp, the greatest by the remaining
    columns is used. Both sides are unioned into one timeline and sliced, which avoids both a
    broadcast and a pairwise range join.
    """
    point = F.struct(series_ts_col, *series.drop(series_ts_col, *keys).columns).alias(
        "point"
    )
    points = series.dropna(subset=[*keys, series_ts_col]).select(
        *keys, F.col(series_ts_col).alias(ts_col), point
    )
    combined = events.unionByName(points, allowMissingColumns=True)
    # Series rows sort before events on ties. `turn` lets a single hot timestamp span slices.
    timeline = combined.withColumns(
        {"is_event": F.isnull("point"), "turn": scatter(combined)}
    )
    return (
        Slices.plan(timeline, keys, [ts_col, "is_event", "turn"])
        .with_running(timeline, in_force=RunningAggregate("max", F.col("point")))
        .where("is_event")
        .select(*events.columns, "in_force.*")
    )
