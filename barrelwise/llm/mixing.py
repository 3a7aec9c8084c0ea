"""Mix sources to target weights using capped water-filling and seeded resampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.llm.columns import index_range, with_lookup_columns, word_count
from barrelwise.operators.joins import lookup_join
from barrelwise.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping by source name, where unlisted sources have weight 0, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The total target size is
    `budget` times the corpus size, and no source is used more than `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add each document's number of `copies` and its source's `source_size` and `target` size.

    `size` defaults to the word count; nulls count as 0. Every document gets one copy per full epoch
    of its source. For the fractional epoch, documents are ordered by a seeded hash, and the prefix
    that comes closest to the target gets one extra copy. Each source is therefore within half a
    document of its target, and the result is deterministic across partitionings and reruns.

    A null source is treated like any other, and a source of size 0 gets no copies. Rows with the
    same id, including null, get the extra copy together or not at all. If the budget exceeds what
    `max_epochs` allows, every source is used up to its cap.
    """

    def build_columns(source_plan: Column) -> dict[str, Column]:
        copies = _num_copies(source_plan, config)
        return {
            "source_size": source_plan["size"],
            "target": source_plan["target"],
            "copies": copies,
        }

    return with_lookup_columns(
        documents, _source_key(), _plan_sources(documents, config, size), build_columns
    )


def mix_sources(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the mix described by `plan_mix`: one row per copy, with a zero-based `epoch`."""

    def build_columns(source_plan: Column) -> dict[str, Column]:
        return {"epoch": F.explode(index_range(_num_copies(source_plan, config)))}

    return with_lookup_columns(
        documents, _source_key(), _plan_sources(documents, config, size), build_columns
    )


def _source_key() -> Column:
    """Return a null-safe join key for `source`. Null fields in structs compare as equal."""
    return F.struct(F.col("source").alias("name"))


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id")


def _num_copies(source_plan: Column, config: MixConfig) -> Column:
    return source_plan["epochs"] + F.when(
        _sampling_hash(config) <= source_plan["last_draw"], 1
    ).otherwise(0)


def _plan_sources(
    documents: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    """Compute each source's size, target, full epochs and hash threshold for an extra copy."""
    size = F.zeroifnull(word_count("text") if size is None else size)
    hashed_docs = materialize(
        documents.select(
            _source_key().alias("key"),
            _sampling_hash(config).alias("draw"),
            size.alias("size"),
        )
    )
    sources = hashed_docs.groupBy("key").agg(F.sum("size").alias("size"))
    targets = materialize(
        _allocate_targets(sources, config)
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "size"))).cast("int")
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("size"))
    )
    thresholds = _find_sampling_thresholds(
        hashed_docs, targets.where("rest > 0").select("key", "rest")
    )
    value = F.struct("size", "target", "epochs", "last_draw").alias("value")
    return materialize(targets.join(thresholds, "key", "left").select("key", value))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` size. The unpartitioned windows process only one row per source.

    Sources saturate in order of their cap-to-weight ratio. With all preceding sources capped, the
    others share the remaining budget at some level per unit of weight. Redistributing the excess
    raises that level until it is feasible, and capping further sources would lower it, so the
    maximum level is the solution.
    """
    cap = F.col("size") * float(config.max_epochs)
    weight = F.col("weight")
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    saturation_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "key")
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = config.budget * F.sum("size").over(all_rows) - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    allocation = F.zeroifnull(weight * F.max("level").over(all_rows))
    return (
        sources.withColumn("weight", _source_weight(config.weights).cast("double"))
        .withColumn(
            "level",
            F.when(weight > 0, remaining_budget / F.greatest(remaining_weight, weight)),
        )
        .select("key", "size", F.least(cap, allocation).alias("target"))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("key.name")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), weight)
            for source, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0))
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.lit(list(weights))[source_index % len(weights)]


def _find_sampling_thresholds(
    hashed_docs: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold per source at which the cumulative size is closest to `rest`.

    To avoid sorting a whole source, sizes are aggregated into about sqrt(row count) hash range
    buckets, and only the bucket where the cumulative size reaches `rest` is searched.
    """
    bucket_bits = max(1, (hashed_docs.count().bit_length() + 1) // 2)
    bucketed_docs = hashed_docs.withColumn(
        "range", F.shiftright("draw", 64 - bucket_bits)
    )
    bucket_sizes = materialize(
        bucketed_docs.groupBy("key", "range").agg(F.sum("size").alias("size"))
    )
    cutoff_buckets = materialize(
        _find_cutoff_part(lookup_join(bucket_sizes, remainders, ["key"]), "range").drop(
            "size"
        )
    )
    candidates = (
        lookup_join(bucketed_docs, cutoff_buckets, ["key", "range"])
        .groupBy("key", "rest", "draw")
        .agg(F.sum("size").alias("size"))
    )
    threshold = F.when(2 * F.col("rest") >= F.col("size"), F.col("draw"))
    prev_hash = F.try_subtract("draw", F.lit(1))
    return _find_cutoff_part(candidates, "draw").select(
        "key", threshold.otherwise(prev_hash).alias("last_draw")
    )


def _find_cutoff_part(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row of each source where the cumulative size reaches `rest`.

    The returned `rest` is the remainder after subtracting the sizes of all preceding rows.
    """
    preceding = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remainder = F.col("rest") - F.zeroifnull(F.sum("size").over(preceding))
    return df.withColumn("rest", remainder).where("rest > 0 AND rest <= size")
