"""Licence detection using MinHash bands to retrieve candidates and containment to verify them.

Each text is split into overlapping windows of w shingles. Suppose a passage contains c of a
template's m shingles. In a given band, the template collides with a window if its minimum hash
comes from one of those c shingles and is also the minimum of that shingle's window. These c events
are mutually exclusive, and each has probability at least 1 / (m + w - 1). `ScanSettings.bands`
chooses enough bands to make a false negative unlikely for the shortest template. Each band is a
single hash, because a three-word notice has just one shingle; false positives only cost a
verification.

Windowing, banding, retrieval and verification run in a single codegen stage. The texts are never
shuffled, only the bounds and scores of the few verified passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.expressions import compute_once, let
from barrelwise.llm.columns import index_range, map_sliding_windows, words
from barrelwise.llm.license_templates import TEMPLATES, Template
from barrelwise.session import get_max_broadcast_bytes
from barrelwise.workspace import local_table


@dataclass(frozen=True)
class ScanSettings:
    """Licence scan parameters.

    `window` and `stride` are measured in shingles. `stretch` is the factor by which a passage may
    be longer than its template.
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    min_containment: float = 0.75
    stretch: float = 1.5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 1 <= self.stride < self.window:
            raise ValueError(
                "windows must overlap: the stride has to be less than the window"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed to meet `miss_probability` for the worst-case template size.

        Templates larger than the sizes checked here only have a higher collision probability.
        """
        sizes = range(1, math.ceil(1 / self.min_containment) + 1)
        collision_prob = min(
            max(1, self.min_containment * m) / (m + self.window - 1) for m in sizes
        )
        return math.ceil(math.log(self.miss_probability) / math.log(1 - collision_prob))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one (doc_id, license, containment, near_word) row per document and detected licence.

    Matches in the same family are ranked against each other only where their passages overlap. The
    score is the number of matched shingles minus the passage's excess length over the template, so
    fragments of two notices are not mistaken for a third. Ties are broken by higher containment,
    then by shorter passage; remaining ties are all kept. Each retained licence is reported with its
    best passage, which starts at word `near_word`. `containment` is the exact fraction of the
    template's shingles found in that passage.

    Case and punctuation are ignored. Null, empty and very short texts produce no rows, and a
    template with fewer words than a shingle matches nothing. Rows with the same id, including null,
    count as one document, but passages from different texts never suppress each other.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("content"), "text")
    shingled = compute_once(texts, shingles=_shingles(settings))
    probes = _window_bands(shingled, settings)
    batches = _batch_templates(
        templates, settings.bands, get_max_broadcast_bytes(spark)
    )
    collisions = reduce(
        DataFrame.union,
        (_verify_candidates(probes, batch, settings) for batch in batches),
    )
    matches = _resolve_overlaps(_find_passages(collisions, settings))
    rank_key = F.struct("score", "containment", (-F.col("first")).alias("earliness"))
    best_matches = matches.groupBy("doc_id", "family", "license").agg(
        F.max(rank_key).alias("best")
    )
    return best_matches.selectExpr(
        "doc_id", "license", "best.containment", "-best.earliness AS near_word"
    )


def _shingles(settings: ScanSettings) -> Column:
    tokens_expr = words(F.lower("text"), r"[\p{L}\p{N}]+")
    return let(
        tokens_expr,
        lambda tokens: map_sliding_windows(tokens, settings.shingle_words, F.xxhash64),
    )


def _explode_bands(settings: ScanSettings) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(settings.bands))).alias("band")


def _band_hash(shingle: Column) -> Column:
    return F.xxhash64(shingle.bitwiseXOR(F.col("band")))


def _window_bands(shingled: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return one MinHash row per window and band. Codegen passes `shingles` on without copying."""
    shingles = F.col("shingles")
    start = F.col("start")
    starts = F.explode(index_range(F.size(shingles), settings.stride)).alias("start")
    member_cols = {
        f"member_{offset}": F.coalesce(F.get(shingles, start + offset), shingles[start])
        for offset in range(settings.window)
    }
    min_hash = F.least(*(_band_hash(F.col(name)) for name in member_cols))
    return (
        shingled.select("doc_id", "content", "shingles", starts)
        .withColumns(member_cols)
        .select("*", _explode_bands(settings))
        .select("doc_id", "content", "shingles", "start", min_hash.alias("key"))
    )


def _batch_templates(
    templates: Sequence[Template], num_bands: int, max_bytes: int
) -> Iterator[list[Template]]:
    """Yield template batches whose index fits the broadcast limit. Each batch requires a scan."""
    batch: list[Template] = []
    batch_bytes = 0
    for template in templates:
        # Each 8-byte shingle needs at least two characters of text, and each band row is 32 bytes.
        template_bytes = 4 * len(template.text) + 32 * num_bands
        if batch and batch_bytes + template_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(template)
        batch_bytes += template_bytes
    yield batch


def _verify_candidates(
    probes: DataFrame, templates: list[Template], settings: ScanSettings
) -> DataFrame:
    """Return the MinHash collisions whose surrounding shingles meet the containment threshold."""
    templates_pdf = pd.DataFrame(templates).reset_index(names="template")
    templates_df = local_table(
        probes.sparkSession,
        templates_pdf,
        "template int, license string, family string, text string",
    )
    shingles = _shingles(settings)
    template_sets = compute_once(
        templates_df, wanted=F.array_distinct(shingles), length=F.size(shingles)
    ).drop("text")
    index = template_sets.select("template", "wanted", _explode_bands(settings)).select(
        "template", F.array_min(F.transform("wanted", _band_hash)).alias("key")
    )
    radius = F.ceil(F.size("wanted") * settings.stretch).cast("int")
    offset = F.greatest(F.col("start") - radius, F.lit(0))
    context = F.slice(
        "shingles", offset + 1, F.col("start") + settings.window + radius - offset
    )
    collisions = probes.join(F.broadcast(index), "key").join(
        F.broadcast(template_sets), "template"
    )
    return (
        _filter_by_containment(collisions, context, settings)
        .withColumns({"around": context, "offset": offset})
        .select(
            "doc_id",
            "content",
            "family",
            "license",
            "wanted",
            "length",
            "around",
            "offset",
        )
    )


def _filter_by_containment(
    df: DataFrame, shingles: Column, settings: ScanSettings
) -> DataFrame:
    """Add `shared` and `containment`, and keep rows whose `shingles` meet `min_containment`."""
    return (
        df.withColumn("shared", F.size(F.array_intersect("wanted", shingles)))
        .withColumn("containment", F.try_divide("shared", F.size("wanted")))
        .where(F.col("containment") >= settings.min_containment)
    )


def _find_passages(collisions: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return every span, from shingle `first` to `last`, that meets the containment threshold.

    A passage starts and ends with a run of the template's shingles. All such bounds are evaluated,
    because the widest span may include fragments of a neighbouring notice.
    """
    context = F.col("around")
    first = F.col("first")
    last = F.col("last")

    def find_run_boundaries(step: int) -> Column:
        hits = F.col("hits")
        return F.filter(
            hits, lambda hit, i: ~F.get(hits, i + step).eqNullSafe(hit + step)
        )

    hits = F.filter(
        index_range(F.size(context)), lambda i: F.array_contains("wanted", context[i])
    )
    spans = (
        compute_once(collisions, hits=hits)
        .withColumn("first", F.explode(find_run_boundaries(-1)))
        .withColumn("last", F.explode(find_run_boundaries(1)))
    )
    span_shingles = F.slice(context, first + 1, F.greatest(last - first + 1, F.lit(0)))
    excess = F.greatest(last - first + 1 - F.col("length"), F.lit(0))
    rank_key = F.struct(
        (F.col("shared") - excess).alias("score"),
        "containment",
        (first - last).alias("brevity"),
    )
    return (
        _filter_by_containment(spans.where(first <= last), span_shingles, settings)
        .withColumn("merit", rank_key)
        .withColumns({"first": first + F.col("offset"), "last": last + F.col("offset")})
        .select("doc_id", "content", "family", "license", "merit", "first", "last")
        .distinct()
    )


def _resolve_overlaps(passages: DataFrame) -> DataFrame:
    """Apply greedy non-maximum suppression to the passages of each licence family.

    A passage is dropped only if it overlaps a higher-ranked passage that was itself kept.
    """

    def append_unless_suppressed(acc: Column, candidate: Column) -> Column:
        def suppresses_candidate(other: Column) -> Column:
            overlaps = (other["first"] <= candidate["last"]) & (
                candidate["first"] <= other["last"]
            )
            return overlaps & (other["merit"] > candidate["merit"])

        return F.when(F.exists(acc, suppresses_candidate), acc).otherwise(
            F.array_append(acc, candidate)
        )

    keys = "doc_id", "content", "family"
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.struct("merit", "first", "last", "license")
    overlap_groups = (
        passages.withColumn("is_apart", F.col("first") > prev_max_end)
        .withColumn("contest", F.count_if("is_apart").over(window))
        .groupBy(*keys, "contest")
        .agg(F.sort_array(F.collect_list(passage), asc=False).alias("rivals"))
    )
    selected = F.inline(
        F.aggregate(
            "rivals", F.array_repeat(F.get("rivals", 0), 0), append_unless_suppressed
        )
    )
    return overlap_groups.select(*keys, selected).select(
        *keys, "license", "merit.*", "first"
    )
