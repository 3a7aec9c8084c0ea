"""Line-level deduplication: remove the lines that a site repeats on too many of its pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.llm.columns import index_range, null_to_empty, with_lookup_columns
from barrelwise.operators.joins import lookup_join
from barrelwise.workspace import materialize

# A site rotates many headers and footers, so each appears on only a small fraction of its pages.
MAX_SHARE = 0.005
MIN_PAGES = 3


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def remove_boilerplate(
    documents: DataFrame,
    host: Column,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove each host's boilerplate lines from its documents, and add `n_lines_removed`.

    A line is boilerplate if it appears on more than `max_share` of the host's pages and on at least
    `min_pages` pages; the minimum protects small sites. Lines are split on line feeds and compared
    with surrounding whitespace trimmed. Blank lines and null texts are preserved. `n_chars` is
    updated if present.

    A text duplicated widely across its host would lose every copy, including the original. With
    `spare_originals`, a page keeps the boilerplate lines for which it has the lowest id on its
    host, if they make up more than half of its characters.

    Every row counts as a page, including duplicate rows. Ids may be null, but such a page is never
    treated as an original. Rows with a null host are grouped as one site.
    """

    def derive_columns(marks: Column) -> dict[str, Column]:
        to_remove = let(
            F.split("text", "\n"), lambda lines: _positions_to_remove(lines, marks)
        )
        n_removed = F.when(marks.isNull(), 0).otherwise(F.size(to_remove)).cast("long")
        return {**_cleaned_columns(documents, marks), "n_lines_removed": n_removed}

    marks_df = _find_boilerplate_lines(
        documents, host, max_share, min_pages, spare_originals
    )
    return with_lookup_columns(documents, _page_key(host), marks_df, derive_columns)


def drop_boilerplate(
    documents: DataFrame,
    host: Column,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    spare_originals: bool = False,
) -> DataFrame:
    """Like `remove_boilerplate`, but omit the count and drop pages that are only boilerplate."""

    def has_content(marks: Column) -> Column:
        return marks.isNull() | _remove_marked_lines(marks).rlike(r"\S")

    marks_df = _find_boilerplate_lines(
        documents, host, max_share, min_pages, spare_originals
    )
    return with_lookup_columns(
        documents,
        _page_key(host),
        marks_df,
        partial(_cleaned_columns, documents),
        has_content,
    )


def _page_key(host: Column) -> Column:
    """Build the join key. The hash disambiguates shared ids; the id avoids skew from duplicates."""
    content_hash = F.xxhash64(host.isNull(), host, "text")
    return F.struct(F.col("doc_id").alias("id"), content_hash.alias("content"))


def _find_boilerplate_lines(
    documents: DataFrame,
    host: Column,
    max_share: float,
    min_pages: int,
    spare_originals: bool,
) -> DataFrame:
    """Return boilerplate `positions` per affected page, and first occurrences it may keep (`firsts`).

    Only hashes are shuffled, not the text.
    """
    # Wrap the key in a struct for null-safe equality.
    site = F.struct(host.alias("host")).alias("site")
    line_hashes = F.transform(F.split("text", "\n"), _line_hash).alias("lines")
    pages_df = materialize(
        documents.select(site, _page_key(host).alias("key"), line_hashes)
    )
    site_counts_df = materialize(
        pages_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    repeated_lines_df = materialize(
        pages_df.select(
            "site", "key.id", F.explode(F.array_distinct("lines")).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"), F.min("id").alias("first"))
        .where(F.col("line").isNotNull() & (F.col("pages") >= min_pages))
    )
    frequencies_df = lookup_join(repeated_lines_df, site_counts_df, ["site"])
    is_frequent = F.col("pages") / F.col("site_pages") > max_share
    boilerplate_df = materialize(
        frequencies_df.where(is_frequent).select("site", "line", "first")
    )
    lines_df = pages_df.select(
        "site", "key", F.posexplode("lines").alias("position", "line")
    )
    matched_df = lookup_join(lines_df, boilerplate_df, ["site", "line"])
    is_first = F.lit(spare_originals) & (F.col("key.id") == F.col("first"))
    marks = F.struct(
        F.collect_set("position").alias("positions"),
        F.collect_set(F.when(is_first, F.col("position"))).alias("firsts"),
    )
    return materialize(matched_df.groupBy("key").agg(marks.alias("value")))


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.regexp_extract(line, r"(?s)\S(?:.*\S)?", 0)
    return let(trimmed, lambda text: F.when(text != "", F.xxhash64(text)))


def _cleaned_columns(documents: DataFrame, marks: Column) -> dict[str, Column]:
    text = F.when(marks.isNull(), F.col("text")).otherwise(_remove_marked_lines(marks))
    if "n_chars" not in documents.columns:
        return {"text": text}
    length = F.length(text).cast(documents.schema["n_chars"].dataType)
    return {
        "text": text,
        "n_chars": F.when(marks.isNull(), F.col("n_chars")).otherwise(length),
    }


def _remove_marked_lines(marks: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            index_range(F.size(lines)), _positions_to_remove(lines, marks)
        )
        return F.array_join(
            F.transform(remaining, lambda position: lines[position]), "\n"
        )

    return let(F.split(null_to_empty("text"), "\n"), join_remaining_lines)


def _positions_to_remove(lines: Column, marks: Column) -> Column:
    """Return the positions of the lines to remove from a page.

    This must not reference `text`: inside a lambda, Spark would resolve it to the updated column.
    """
    positions = marks["positions"]
    first_positions = marks["firsts"]
    original_chars = F.aggregate(
        first_positions, F.lit(0), lambda acc, i: acc + F.length(lines[i])
    )
    is_original = (F.size(first_positions) > 0) & (
        original_chars > F.length(F.array_join(lines, "\n")) / 2
    )
    return F.when(is_original, F.array_except(positions, first_positions)).otherwise(
        positions
    )
