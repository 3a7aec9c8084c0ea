from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from random import Random

import pytest

from barrelwise.llm.license_templates import TEMPLATES, Template
from barrelwise.llm.licenses import ScanSettings, scan_licenses
from barrelwise.llm.queries import document_licenses
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents, mutate_text, prose
from tests.support import create_df, group_by, load_rows


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def candidate_passages(
    doc_shingles: list[tuple], template_shingles: list[tuple]
) -> Iterator[tuple]:
    """Yield (rank key, first index, last index) for spans with at least 75% template containment.

    Span length is capped at twice the number of distinct template shingles.
    """
    template_set = set(template_shingles)
    for first in (
        pos for pos, shingle in enumerate(doc_shingles) if shingle in template_set
    ):
        seen = set()
        for last, shingle in enumerate(
            doc_shingles[first : first + 2 * len(template_set)], first
        ):
            if shingle in template_set and shingle not in seen:
                seen.add(shingle)
                if len(seen) / len(template_set) >= 0.75:
                    score = len(seen) - max(
                        0, last - first + 1 - len(template_shingles)
                    )
                    yield (
                        score,
                        len(seen) / len(template_set),
                        first - last,
                    ), first, last


def reference_license_matches(texts: list, templates=TEMPLATES) -> set[tuple]:
    shingled_templates = [(template, shingles(template.text)) for template in templates]
    best_matches = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        candidates = [
            (*passage, template)
            for template, s in shingled_templates
            for passage in candidate_passages(doc_shingles, s)
        ]
        for family_candidates in group_by(candidates, lambda c: c[3].family).values():
            rank_by_position = {}
            for rank_key, first, last, template in sorted(
                family_candidates, key=lambda c: c[0], reverse=True
            ):
                if all(
                    rank_by_position.get(pos, rank_key) == rank_key
                    for pos in range(first, last + 1)
                ):
                    rank_by_position |= dict.fromkeys(range(first, last + 1), rank_key)
                    best_matches.setdefault((doc_id, template.license), rank_key[1])
    return {(*key, containment) for key, containment in best_matches.items()}


def test_identifies_every_template_at_any_offset(spark):
    texts = [
        f"{prose(doc_id, doc_id % 7)} {template.text.upper()} {prose(doc_id, doc_id % 5)}"
        for doc_id, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, texts)).select(
        "doc_id", "license", "containment"
    )
    assert_rows(
        result_df,
        [(doc_id, template.license, 1.0) for doc_id, template in enumerate(TEMPLATES)],
    )


def test_scan_matches_reference_on_edited_licenses(spark):
    rng = Random(0)
    passages = [
        " ".join(template.text.split())
        for template in TEMPLATES
        if len(template.text) > 100
    ]
    texts = [
        f"{prose(seed, seed)} {mutate_text(rng.choice(passages), seed % 8, seed)} {prose(seed)}"
        for seed in range(120)
    ]
    texts += [*ODD_TEXTS, f"{prose(1, 50_000)}. All rights reserved. " * 2]
    expected = reference_license_matches(texts)
    assert 30 < len(expected) < 110
    assert_rows(scan_licenses(documents(spark, texts)).drop("near_word"), expected)


def test_scan_matches_reference_on_sample_data(spark, sample_dir):
    rows = load_rows(sample_dir, "documents")
    expected = reference_license_matches([row.text for row in rows])
    results = collect_by_id(document_licenses(spark, sample_dir))
    actual = {
        (doc_id, name)
        for doc_id, row in results.items()
        for name in row.licenses.split(",")
        if name
    }
    assert len(results) == len(rows)
    assert expected and actual == {(rows[i].doc_id, name) for i, name, _ in expected}


def test_reports_all_distant_notices_from_same_family(spark):
    # These license notices are synthetic.
    gpl = "under the GNU General Public License, version 3"
    lgpl = "under the GNU Lesser General Public License, version 2.1"
    texts = [
        f"CC BY-NC 4.0 {prose(1, 5000)} Creative Commons Attribution-ShareAlike 4.0",
        f"{gpl} {prose(2, 5000)} {lgpl}",
    ]
    assert_rows(
        scan_licenses(documents(spark, texts)).drop("near_word"),
        [(0, name, 1.0) for name in ("CC-BY-NC-4.0", "CC-BY-SA-4.0")]
        + [(1, name, 1.0) for name in ("GPL-3.0", "LGPL-2.1")],
    )


def test_reports_adjacent_notices_without_false_positives(spark):
    pairs = [(a, b) for a, b in permutations(TEMPLATES, 2) if a.family == b.family]
    result_df = scan_licenses(
        documents(spark, [f"{a.text}; also {b.text}" for a, b in pairs])
    )
    expected = {
        (doc_id, template.license, 1.0)
        for doc_id, pair in enumerate(pairs)
        for template in pair
    }
    assert_rows(result_df.drop("near_word"), expected)


def test_documents_with_same_id_are_matched_independently(spark):
    texts = ["CC BY-NC 4.0", "Creative Commons Attribution-ShareAlike 4.0"] * 2
    docs_df = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts]
    )
    expected = [(None, "CC-BY-NC-4.0", 1.0, 0), (None, "CC-BY-SA-4.0", 1.0, 0)]
    assert_rows(scan_licenses(docs_df), expected)


def test_templates_exceeding_broadcast_limit_are_scanned_in_blocks(spark):
    templates = [Template(f"L{seed}", f"F{seed}", prose(seed, 30)) for seed in range(3)]
    templates.append(Template("short", "short", "two words"))
    docs_df = documents(
        spark, [f"{prose(9, 100)} {template.text}" for template in templates]
    )
    with setting(spark, MAX_BROADCAST_BYTES, 5000):
        results = collect_by_id(scan_licenses(docs_df, templates))
    assert {doc_id: row.license for doc_id, row in results.items()} == {
        0: "L0",
        1: "L1",
        2: "L2",
    }
    assert all(96 <= row.near_word < 130 for row in results.values())


def test_band_count_is_derived_from_miss_probability():
    assert ScanSettings().bands == 49 and 0.75**49 < 1e-6 < 0.75**48
    assert ScanSettings(window=8, stride=4).bands > 100
    with pytest.raises(ValueError, match="overlap"):
        ScanSettings(stride=4)


def test_windowing_banding_and_verification_share_one_codegen_stage(spark):
    result_df = scan_licenses(documents(spark, ["All rights reserved"]))
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    stage_ids = re.findall(
        r"\*\((\d+)\) (?:BroadcastHashJoin|Generate explode.*shingles)", plan
    )
    assert len(stage_ids) == 4 and len(set(stage_ids)) == 1
