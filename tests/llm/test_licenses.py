"""Tests for license notice detection against brute-force shingle containment."""

import random
import re

import pytest

from backlog_gate.llm.license_templates import TEMPLATES, Template
from backlog_gate.llm.licenses import bands_needed, scan_licenses
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_unedited_notices_and_distinguishes_related_licenses(spark):
    rng = random.Random(0)
    cases = [
        (text, [])
        for text in (*EDGE_CASE_TEXTS, "All rights are reserved under a license.")
    ]
    for template in TEMPLATES:
        reformatted = template.text.upper().replace(" ", "\n * ")
        cases += [(template.text, [template.license])]
        cases += [
            (f"{prose(rng, 30)} {reformatted} {prose(rng, 30)}", [template.license])
        ]
    dual_notice = "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."
    cases += [(dual_notice, ["CC-BY-4.0", "CC-BY-SA-4.0"])]
    cases += [(f"{prose(rng, 50_000)}\nReleased under the MIT License.", ["MIT"])]

    actual = rows(scan_licenses(documents(spark, [text for text, _ in cases])))
    assert [licenses for _, licenses, _ in actual] == [
        licenses for _, licenses in cases
    ]
    assert [tuple(match) for match in actual[-1][2]] == [("MIT", 1, 50_001)]


def test_reports_exact_containment_for_edited_notices(spark):
    rng, texts, expected = random.Random(1), [], []
    templates = [
        Template(str(size), str(size), prose(rng, size, "bb")) for size in (18, 30, 75)
    ]
    for _ in range(200):
        template = rng.choice(templates)
        words = template.text.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join([prose(rng, 20), *words, prose(rng, 20)]))
        containment = len(shingles(template.text) & shingles(texts[-1])) / len(
            shingles(template.text)
        )
        expected.append([(template.license, containment)] if containment >= 0.8 else [])

    actual = rows(
        scan_licenses(documents(spark, texts), templates, index_characters=600)
    )
    assert 50 < expected.count([]) < 150
    assert [[match[:2] for match in matches] for *_, matches in actual] == expected


def test_weaker_match_is_suppressed_only_by_overlapping_related_license(spark):
    # These notices are synthetic.
    exact_notice = "Licensed under CC BY 4.0."
    filler = prose(random.Random(3), 50)
    partial_notice = "Released under a Creative Commons Attribution-NonCommercial 4.0"
    older_notice = "Licensed under a Creative Commons Attribution-NonCommercial 3.0"
    gpl_notice = max(
        (template.text for template in TEMPLATES if template.license == "GPL-3.0"),
        key=len,
    )
    both_licenses = ["CC-BY-4.0", "CC-BY-NC-4.0"]
    cases = [
        (0, f"{exact_notice} {filler} {partial_notice}", both_licenses),
        (1, f"{exact_notice} {partial_notice}", both_licenses),
        (2, f"{partial_notice} {older_notice}", ["CC-BY-NC-3.0", "CC-BY-NC-4.0"]),
        (3, f"{filler} {gpl_notice} " * 3, ["GPL-3.0"]),
        (4, exact_notice, both_licenses),
        (4, partial_notice, both_licenses),
    ]
    ids, texts, licenses = zip(*cases)
    actual = rows(scan_licenses(documents(spark, texts, ids)), "doc_id", "licenses")
    assert dict(actual) == dict(zip(ids, licenses))


def test_scattered_notice_fragments_do_not_match(spark):
    filler = prose(random.Random(2), 50)
    text = f"Licensed under the Apache {filler} the Apache License, Version 2.0"
    assert rows(scan_licenses(documents(spark, [text]), min_containment=0.9)) == [
        (0, [], [])
    ]


def test_groups_results_by_id_and_ignores_too_short_templates(spark):
    docs_df = documents(
        spark, ["a b c", "a b c", "no", "a b c", "a b"], [1, 1, 1, None, 2]
    )
    notices = [("X", "a b c"), ("X", "a b c"), ("Y", "a b"), ("Z", "")]
    templates = [Template(name, name, text) for name, text in notices]
    actual = rows(scan_licenses(docs_df, templates), "doc_id", "licenses")
    assert actual == [(None, ["X"]), (1, ["X"]), (2, [])]
    assert rows(scan_licenses(docs_df, []), "licenses") == [([],)] * 3


@pytest.mark.parametrize("probability", [0.9, 0.999])
def test_band_count_is_minimal_for_target_probability(probability):
    miss_rate = 1 - (7 / 9) ** 2
    bands = bands_needed(8, 0.8, probability)
    assert miss_rate**bands <= 1 - probability < miss_rate ** (bands - 1)


def test_plan_uses_only_native_operators_and_equi_joins(spark, sites, capsys):
    scan_licenses(spark.read.parquet(f"{sites['tiny']}/documents.parquet")).explain(
        "formatted"
    )
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
