"""Test the scorers and the scoring job."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.operators.ranking import build_baseline
from backlog_gate.plans.scoring import (
    score_selection,
    signal_path,
    write_scorer_input,
    write_signal,
)
from backlog_gate.plans.system_scoring import run_system_scorer, score_and_gate
from backlog_gate.policy import DECILE_POLICY, policy_to_json
from backlog_gate.schemas import CRITICALITY, SPECIFICITY, VOLATILITY
from backlog_gate.scoring import embedding
from backlog_gate.scoring.inputs import missing_inputs, preflight, prepare_scoring_input
from backlog_gate.scoring.lexical import (
    score_criticality,
    score_specificity,
    score_volatility,
)
from backlog_gate.scoring.specificity import score_system_specificity
from backlog_gate.scoring.word_vectors import DIMENSIONS, HASH_BUCKETS, WordVectors
from backlog_gate.sources.tables import read_stage_table
from tests.helpers import (
    configured,
    evaluate_column_function,
    get_file_mtimes,
    issue,
    make_issues_df,
    read_json_documents,
    rows,
    get_shuffle_row_counts,
    table,
    values,
)

INPUT_SCHEMA = "req_id string, system string, class string, text string"


def scorer_input(spark, issues):
    return table(spark, INPUT_SCHEMA, issues).withColumn("source", F.lit("test"))


def cosine_similarity(a, b) -> float:
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


@pytest.fixture(scope="module")
def random_issues() -> list[tuple]:
    rng = random.Random(8)
    words = (
        ["the"] * 30
        + [f"w{i}" for i in range(60)]
        + ["cache", "regression", "x" * 200] * 9
    )
    return [
        (
            str(i),
            rng.choice("PQ"),
            rng.choice("abc"),
            " ".join(rng.choices(words, k=1 + i % 9)),
        )
        for i in range(80)
    ] + [("alone", "R", "a", "only one of its kind")]


@pytest.fixture(scope="module")
def topical_issues() -> list[tuple]:
    """Return two classes of issues with disjoint vocabularies, plus one misclassified outlier."""
    rng = random.Random(9)
    vocabularies = {
        "Bug": "crash stack trace error null timeout deadlock fails".split(),
        "Docs": "typo guide chapter readme example wording link page".split(),
    }
    inliers = [
        (f"{name}-{i}", "P", name, " ".join(rng.sample(words, 6)))
        for name, words in vocabularies.items()
        for i in range(60)
    ]
    outlier = ("stray", "P", "Bug", " ".join(vocabularies["Docs"]))
    return [
        *inliers,
        outlier,
        ("alone", "Q", "Bug", "crash"),
        ("no words", "P", "Bug", "🔥 !"),
    ]


@pytest.fixture(scope="module")
def baseline(spark):
    summaries = {
        "A-1": "The exporter times out on slow disks",
        "A-2": "The importer crashes in version 1.4.3",
        "A-3": "🔥" * 30,
        "A-4": "Make the folder stuff nicer, if we can",
    }
    issues = [issue(key, summary=text) for key, text in summaries.items()]
    return build_baseline(
        make_issues_df(spark, *issues, issue("A-1", issue_type="Bug"), issue(None))
    )


@pytest.mark.parametrize("common_terms", [1, 50, 1_000_000])
def test_criticality_is_independent_of_broadcast_term_count(
    spark, random_issues, common_terms
):
    expected = {}
    for key, *group, text in random_issues:
        term_counts = Counter(text.split())
        group_counts = Counter(
            w for _, *g, t in random_issues if g == group for w in t.split()
        )
        norm_product = math.hypot(*term_counts.values()) * math.hypot(
            *group_counts.values()
        )
        expected[key] = (
            sum(term_counts[w] * group_counts[w] for w in term_counts) / norm_product
        )
    scored_df = score_criticality(
        scorer_input(spark, random_issues), common_terms=common_terms
    )
    actual = dict(rows(scored_df, "req_id", "c"))
    assert actual == pytest.approx(expected)
    assert actual["alone"] == 1


def test_specificity_is_percent_rank_within_system(
    spark, random_issues, many_partitions
):
    detail_ratios = {
        (key, system): np.mean([len(w) >= 8 or w[-1].isdigit() for w in text.split()])
        for key, system, _, text in random_issues
    }
    expected = {}
    for (key, system), ratio in detail_ratios.items():
        peer_ratios = [
            r for (k, s), r in detail_ratios.items() if s == system and k != key
        ]
        expected[key] = sum(r < ratio for r in peer_ratios) / max(len(peer_ratios), 1)
    scored_df = score_specificity(scorer_input(spark, random_issues))
    assert dict(rows(scored_df, "req_id", "s")) == pytest.approx(expected)


def test_volatility_is_fraction_of_terms_unused_by_peers(spark, random_issues):
    expected = {}
    for key, *group, text in random_issues:
        peer_terms = {
            w
            for k, *g, t in random_issues
            if g == group and k != key
            for w in t.split()
        }
        expected[key] = len(set(text.split()) - peer_terms) / len(set(text.split()))
    scored_df = score_volatility(scorer_input(spark, random_issues))
    assert dict(rows(scored_df, "req_id", "v")) == expected


def test_system_specificity_is_normalized_per_system(spark, out):
    issues = [
        ("P-1", "P", "Bug", "maybe some stuff is off"),
        ("P-2", "P", "Bug", "the page is slow"),
        ("P-3", "P", "Task", "build 42 is slow"),
        ("Q-1", "Q", "Bug", "build 42 is slow"),
        ("Q-2", "Q", "Bug", "regression 1.4.3"),
    ]
    signal_df = run_system_scorer(SPECIFICITY, scorer_input(spark, issues), out)
    assert rows(signal_df, "req_id", "s_raw", "s_final_sys") == [
        ("P-1", -0.6, 0),
        ("P-2", 0, 0.5),
        ("P-3", 0.25, 1),
        ("Q-1", 0.25, 0),
        ("Q-2", 1, 1),
    ]
    metadata_df = read_stage_table(spark, f"{out}/specificity_meta.csv")
    system_stats = rows(metadata_df, "system", "n_rows", "s_raw_min")
    assert system_stats == [("P", "3", "-0.6"), ("Q", "2", "0.25")]


def test_word_vectors_preserve_tfidf_cosine_similarity_and_align_with_principal_axes(
    spark,
):
    rng = random.Random(10)
    buckets = rng.sample(range(HASH_BUCKETS), 3000)
    samples = [
        rng.choices(range(n_terms), k=rng.randint(1, 900))
        for n_terms in [20, 3000] * 150
    ]
    docs = [[buckets[i] for i in sample] for sample in samples]
    counts = np.array(
        [np.bincount(sample, minlength=len(buckets)) for sample in samples]
    )
    expected = np.log1p(counts) * (
        1 + np.log((len(docs) + 1) / ((counts > 0).sum(axis=0) + 1))
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        df = table(spark, "buckets array<int>", [(doc,) for doc in docs]).repartition(3)
        actual = np.array(
            evaluate_column_function(
                spark, WordVectors.fit(df).embed, docs, "array<int>"
            )
        )
    errors = actual @ actual.T - expected @ expected.T
    assert np.sqrt(np.mean(errors**2)) < 1.1 / np.sqrt(DIMENSIONS)
    singular_values = np.linalg.svd(actual, compute_uv=False)
    assert np.abs(actual.T @ actual - np.diag(singular_values**2)).max() < 1e-3


def test_embedding_criticality_is_cosine_similarity_to_group_centroid(
    spark, topical_issues, out
):
    issues_df = scorer_input(spark, topical_issues)
    actual = dict(
        rows(run_system_scorer(CRITICALITY, issues_df, out), "req_id", "criticality")
    )

    model = WordVectors.load(spark, f"{out}/embedding_model")
    embedded_rows = embedding.embed_issues(issues_df, model)[0].collect()
    expected = {}
    for row in embedded_rows:
        centroid = np.sum(
            [r.embedding for r in embedded_rows if r[1:3] == row[1:3]], axis=0
        )
        expected[row.req_id] = max(cosine_similarity(centroid, row.embedding), 0)
    assert actual == pytest.approx(expected, abs=1e-6)
    assert actual.pop("stray") < 0.2 < 0.7 < min(actual.values())

    rerun_df = run_system_scorer(
        CRITICALITY, issues_df, f"{out}/later", f"{out}/embedding_model"
    )
    assert dict(rows(rerun_df, "req_id", "criticality")) == pytest.approx(
        expected, abs=1e-6
    )


def test_embedding_volatility_is_cosine_distance_to_neighbours(
    spark, topical_issues, out
):
    issues_df = scorer_input(spark, topical_issues)
    actual = dict(
        rows(run_system_scorer(VOLATILITY, issues_df, out), "req_id", "v_final")
    )

    assert 0.9 < actual["stray"] <= actual["alone"] == 1
    assert len(actual) == len(topical_issues) - 1
    assert 0 <= min(actual.values()) <= np.median(list(actual.values())) < 0.2
    assert values(read_stage_table(spark, f"{out}/volatility_meta.csv"), "n_rows") == [
        "1",
        "121",
    ]

    embedded_df, _ = embedding.embed_issues(issues_df)
    vectors = {row[:3]: np.array(row.embedding) for row in embedded_df.collect()}
    components = list(embedding.NEIGHBOURHOOD_COMPONENTS)
    buckets = {
        key: (*key[1:], *(vectors[key][components] > embedding.NOISE_TOLERANCE))
        for key in vectors
    }
    expected = {}
    for key, vector in vectors.items():
        neighbours = [
            vectors[k] for k in vectors if k != key and buckets[k] == buckets[key]
        ]
        neighbours = neighbours or [
            vectors[k] for k in vectors if k != key and k[1:] == key[1:]
        ]
        expected[key[0]] = (
            1 - max(cosine_similarity(vector, sum(neighbours)), 0) if neighbours else 1
        )
    scored_df = embedding.embedding_volatility(embedded_df)
    assert dict(rows(scored_df, "req_id", "v_final")) == pytest.approx(
        expected, abs=1e-9
    )


def test_volatility_of_single_row_class_falls_back_to_system_peers(spark):
    issues = [("1", "P", "Bug", "same words"), ("2", "P", "Task", "same words")]
    scored_df = embedding.score_embedding_volatility(scorer_input(spark, issues))
    assert (
        rows(scored_df, "n_neighbours", "v_final")
        == [(0, pytest.approx(0, abs=1e-9))] * 2
    )


@pytest.mark.parametrize(
    ("n_copies", "criticality", "volatility"),
    [(0, [], []), (1, [1], [1]), (2, [1, 1], [0, 0])],
)
def test_embedding_scorers_handle_degenerate_input(
    spark, n_copies, criticality, volatility
):
    issues_df = scorer_input(
        spark, [(str(i), "P", "Bug", "same words") for i in range(n_copies)]
    )
    embedded_df, _ = embedding.embed_issues(issues_df)
    actual = values(embedding.embedding_criticality(embedded_df), "criticality")
    assert actual == pytest.approx(criticality)
    actual = values(embedding.embedding_volatility(embedded_df), "v_final")
    assert actual == pytest.approx(volatility, abs=1e-9)


def test_scorer_input_preserves_all_columns(baseline, out):
    input_df = write_scorer_input(baseline, out, system="shop")
    assert input_df.columns == [
        *baseline.columns,
        "system",
        "class",
        "req_id",
        "source",
    ]
    assert rows(input_df, *baseline.columns) == rows(baseline)
    report = read_json_documents(f"{out}/scorer_input_report.json")
    assert report == [{"columns": input_df.columns, "distinct_classes": 2}]


def test_scoring_preserves_prepared_systems_and_rejects_depth_change(
    spark, baseline, out
):
    system = F.when(F.col("issue_key") == "A-2", "shop").otherwise("depot")
    run = score_selection(prepare_scoring_input(baseline, system, "mine"), out, depth=6)
    input_df = spark.read.parquet(f"{out}/scorer_input")
    assert rows(input_df, "system", "source") == [("depot", "mine")] * 2 + [
        ("shop", "mine")
    ]
    assert rows(run.scores.filter("issue_key = 'A-2'"), "c", "s", "v") == [(1, 0, 1)]
    with pytest.raises(DataCheckError, match="other settings"):
        score_selection(baseline, out, depth=2)


def test_embedding_pipeline_ranks_off_topic_texts_lowest_and_resumes(
    spark, tmp_path, out
):
    rng, issues = random.Random(11), []
    for size in (5, 50, 5000):
        on_topic, off_topic = [f"on{size}x{i}" for i in range(14)], [
            f"off{size}x{i}" for i in range(size)
        ]
        docs = [
            off_topic,
            *(rng.sample(on_topic, rng.randint(7, 12)) for _ in range(6)),
        ]
        for index, words in enumerate(docs):
            summary = " ".join(["the"] * index + words)
            issues.append(issue(f"{size}-{index}", project=str(size), summary=summary))
    issues += [
        issue("5-1", priority="Minor"),
        issue(None),
        issue("?-1", summary="🔥" * 30),
    ]
    (tmp_path / "policy.json").write_text(policy_to_json(DECILE_POLICY))
    baseline_df = build_baseline(make_issues_df(spark, *issues))

    def run_pipeline() -> list:
        return sorted(
            score_and_gate(
                baseline_df, f"{tmp_path}/policy.json", out, ks=[9]
            ).collect()
        )

    *scored, no_tokens_row, null_key_row, duplicate = gate_results = run_pipeline()
    for size in ("5", "50", "5000"):
        assert (
            min((r.c, r.issue_key) for r in scored if r.system == size)[1]
            == f"{size}-0"
        )
    assert (duplicate.system, duplicate.c, duplicate.v) == (
        "Unknown",
        scored[1].c,
        scored[1].v,
    )
    assert no_tokens_row.gate_reasons == null_key_row.gate_reasons == "missing_scores"
    assert duplicate.v_q == pytest.approx(np.quantile([row.v for row in scored], 0.9))
    assert all(r.is_ready == (r.s >= r.s_q and r.v <= r.v_q) for r in scored)
    assert read_stage_table(spark, f"{out}/scoring/volatility_meta.csv").count() == 3

    signal_mtimes = get_file_mtimes(f"{out}/scoring/signals")
    assert run_pipeline() == gate_results
    assert get_file_mtimes(f"{out}/scoring/signals") == signal_mtimes


def test_preflight_reports_missing_columns_per_scorer(spark):
    incomplete_df = table(spark, "system string, class string, REQ_ID string", [])
    assert missing_inputs(incomplete_df) == {
        "criticality": [],
        "specificity": ["req_id", "source"],
        "volatility": ["req_id"],
    }
    with pytest.raises(DataCheckError, match="source"):
        preflight(incomplete_df)


def test_scorers_can_be_overridden(baseline, out):
    scorers = {
        "criticality": embedding.score_embedding_criticality,
        "specificity": score_system_specificity,
        "volatility": lambda df: df.selectExpr("req_id", "text_len AS V_final"),
    }
    run = score_selection(baseline, out, depth=4, scorers=scorers)
    assert rows(run.scores, "issue_key", "s", "v") == [("A-1", 0, 36), ("A-2", 1, 37)]
    with pytest.raises(ValueError, match="urgency"):
        score_selection(baseline, out, scorers={"urgency": score_criticality})


def test_restart_reuses_completed_signals_and_recomputes_partial_ones(
    spark, baseline, out
):
    stale_df = table(
        spark, "req_id string, C double", [("A-1", 0.25), ("A-4", 0.5), ("gone", 1.0)]
    )
    write_signal(stale_df, CRITICALITY, out)
    criticality_mtimes = get_file_mtimes(signal_path(out, CRITICALITY))
    partial_dir = Path(signal_path(out, SPECIFICITY))
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_text("cut off")

    run = score_selection(baseline, out)
    initial_scores = rows(run.scores, "issue_key", "c", "s")
    assert initial_scores == [("A-1", 0.25, 0.5), ("A-4", 0.5, 0)]
    assert get_file_mtimes(signal_path(out, CRITICALITY)) == criticality_mtimes
    assert read_json_documents(f"{out}/scoring_report.json") == [
        {"skipped": ["criticality"], "ran": ["specificity", "volatility"], "rows": 2}
    ]
    assert read_json_documents(f"{out}/score_audit.json")[0]["rows"] == 2

    signal_mtimes = get_file_mtimes(f"{out}/signals")
    rerun = score_selection(baseline, out)
    assert (rerun.ran, rows(rerun.scores, "issue_key", "c", "s")) == (
        [],
        initial_scores,
    )
    assert get_file_mtimes(f"{out}/signals") == signal_mtimes


@pytest.mark.parametrize("scorer", [score_criticality, score_volatility])
def test_small_groups_mode_matches_default_scores_with_one_shuffle(
    spark, random_issues, scorer
):
    edge_cases = [
        ("x", None, None, "the cache"),
        ("y", "Unknown", None, "the the"),
        ("z", "P", "a", "!"),
    ]
    issues_df = scorer_input(spark, random_issues + edge_cases)
    scored_df = scorer(issues_df, small_groups=True)
    assert get_shuffle_row_counts(scored_df) == [len(random_issues + edge_cases)]
    assert rows(scored_df) == rows(scorer(issues_df))
