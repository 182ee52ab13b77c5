"""Test the built-in queries and the pipeline on sample data, injected bad rows and empty tables."""

import random
import zlib
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from backlog_gate.llm import queries
from backlog_gate.storage import materialize
from tests.helpers import table, values
from tests.llm.corpora import junk, prose, with_conflicting_columns

LEADING_COLUMNS = {
    queries.license_scan: "doc_id:bigint,licenses:array<string>",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.lm_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int",
}


@pytest.fixture(scope="module")
def no_rows(sites, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(Path(sites["tiny"], f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, no_rows, query):
    result = query(spark, no_rows)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "folds", "fold", "source", "agreement"),
    [
        (queries.language_id, 4, 2, "documents", "lang_pred == lang"),
        (queries.quality_scores, 5, 0, "labels", "predicted == quality"),
        (queries.lm_scores, 7, 2, "documents", "score > base_score or n_tokens < 100"),
    ],
)
def test_models_generalise_to_held_out_fold(
    spark, sites, query, folds, fold, source, agreement
):
    result = query(spark, sites["small"]).toPandas()
    fold_ids = result.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert result.held_out.equals(fold_ids == fold)
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{sites['small']}/{source}.parquet")
    )
    assert held_out.eval(agreement).mean() >= 0.95


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    docs = [
        (i, prose(rng, 900, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    docs += [(100, None, "aa"), (101, "", None), (102, "12 34", "bb")]
    docs += [(200 + i, junk(rng, 80), "aa") for i in range(30)]
    docs += [docs[0], (None, *docs[1][1:]), (300, f"{docs[2][1]} Ka.", "aa")]
    docs += [(400, f"{prose(rng, 99)} {benchmark_text} {prose(rng, 99)}", None)]
    labels = [(i, 1) for i in range(30)] + [(200 + i, 0) for i in range(24)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    df = with_conflicting_columns(
        table(spark, "doc_id long, text string, lang string", docs)
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_removals = [[100, 101, 102], list(range(200, 230)), [None, 0, 300], [400]]
    for (_, stage), removed_ids in zip(filters, expected_removals, strict=True):
        filtered_df = materialize(stage(spark, df, str(tmp_path)))
        assert filtered_df.dtypes == df.dtypes
        assert values(df.exceptAll(filtered_df), "doc_id") == removed_ids
        df = filtered_df
    chunks_df = pack(spark, df, str(tmp_path))
    assert values(chunks_df.where("piece = 0"), "doc_id") == list(range(40))
