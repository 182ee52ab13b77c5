"""Test tokenisation against the reference tokenizer, and packing with an exact round trip."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backlog_gate.llm.packing import assemble_sequences, best_two_fit, place_pieces
from backlog_gate.llm.queries import TOKENIZER_NAME
from backlog_gate.llm.tokens import tokenize_and_chunk
from tests.helpers import configured, rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def expand_packing_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def pack_sequences_naively(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths), []
    while remaining:
        packed = []
        for length in sorted(remaining, reverse=True):
            if sum(packed) + length <= capacity:
                packed.append(remaining.pop(remaining.index(length)))
        while pairs := [
            (a + b, min(a, b), max(a, b))
            for i, a in enumerate(remaining)
            for b in remaining[:i]
            if min(packed) < a + b <= capacity - sum(packed) + min(packed)
        ]:
            remaining.append(packed.pop(packed.index(min(packed))))
            packed += [
                remaining.pop(remaining.index(length)) for length in max(pairs)[1:]
            ]
        sequences.append(sorted(packed))
    return sequences


def test_swapping_one_chunk_for_two_reduces_sequence_count():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_plan_matches_naive_packing(lengths):
    assert expand_packing_plan(lengths, 20) == pack_sequences_naively(lengths, 20)


def test_plan_size_is_bounded_for_billions_of_chunks():
    length_counts = np.append(0, np.random.default_rng(0).integers(0, 10**8, 2048))
    plan = list(best_two_fit(length_counts))
    assert len(plan) < 3 * 2048
    assert (
        sum(repeats * pattern.total() for pattern, repeats in plan)
        == length_counts.sum()
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> o'clock 'S 12,5",
        "a " * 63,
        "a " * 64,
    ]
    texts += [
        prose(rng, rng.randint(1, 60), rng.choice(["aa", "bb"])) for _ in range(150)
    ]
    texts += [texts[-1]] * 80
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        placed_df = place_pieces(
            tokenize_and_chunk(documents(spark, texts), path, 64), 64
        )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(placed_df).collect()
    }

    restored = defaultdict(list)
    for doc_id, chunk_index, start, length, sequence_id, offset in rows(
        placed_df.drop("ids")
    ):
        assert start == 64 * chunk_index == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert restored == {i: [*encoding.ids, 0] for i, encoding in enumerate(encodings)}

    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64
    assert sum(sizes) == sum(map(len, restored.values())) > 0.9 * 64 * len(sizes)


def test_packing_places_each_duplicate_row_and_preserves_columns(spark):
    schema = "doc_id long, length int, rank string, offset string"
    placed_df = place_pieces(table(spark, schema, [(None, 3, "x", "")] * 7), 10)
    assert Counter(rows(placed_df, "doc_id", "rank")) == {(None, "x"): 7}
    assert rows(placed_df, "sequence_id", "offset") == [
        divmod(3 * i, 9) for i in range(7)
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        place_pieces(table(spark, "length long", [(length,)]), 10)
