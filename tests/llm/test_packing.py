from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapetalk.llm.packing import best_fit_decreasing, pack, assemble_sequences
from tapetalk.llm.queries import TOKENIZER, packed_pieces
from tapetalk.llm.tokens import Encoder, get_tokenizer_path, tokenize_into_pieces
from tests.builders import frame
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from standard best-fit decreasing bin packing."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_bin_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 25)),
    st.sampled_from([16, 17, 31, 64]),
)
def test_packing_plan_matches_reference(counts, capacity):
    placements = [
        (
            step.first_sequence + i // step.per_sequence,
            step.filled + i % step.per_sequence * step.length,
            step.length,
        )
        for step in best_fit_decreasing(counts, capacity)
        for i in range(step.end_rank - step.first_rank)
    ]
    assert get_contiguous_bin_loads(placements) == reference_best_fit_decreasing(
        list(Counter(counts).elements()), capacity
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoding_distinct_words_once_preserves_token_ids(name):
    rng = Random(4)
    fragments = [*"aé漢😀1.,'s   \n\t\r\x0b\x1c\x85  　", "the", "'ll", "<|endoftext|>"]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    for batches in ([[""]], [[""], random_texts, ["the a", ""]]):
        for texts, (ids, offsets) in zip(
            batches, encoder.encode(list(map(pa.array, batches))), strict=True
        ):
            assert [
                token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
            ] == reference_token_ids(texts, name)


def test_documents_round_trip_through_packed_sequences(sharded_spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed) for seed in range(1, 40)]
        + ["the same length"] * 200
    )
    packed_df = pack(
        tokenize_into_pieces(
            documents(sharded_spark, texts), get_tokenizer_path(TOKENIZER), 2, 32
        ),
        32,
    )
    assembled = collect_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    tokens_by_sequence = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    }
    reconstructed = [[] for _ in texts]
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in sorted(
        collect_rows(packed_df, *columns)
    ):
        assert start == len(reconstructed[doc_id]) and (piece == 0 or length == 32)
        reconstructed[doc_id] += tokens_by_sequence[sequence_id][
            offset : offset + length
        ]
    assert reconstructed == [[*ids, 2] for ids in reference_token_ids(texts)]
    assert sorted(
        map(len, tokens_by_sequence.values())
    ) == reference_best_fit_decreasing(
        [length for (length,) in collect_rows(packed_df, "length")], 32
    )


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    expected = []
    for doc_id, token_ids in zip(
        sample_texts, reference_token_ids(list(sample_texts.values()))
    ):
        ids = np.array([*token_ids, 2], "<u4")
        offsets = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [
            (doc_id, piece, start, end - start, crc32(ids[start:end]))
            for piece, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
    packed_df = packed_pieces(spark, sample_folder)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    loads = get_contiguous_bin_loads(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert loads == reference_best_fit_decreasing([row[3] for row in expected], 1024)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]), 8
        )
