"""Test near-duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import linking, queries
from marketloom.llm.components import connected_components
from marketloom.llm.minhash import MinHash
from marketloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from marketloom.llm.text import Words
from marketloom.operators import lookups
from tests.comparing import rows
from tests.llm.prose import (
    apply_random_edits,
    brute_force_duplicate_groups,
    random_text,
    shingles,
    reference_connected_components,
    random_words,
)


def make_edge_case_texts() -> dict[int, str | None]:
    """Generate a near-threshold cluster, a transitive chain, a shared passage, boundary pairs and other edge cases."""
    cluster = [
        apply_random_edits(random_text(120, 1), 1 + seed % 5, seed)
        for seed in range(70)
    ]
    chain = [
        " ".join(random_words(300, 2)[start : start + 100])
        for start in range(0, 60, 10)
    ]
    overlapping = [
        f"{random_text(60, 3)} {random_text(suffix_len, 10 + suffix_len)}"
        for suffix_len in range(4, 50)
    ]
    boundary_cases = [
        " ".join(random_words(44, seed)[:count])
        for seed, counts in ((4, (44, 34)), (5, (44, 33)))
        for count in counts
    ]
    long_text = random_text(150_000, 6)
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "É a",
        "é a",
        long_text,
        apply_random_edits(long_text, 50, 0),
    ]
    texts = cluster + chain + overlapping + boundary_cases + edge_cases + cluster[:3]
    return dict(enumerate(random.Random(0).sample(texts, len(texts)), -5))


def test_groups_match_brute_force_when_large_buckets_span_many_tiles(
    corpus, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 5000)
    monkeypatch.setattr(linking, "CROWD_COMPONENTS", 10)
    texts = make_edge_case_texts()
    groups = brute_force_duplicate_groups(texts)
    duplicate_rows = [(0, texts[0]), (1, None), (None, texts[2])]
    assert rows(find_near_duplicates(corpus([*texts.items(), *duplicate_rows]))) == [
        (doc_id, len(shingles(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]


def test_templated_texts_scale_linearly_without_missing_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 20_000)
    monkeypatch.setattr(linking, "CROWD_COMPONENTS", 50)
    captured, original_tiles = [], linking._tiles
    monkeypatch.setattr(
        linking,
        "_tiles",
        lambda members: captured.append(original_tiles(members)) or captured[-1],
    )

    def count_tile_rows(num_docs: int) -> int:
        texts = [
            f"{random_text(84, 0)} {random_text(20, seed)}"
            for seed in range(1, num_docs)
        ]
        texts.append(texts[-1].rpartition(" ")[0])
        (data_dir := tmp_path / str(num_docs)).mkdir()
        pq.write_table(
            pa.table({"doc_id": range(num_docs), "text": texts}),
            data_dir / "documents.parquet",
        )
        groups = brute_force_duplicate_groups(dict(enumerate(texts)))
        assert (
            dict(
                rows(
                    queries.near_copies(spark, str(data_dir)), "doc_id", "component_id"
                )
            )
            == groups
        )
        assert len(set(groups.values())) == num_docs - 1
        return captured.pop().count() + captured.pop().count()

    assert count_tile_rows(1200) < 5 * count_tile_rows(300)


def test_drops_near_duplicates_with_lookup_broadcast_disabled(corpus, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    texts = dict(
        enumerate(
            [
                random_text(200, 1),
                apply_random_edits(random_text(200, 1), 2, 0),
                random_text(200, 2),
                random_text(200, 2),
                None,
                "alone",
            ]
        )
    )
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, group in brute_force_duplicate_groups(texts).items()
        if doc_id == group
    ]
    assert len(expected) == 4
    assert rows(
        drop_near_duplicates(corpus(texts.items())), "doc_id", "text"
    ) == sorted(expected)


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicates(corpus([])).isEmpty()


def test_connected_components_on_shuffled_path_and_star_graphs(frame):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 90)), (200, 200)]
    roots = reference_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    result_df = connected_components(frame(edges, "one long, other long")).table
    assert rows(result_df) == [
        (node, root) for node, root in roots.items() if node != root
    ]


@pytest.mark.parametrize("similarity", [0.75, 0.9, 0.99])
def test_odd_sketches_estimate_high_similarities_and_lsh_bands_collide(similarity):
    minhash = MinHash()
    num_shared = 4 + round(400 * similarity)
    texts = [
        " ".join(random_words(404, seed)[:count])
        for seed in range(200)
        for count in (404, num_shared)
    ]
    words = Words(pa.array(texts))
    signatures = minhash.sign(words, words.bounds[:-1], words.bounds[1:])
    sketches = [
        np.frombuffer(sketch, np.uint64) for sketch in signatures["sketch"].to_pylist()
    ]
    estimates = np.array(
        [
            minhash.estimate(left[None], right)[0]
            for left, right in zip(sketches[::2], sketches[1::2])
        ]
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 0.07 * np.sqrt(1 - similarity)
    assert estimates.min() > minhash.lowest_estimate
    bands = signatures["bands"].to_pylist()
    assert all(set(left) & set(right) for left, right in zip(bands[::2], bands[1::2]))
