import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cyclewatch.llm import jaccard
from cyclewatch.llm.jaccard import drop_near_duplicates, jaccard_components
from cyclewatch.llm.prefix_filter import PrefixIndex, _SetBitmaps, find_similar_sets
from cyclewatch.operators.components import connected_components
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    make_documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def make_shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def is_similar(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_dedup(rows, threshold=Fraction(3, 4), length=5):
    shingles = {doc_id: make_shingles(text, length) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    component_ids = find_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


def build_prefix_index(sets, threshold):
    shared_shingles = [
        np.array(sorted(elements), np.uint64).tobytes() for elements in sets
    ]
    return PrefixIndex(
        pa.table({"n_shingles": list(map(len, sets)), "shared": shared_shingles}),
        threshold,
    )


def find_similar_pairs(probes, index):
    return sorted(
        (row, match)
        for row, matches in find_similar_sets(probes, index)
        for match in matches
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_filters_return_every_similar_pair_exactly_once(threshold):
    rng = random.Random(1)
    left, right = (
        [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(120)]
        for _ in range(2)
    )
    index = build_prefix_index(left, threshold)
    expected_within = [
        (a, b)
        for a in range(120)
        for b in range(a)
        if is_similar(left[a], left[b], threshold)
    ]
    expected_across = [
        (a, b)
        for a in range(120)
        for b in range(120)
        if is_similar(right[a], left[b], threshold)
    ]
    assert find_similar_pairs(index, index) == expected_within
    assert (
        find_similar_pairs(build_prefix_index(right, threshold), index)
        == expected_across
    )


def test_each_filter_prunes_a_candidate_before_verification(monkeypatch):
    verified = []
    original_overlaps = _SetBitmaps.overlaps
    monkeypatch.setattr(
        _SetBitmaps,
        "overlaps",
        lambda self, rows, bits: verified.extend(rows)
        or original_overlaps(self, rows, bits),
    )
    probe = set(range(100, 120))
    candidates = {
        "no common prefix": {*range(10), *range(110, 120)},
        "too short": set(range(100, 110)),
        "first match too late": {*range(5), *range(105, 120)},
        "suffixes lie apart": {100, *range(200, 219)},
        "similar": set(range(101, 121)),
    }
    threshold = Fraction(3, 4)
    assert find_similar_pairs(
        build_prefix_index([probe], threshold),
        build_prefix_index(list(candidates.values()), threshold),
    ) == [(0, 4)]
    assert verified == [4]


@pytest.mark.parametrize(
    "threshold, length, cell_sets", [(0.75, 5, 1024), (0.75, 5, 7), (0.5, 2, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, threshold, length, cell_sets
):
    rng = random.Random(cell_sets)
    texts = [generate_words(rng, rng.randint(0, 9), 3) for _ in range(40)]
    for _ in range(12):
        revision = generate_words(rng, rng.randint(20, 150), 50)
        for _ in range(10):
            texts.append(
                revision := apply_random_edits(rng, revision, rng.randint(0, 3), 50)
            )
    base_words = generate_words(rng, 80)
    boilerplate = generate_words(rng, 40)
    texts += [
        apply_random_edits(rng, base_words, rng.randint(0, 2)) for _ in range(120)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(0, 14)) for _ in range(60)]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))
    compute_components = partial(
        jaccard_components,
        make_documents(spark, rows),
        threshold,
        length,
        cell_sets=cell_sets,
    )
    expected = brute_force_dedup(rows, Fraction(threshold), length)
    assert collect_by_id(compute_components()) == expected
    assert collect_by_id(compute_components(count_links=False)) == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_disabling_link_counts_emits_fewer_edges_per_near_duplicate(spark, monkeypatch):
    rng, edge_counts = random.Random(3), []
    base_words = generate_words(rng, 200)
    rows = [
        (n, " ".join(base_words[:n] + base_words[n + 1 :] + base_words[: n % 7]))
        for n in range(200)
    ]
    monkeypatch.setattr(
        jaccard,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or connected_components(edges),
    )
    for count_links in (True, False):
        result_df = jaccard_components(
            make_documents(spark, rows), count_links=count_links, cell_sets=4
        )
        assert {row.component_id for row in result_df.collect()} == {0}
    assert edge_counts[0] > 40 * len(rows) and edge_counts[-1] < 15 * len(rows)


def make_cell_with_common_line(num_docs):
    shared_shingles = [
        np.array([*range(5), *range(100 * n, 100 * n + 15)], np.uint64).tobytes()
        for n in range(1, num_docs + 1)
    ]
    ids = np.arange(num_docs)
    ones = np.ones(num_docs, np.int64)
    columns = {
        "doc_id": ids,
        "cell": 0 * ones,
        "part": ids,
        "copies": ones,
        "n_shingles": 20 * ones,
    }
    return pa.table(columns | {"shared": shared_shingles})


def test_shingles_shared_by_unrelated_documents_emit_one_posting_per_cell():
    postings = jaccard._build_prefix_postings(
        make_cell_with_common_line(200), Fraction(3, 4)
    ).select(["shingle", "part"])
    expected = [(shingle, None) for shingle in range(5)] + [
        (100 * (n + 1), n) for n in range(200)
    ]
    assert list(zip(*postings.to_pydict().values())) == expected


def test_cell_with_many_candidates_uses_bounded_memory():
    other_cells = (
        {"cell": cell, "part": -1, "size": 20, "reach": 26} for cell in range(1, 2001)
    )
    candidates = pa.Table.from_pylist(
        [{"shingle": n, "other": other} for other in other_cells for n in range(5)]
    )
    tracemalloc.start()
    try:
        probes = jaccard._find_cross_cell_probes(
            make_cell_with_common_line(1000), candidates, Fraction(3, 4)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150 * 2**20 and probes.nbytes < 20 * 2**20
    assert probes["others"].to_pylist() == [list(range(1, 2001))] * 1000


def test_cross_cell_candidates_are_streamed_without_buffering_all_batches():
    cell = make_cell_with_common_line(3)
    other_type = pa.struct(dict.fromkeys(["cell", "part", "size", "reach"], pa.int64()))
    schema = cell.schema.append(pa.field("shingle", pa.int64())).append(
        pa.field("other", other_type)
    )
    batches_in_memory = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        yield from (
            pa.RecordBatch.from_pylist([row], schema) for row in cell.to_pylist()
        )
        for other_cell_id in range(1, 101):
            candidate = {
                "cell": cell["cell"][0].as_py(),
                "shingle": 0,
                "other": (other_cell_id, -1, 20, 26),
            }
            batch = pa.RecordBatch.from_pylist([candidate] * 2000, schema)
            batches_in_memory.append(
                (pa.total_allocated_bytes() - baseline_bytes) / batch.nbytes
            )
            yield batch

    probes = pa.Table.from_batches(
        jaccard._stream_cross_cell_probes(generate_batches(), Fraction(3, 4))
    )
    assert probes["others"].to_pylist() == [list(range(1, 101))] * 3
    assert max(batches_in_memory) < 5


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    long_doc_words = generate_words(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One  TWO"),
        (5, "one\x0btwo\r\n"),
        (6, "one two"),
        (7, "É"),
        (8, "é"),
        (9, "a b c d e f g"),
        (10, "a b c d e f g h"),
        (11, "x " * 500),
        (12, "x x x x x"),
        (13, " ".join(long_doc_words)),
        (14, " ".join(long_doc_words[:150_001])),
        (15, " ".join(long_doc_words[50_000:])),
        (16, "y" * 100_000 + "a"),
        (17, "y" * 100_000 + "b"),
    ]
    actual = collect_by_id(
        jaccard_components(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert actual == brute_force_dedup(rows)
    assert [actual[doc_id][1] for doc_id in (2, 5, 8, 10, 14, 15, 17)] == [
        2,
        4,
        8,
        9,
        13,
        15,
        17,
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (4, None),
        (5, None),
    ]
    input_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_by_id(deduplicated_df.select("doc_id", "text")) == {
        1: ("A B",),
        3: ("d",),
        4: (None,),
        5: (None,),
    }


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []
