import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cyclewatch.llm import stretches
from cyclewatch.llm.chaining import (
    Match,
    MatchTolerance,
    build_chains,
    edit_distance,
    mark_passages,
    find_maximal_matches,
)
from cyclewatch.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def run_passage_removal(spark, texts, **options):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return (
        remove_repeated_passages(make_documents(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )


def get_removed_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def test_bounded_edit_distance_matches_levenshtein_reference():
    rng = random.Random(1)
    for _ in range(1000):
        a, b = (generate_words(rng, rng.randint(0, 9), 3) for _ in range(2))
        distance = levenshtein(a, b)
        assert edit_distance(a, b, 5) == (distance if distance <= 5 else None)


def test_first_chain_score_matches_quadratic_dp_optimum():
    def gap_cost(a, b):
        return b.start - a.end + b.source_start - a.source_end

    rng = random.Random(2)
    for _ in range(200):
        anchors = {
            (rng.randrange(150), rng.randrange(150), rng.randint(3, 15))
            for _ in range(25)
        }
        matches = sorted(
            Match(pos, pos + length, src_pos, src_pos + length)
            for pos, src_pos, length in anchors
        )
        scores = {}
        for b in matches:
            candidates = [
                scores[a] - gap_cost(a, b)
                for a in scores
                if a.end - 2 <= b.start and a.source_end - 2 <= b.source_start
            ]
            scores[b] = 4 * (b.end - b.start) + max([0, *candidates])
        chains = build_chains(matches, 2)
        score = sum(4 * (match.end - match.start) for match in chains[0]) - sum(
            map(gap_cost, chains[0], chains[0][1:])
        )
        assert score == max(scores.values())
        assert sorted(match for chain in chains for match in chain) == matches


@pytest.mark.parametrize("vocabulary", [3, 10**6])
def test_removes_all_exact_duplicates_without_false_positives(spark, vocabulary):
    """Texts are spliced from shared phrases and other texts, so most seeds first occur in another document."""
    rng = random.Random(vocabulary)
    texts = [generate_words(rng, rng.randint(10, 45), vocabulary) for _ in range(12)]
    while len(texts) < 120:
        text = []
        for source in rng.choices(texts, k=rng.randint(1, 4)):
            start = rng.randrange(len(source) // 3 + 1)
            text += apply_random_edits(
                rng,
                source[start : start + rng.randint(20, 90)],
                rng.random() < 0.3,
                vocabulary,
            )
        texts.append(text)
    rng.shuffle(texts)

    seen, docs_with_duplicates = set(), 0
    for words, row in zip(texts, run_passage_removal(spark, texts)):
        windows = {pos: tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)}
        expected = {
            pos + offset
            for pos, window in windows.items()
            if window in seen
            for offset in range(50)
        }
        seen.update(windows.values())
        docs_with_duplicates += bool(expected)
        removed = get_removed_positions(row)
        assert expected <= removed
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for source_id, start, end, source_start, source_end, edits in row.passages:
            assert source_id < row.doc_id and end - start >= max(50, 5 * edits)
            assert (
                levenshtein(words[start:end], texts[source_id][source_start:source_end])
                <= edits
            )
    assert docs_with_duplicates > 20


def test_detects_duplicate_whose_fragments_first_occur_in_other_documents(spark):
    passage = generate_words(random.Random(3), 60)
    results = run_passage_removal(spark, [passage[:45], passage[15:], passage, passage])
    assert [row.n_removed for row in results] == [0, 0, 0, 60]
    assert [tuple(passage) for passage in results[3].passages] == [(2, 0, 60, 0, 60, 0)]


def test_detects_near_duplicate_whose_fragments_first_occur_in_other_documents(spark):
    passage = generate_words(random.Random(3), 60)
    results = run_passage_removal(
        spark,
        [passage[:45], passage[15:], passage, [*passage[:30], "other", *passage[31:]]],
    )
    assert [row.n_removed for row in results] == [0, 0, 0, 60]
    assert [tuple(passage) for passage in results[3].passages] == [(2, 0, 60, 0, 60, 1)]


def test_removes_near_duplicates_with_evenly_spaced_edits_within_tolerance(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "TILE_WORDS", 2000)
    rng, texts = random.Random(6), []
    for step in [5, 6, 7, 8, 10] * 20:
        passage = generate_words(rng, 60 // step * step + step - 1)
        edited = [
            "other" if pos % step == step - 1 else word
            for pos, word in enumerate(passage)
        ]
        texts += [passage, generate_words(rng, 20) + edited + generate_words(rng, 20)]
    results = run_passage_removal(spark, texts)
    assert not any(row.passages for row in results[::2])
    assert [get_removed_positions(row) for row in results[1::2]] == [
        set(range(20, 20 + len(words))) for words in texts[::2]
    ]


@pytest.mark.parametrize("vocabulary", [12, 10**6])
def test_removes_all_passages_found_by_pairwise_alignment(spark, vocabulary):
    rng = random.Random(vocabulary)
    lines = [generate_words(rng, rng.randint(8, 30), vocabulary) for _ in range(25)]
    texts = [sum(rng.sample(lines, 4), []) for _ in range(25)]
    texts = [
        *lines,
        *texts,
        *(
            apply_random_edits(rng, text, rng.randint(3, 14), vocabulary)
            for text in texts * 2
        ),
    ]

    def get_seeds(words):
        return [(pos, words[pos : pos + 4]) for pos in range(len(words) - 3)]

    docs_with_duplicates = 0
    for target, row in zip(texts, run_passage_removal(spark, texts)):
        expected_mask = bytearray(len(target))
        for source in texts[: row.doc_id]:
            seed_matches = [
                Match(a, a + 4, b, b + 4)
                for (a, x), (b, y) in product(get_seeds(target), get_seeds(source))
                if x == y
            ]
            mark_passages(
                target,
                source,
                find_maximal_matches(target, source, seed_matches),
                4,
                MatchTolerance(50, 5),
                expected_mask,
            )
        assert {
            pos for pos, is_removed in enumerate(expected_mask) if is_removed
        } <= get_removed_positions(row)
        docs_with_duplicates += any(expected_mask)
    assert docs_with_duplicates > 30


def test_removes_near_duplicates_of_frequent_passage_and_keeps_short_quotes(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 200)
    copies = [
        generate_words(rng, 30)
        + apply_random_edits(rng, passage, 10)
        + generate_words(rng, 30)
        for _ in range(100)
    ]
    quotes = [
        generate_words(rng, 30) + passage[pos : pos + 49] + generate_words(rng, 30)
        for pos in range(100)
    ]
    results = run_passage_removal(spark, [passage, *copies, *quotes])
    assert all(
        row.n_removed > 170 and 29 < min(get_removed_positions(row))
        for row in results[1:101]
    )
    assert not any(row.passages for row in [results[0], *results[101:]])


def make_chunk_table(texts):
    words = [np.array(text, np.uint32).tobytes() for text in texts]
    key_columns = {"doc_id": range(len(texts)), "start": [0] * len(texts)}
    return pa.table(
        key_columns | {"words": words, "removed": [bytes(len(text)) for text in texts]}
    )


def test_common_line_does_not_fan_out_to_all_matching_documents(monkeypatch):
    rng = np.random.default_rng(7)
    fanouts = []
    original_ranges = stretches.ranges
    line = rng.integers(2**32, size=30)
    texts = [
        [*rng.integers(2**32, size=12), *line, *rng.integers(2**32, size=12)]
        for _ in range(500)
    ]
    table = make_chunk_table([*texts, texts[7]])
    monkeypatch.setattr(
        stretches,
        "ranges",
        lambda starts, sizes: fanouts.append(sizes.sum())
        or original_ranges(starts, sizes),
    )
    matches = stretches._search_tile(table, table, MatchTolerance(50, 5))
    assert list(zip(*matches.to_pydict().values())) == [(500, 7, 0, 54, 0, 54, 0)]
    assert sum(fanouts) < 3 * 54 * len(table)


def test_common_prefix_fans_out_once_instead_of_per_seed(monkeypatch):
    rng = np.random.default_rng(8)
    fanouts = []
    original_ranges = stretches.ranges
    line = rng.integers(2**32, size=40)
    texts = [[*line, *rng.integers(2**32, size=80)] for _ in range(300)]
    table = make_chunk_table(texts * 2)
    monkeypatch.setattr(
        stretches,
        "ranges",
        lambda starts, sizes: fanouts.append(sizes.sum())
        or original_ranges(starts, sizes),
    )
    matches = stretches._search_tile(table[300:], table[:300], MatchTolerance(50, 5))
    assert list(zip(*matches.to_pydict().values())) == [
        (300 + n, n, 0, 120, 0, 120, 0) for n in range(300)
    ]
    assert sum(fanouts) < 3 * 300 * 300


def test_skips_candidates_that_share_only_isolated_phrases(monkeypatch):
    rng = np.random.default_rng(9)
    scanned = []
    original_dense = stretches._SourceSpanIndex._dense
    text = rng.integers(2**32, size=400)
    low_overlap_texts = [
        [*text[i : i + 4], *rng.integers(2**32, size=50), *text[i + 54 : i + 58]]
        for i in range(100)
    ]
    wide_gap_texts = [
        [*text[i : i + 20], *rng.integers(2**32, size=70), *text[i + 90 : i + 110]]
        for i in range(100)
    ]
    table = make_chunk_table([*low_overlap_texts, *wide_gap_texts, text, text])
    monkeypatch.setattr(
        stretches._SourceSpanIndex,
        "_dense",
        lambda *args: scanned.extend(args[1]) or original_dense(*args),
    )
    matches = stretches._search_tile(table[201:], table, MatchTolerance(50, 5))
    assert list(zip(*matches.to_pydict().values())) == [(201, 200, 0, 400, 0, 400, 0)]
    assert scanned == [200]


def test_search_uses_bounded_memory_when_text_repeats_common_line(monkeypatch):
    rng = np.random.default_rng(10)
    fanouts = []
    original_ranges = stretches.ranges
    line = rng.integers(2**32, size=10)
    text = [word for _ in range(600) for word in (*line, *rng.integers(2**32, size=70))]
    table = make_chunk_table(
        [
            *([*line, *rng.integers(2**32, size=40)] for _ in range(2000)),
            text[80:140],
            text,
        ]
    )
    monkeypatch.setattr(
        stretches,
        "ranges",
        lambda starts, sizes: fanouts.append(sizes.sum())
        or original_ranges(starts, sizes),
    )
    matches = stretches._search_tile(table[2001:], table[:2001], MatchTolerance(50, 5))
    assert list(zip(*matches.to_pydict().values())) == [(2001, 2000, 80, 140, 0, 60, 0)]
    assert max(fanouts) < 50 * len(table)


@pytest.mark.parametrize("k", [1, 3, 4, 7])
def test_exact_matches_agree_with_brute_force_seed_extension(k):
    rng = np.random.default_rng(k)
    for _ in range(100):
        target, source = (
            rng.integers(2, size=rng.integers(k, 40)).tolist() for _ in range(2)
        )
        offset_pairs = product(range(len(target) - k + 1), range(len(source) - k + 1))
        seed_matches = [
            Match(a, a + k, b, b + k)
            for a, b in offset_pairs
            if target[a : a + k] == source[b : b + k]
        ]
        actual = stretches._find_exact_matches(
            np.array(target, np.uint32), np.array(source, np.uint32), k
        )
        assert [Match(*row) for row in actual.tolist()] == find_maximal_matches(
            target, source, seed_matches
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    passage = " ".join(generate_words(rng, 50))
    long_text = " ".join(generate_words(rng, 200_000))
    rows = [
        (1, f"{long_text} {passage}"),
        (1, f"{long_text} {passage}"),
        (2, " née\n" + passage.upper().replace(" ", "\t\n") + "  fin "),
        (3, None),
        (4, ""),
        (5, "ha " * 3000),
        (6, "ha " * 2000),
        (7, long_text),
        (None, passage),
    ]
    results = (
        remove_repeated_passages(with_conflicting_columns(make_documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in results] == [0, 50, 0, 0, 0, 2000, 200_000]
    assert [row.text for row in results[1:]] == [
        " née\nfin ",
        "",
        "",
        "ha " * 3000,
        "",
        "",
    ]


@pytest.mark.parametrize("texts", [[], [[]]])
def test_handles_empty_table_and_empty_document(spark, texts):
    assert [row.n_words for row in run_passage_removal(spark, texts)] == [0] * len(
        texts
    )
