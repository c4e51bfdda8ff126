import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from cyclewatch.llm.packing import pack_best_fit, pack_sequences, pack_texts
from tests.llm.corpora import make_documents, table, with_conflicting_columns

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def items(rng, count, max_tokens):
    """Generate skewed rows where about a third share one source and a tenth share one cluster."""
    sources = rng.choices(["hot", None, *"abcdefghijklmno"], [8, *[1] * 16], k=count)
    clusters = [
        rng.choice([0, None, *rng.sample(range(count), 8)]) for _ in range(count)
    ]
    return [
        (n, rng.randint(1, max_tokens), sources[n], clusters[n]) for n in range(count)
    ]


@pytest.mark.parametrize("per_source", [1, 2, 5])
def test_best_fit_selects_compatible_bin_with_least_free_space(per_source):
    pieces = items(random.Random(per_source), 600, 40)
    bins = defaultdict(list)

    def get_free_space(members):
        return 100 - sum(size for size, _, _ in members)

    def can_place(members, size, source, cluster):
        same_source_count = sum(
            source is not None and other == source for _, other, _ in members
        )
        has_cluster_conflict = any(
            cluster is not None and other == cluster for _, _, other in members
        )
        return (
            get_free_space(members) >= size
            and same_source_count < per_source
            and not has_cluster_conflict
        )

    _, *columns = zip(*pieces)
    for (_, *piece), (bin_id, offset) in zip(
        pieces, pack_best_fit(*columns, 100, per_source)
    ):
        min_free = min(
            (
                get_free_space(members)
                for members in bins.values()
                if can_place(members, *piece)
            ),
            default=100,
        )
        assert (
            can_place(bins[bin_id], *piece)
            and get_free_space(bins[bin_id]) == min_free == 100 - offset
        )
        bins[bin_id].append(piece)


def test_packs_all_tokens_with_high_utilization_and_no_conflicts(spark):
    rows = items(random.Random(1), 5000, 300)
    packed = pack_sequences(
        table(spark, rows, ITEMS_SCHEMA), capacity=256, shard_pieces=1000
    ).collect()
    token_counts, bins = Counter(), defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        token_counts[piece.doc_id] += piece.n_tokens
        bins[piece.bin_id].append(piece)
    assert token_counts == {doc_id: size for doc_id, size, _, _ in rows}
    assert len(packed) == sum(1 + (size > 256) for size in token_counts.values())
    for pieces in bins.values():
        *offsets, end = accumulate((piece.n_tokens for piece in pieces), initial=0)
        assert offsets == [piece.offset for piece in pieces] and end <= 256
        for column, limit in (("source", 2), ("cluster", 1)):
            assert all(
                n <= limit
                for value, n in Counter(p[column] for p in pieces).items()
                if value is not None
            )
    assert token_counts.total() / (256 * len(bins)) > 0.97
    repacked_df = pack_sequences(
        table(spark, rows[::-1], ITEMS_SCHEMA).repartition(5),
        capacity=256,
        shard_pieces=1000,
    )
    assert set(repacked_df.collect()) == set(packed)


def test_handles_edge_case_rows(spark):
    rows = [(1, 3), (1, 3), (1, 2), (2, 3), (3, None), (4, 0), (5, -1), (None, 4)]
    packed_df = pack_sequences(
        with_conflicting_columns(table(spark, rows, ITEMS_SCHEMA)), capacity=8
    )
    actual = sorted(
        map(tuple, packed_df.select("doc_id", "n_tokens", "bin_id", "offset").collect())
    )
    assert actual == [
        (1, 3, 0, 0),
        (2, 3, 0, 3),
        (3, 0, None, None),
        (4, 0, None, None),
        (5, 0, None, None),
    ]
    assert pack_sequences(table(spark, [], ITEMS_SCHEMA)).collect() == []


def test_pack_texts_splits_losslessly_and_separates_duplicates(spark):
    texts = {1: " lead\n" + "wörd\t " * 100_000, 2: "a b", 3: "a\nb ", 4: None, 5: " "}
    input_df = with_conflicting_columns(
        make_documents(spark, [*texts.items(), (2, "a b")])
    )
    pieces = pack_texts(input_df).orderBy("doc_id", "piece").collect()
    assert all(len((piece.text or "").split()) == piece.n_tokens for piece in pieces)
    assert "".join(piece.text for piece in pieces if piece.doc_id == 1) == texts[1]
    assert [piece.text for piece in pieces[-4:]] == ["a b", "a\nb ", None, None]
    assert pieces[-4].bin_id != pieces[-3].bin_id
