import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cyclewatch.llm import mixing
from cyclewatch.llm.mixing import (
    fit_mixture,
    sample_mixture,
    sample_tempered_mixture,
    compute_tempered_targets,
    with_tokens_and_topic,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    uses_python_workers,
    table,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, source string, lang string, topic int"
)
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 3, "de": 2},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4 if source == "code" else 2, 1])[0]
        rows.append(
            (
                doc_id,
                rng.randint(1, 200),
                source,
                lang,
                int(rng.random() < (0.6 if lang == "en" else 0.4)),
            )
        )
    return rows


def compute_token_shares(df, dimension, weight_col):
    tokens = dict(
        df.groupBy(dimension)
        .agg(F.sum(col("n_tokens") * col(weight_col).cast("double")))
        .collect()
    )
    return {level: count / sum(tokens.values()) for level, count in tokens.items()}


@pytest.mark.parametrize("keep", [0.3, 0.65], ids=["ample", "some cells used up"])
def test_expected_and_sampled_token_shares_match_target_marginals(spark, corpus, keep):
    df = table(spark, corpus, TOKEN_COUNTS_SCHEMA)
    sampled_df = sample_mixture(df, fit_mixture(df, TARGETS, keep))
    for dimension, targets in TARGETS.items():
        expected = {
            level: share / sum(targets.values()) for level, share in targets.items()
        }
        assert compute_token_shares(
            sampled_df, dimension, "probability"
        ) == pytest.approx(expected, abs=2e-4)
        assert compute_token_shares(sampled_df, dimension, "sampled") == pytest.approx(
            expected, abs=0.02
        )
    fraction, max_prob = sampled_df.selectExpr(
        "sum(n_tokens * probability) / sum(n_tokens)", "max(probability)"
    ).first()
    assert fraction == pytest.approx(keep, abs=2e-4) and (max_prob == 1) == (keep > 0.5)
    assert not uses_python_workers(sampled_df)


def test_probabilities_match_iterative_proportional_fitting(spark, corpus):
    def get_cell_index(row):
        return tuple(
            list(levels).index(level)
            for levels, level in zip(TARGETS.values(), row[2:5])
        )

    tokens = np.zeros((3, 2, 2))
    for row in corpus:
        tokens[get_cell_index(row)] += row[1]
    fitted = tokens.copy()
    for axis, targets in [*enumerate(TARGETS.values())] * 100:
        axis_view = np.moveaxis(fitted, axis, -1)
        target_weights = np.array(list(targets.values()))
        axis_view *= (
            0.2
            * tokens.sum()
            * target_weights
            / target_weights.sum()
            / axis_view.sum(axis=(0, 1))
        )
    df = table(spark, corpus, TOKEN_COUNTS_SCHEMA)
    for row in sample_mixture(df, fit_mixture(df, TARGETS, 0.2)).take(200):
        assert row.probability == pytest.approx(
            (fitted / tokens)[get_cell_index(row)], rel=1e-3
        )


def test_infeasible_targets_raise_only_in_strict_mode(spark):
    df = table(
        spark, [(1, 10, "web", "en"), (2, 10, "books", "de")], TOKEN_COUNTS_SCHEMA
    )
    targets = {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "de": 3}}
    with pytest.raises(ValueError, match="cannot all be met"):
        fit_mixture(df, targets, 0.1)
    assert fit_mixture(df, targets, 0.1, strict=False).error == pytest.approx(1)


def test_absent_levels_are_ignored_and_unlisted_levels_require_default_target(spark):
    df = table(
        spark,
        [
            (1, 10, "web"),
            (2, 10, "forum"),
            (3, 20, None),
            (4, None, "web"),
            (5, -3, "web"),
        ],
        TOKEN_COUNTS_SCHEMA,
    )

    def collect_probabilities(targets):
        sampled_df = sample_mixture(
            df, fit_mixture(df, {"source": targets}, 0.15)
        ).orderBy("doc_id")
        return [row.probability for row in sampled_df.collect()]

    assert collect_probabilities({"web": 1, "books": 5}) == pytest.approx(
        [0.6, 0, 0, 0.6, 0.6]
    )
    assert collect_probabilities({"web": 1, None: 1}) == pytest.approx(
        [0.3, 0.1, 0.1, 0.3, 0.3]
    )


@pytest.mark.parametrize(
    "power, keep, due",
    [
        (0.5, 0.5, {"a": 389.4, "b": 259.6, "c": 1, None: 1}),
        (0, 0.9, {"a": 769.8, "b": 400, "c": 1, None: 1}),
        (1, 0.5, {"a": 450, "b": 200, "c": 0.5, None: 0.5}),
        (0.5, 1, {"a": 900, "b": 400, "c": 1, None: 1}),
    ],
)
def test_tempered_targets_are_capped_at_available_tokens(spark, power, keep, due):
    df = table(
        spark,
        [(1, 900, "a"), (2, 400, "b"), (3, 1, "c"), (4, 1, None)],
        TOKEN_COUNTS_SCHEMA,
    )
    assert dict(
        compute_tempered_targets(df, ["source"], power, keep)["source"].collect()
    ) == pytest.approx(due)


def test_high_cardinality_sources_meet_their_targets(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 1000)
    site_rows = [
        (n, 100 + n % 3000, f"site{n % 3000}", "en" if n < 6000 else "de")
        for n in range(9000)
    ]
    df = table(
        spark,
        site_rows
        + [(n, 500, "hot", "en" if n % 3 else "de") for n in range(9000, 13_500)],
        TOKEN_COUNTS_SCHEMA,
    )
    mixture = fit_mixture(
        df,
        {
            **compute_tempered_targets(df, ["source"], 0.5, 0.1),
            "lang": {"en": 1, "de": 1},
        },
        0.1,
    )
    sampled_df = sample_mixture(df, mixture)
    weights = {"hot": (4500 * 500) ** 0.5} | {
        f"site{n}": (3 * (100 + n)) ** 0.5 for n in range(3000)
    }
    total = sum(weights.values())
    assert compute_token_shares(sampled_df, "source", "probability") == pytest.approx(
        {s: w / total for s, w in weights.items()}, rel=1e-3
    )
    assert compute_token_shares(sampled_df, "lang", "probability") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=2e-4
    )

    monkeypatch.setattr(mixing, "BROADCAST_CELLS", 0)
    salted_df = sample_mixture(with_conflicting_columns(df), mixture)
    assert collect_by_id(salted_df.select(sampled_df.columns)) == collect_by_id(
        sampled_df
    )
    assert salted_df.select("salt", "cell", "row").distinct().collect() == [
        ("clash",) * 3
    ]


@pytest.mark.parametrize("share", [-1.0, float("nan"), float("inf"), None])
def test_rejects_invalid_shares(spark, share):
    targets_df = table(
        spark, [("web", 2.0), ("web", share)], "level string, share double"
    )
    with pytest.raises(ValueError, match="must be finite"):
        fit_mixture(
            table(spark, [(1, 10, "web")], TOKEN_COUNTS_SCHEMA), {"source": targets_df}
        )


def test_rejects_targets_with_no_matching_levels(spark):
    with pytest.raises(ValueError, match="100.00% of the tokens"):
        fit_mixture(
            table(spark, [(1, 10, "web")], TOKEN_COUNTS_SCHEMA), {"source": {"Web": 1}}
        )


def test_most_frequent_long_word_determines_topic(spark):
    long_text = "engine " * 100_000 + "harvest " * 100_001
    texts = [
        "harvest",
        "a harvest\tfestival, a harvest morning ",
        long_text,
        "a b",
        None,
    ]
    actual = collect_by_id(
        with_tokens_and_topic(make_documents(spark, enumerate(texts)), 1000).select(
            "doc_id", "n_tokens", "topic"
        )
    )
    harvest_topic = actual[0][1]
    assert actual == {
        0: (1, harvest_topic),
        1: (6, harvest_topic),
        2: (200_001, harvest_topic),
        3: (2, None),
        4: (0, None),
    }


def test_handles_edge_case_rows(spark):
    rows = [(n, "a b") for n in range(50)] * 2 + [(None, "a b"), (50, None), (51, "")]
    results = sample_tempered_mixture(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert len(results) == 103 and {row.probability for row in results} == {0.5}
    assert len({(row.doc_id, row.sampled) for row in results}) == 53
    assert not any(row.sampled for row in results if row.doc_id is None)
    assert sample_tempered_mixture(make_documents(spark, [])).collect() == []
