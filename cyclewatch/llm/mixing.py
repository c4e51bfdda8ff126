"""Sample a corpus to match target token shares across several dimensions, using only DataFrame functions.

A document's sampling probability is the product of one factor per dimension, capped at 1. The factors come
from iterative proportional fitting (Deming and Stephan, 1940): for each dimension in turn, every level's
factor is scaled by the ratio of target to expected tokens, until all marginals converge.

Fitting runs on *cells*, one row per combination of levels, so a dominant source does not cause data skew.
Targets and weights are also DataFrames, so high-cardinality dimensions such as web domains are supported.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    md5,
    octet_length,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cyclewatch.llm.shuffles import salted_left_join
from cyclewatch.llm.words import split_words
from cyclewatch.operators.ordering import with_running_totals
from cyclewatch.sources.scratch import materialize

Shares = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Shares]

TOLERANCE = 1e-4
# A cell's digest and probability take 24 bytes. Above this many cells, use a salted join instead of a broadcast.
BROADCAST_CELLS = 500_000
_MIN_KEYWORD_BYTES = 6
_CELLS_PER_TASK = 100_000
# Early stopping: stop if this many iterations together reduce the error by less than this fraction.
_PATIENCE, _LEAST_PROGRESS = 4, 0.02


def with_tokens_and_topic(documents: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` (the word count) and a lexical `topic`, for corpora that lack these columns.

    A document's keyword is its most frequent long word, with ties broken by hash. Keywords are hashed into
    `num_topics` buckets, so documents on the same subject tend to share a topic. The topic is null if there
    is no long word. Existing `n_tokens` and `topic` columns are replaced.
    """

    def make_state(
        last_hash: Column, run_length: Column, best_hash: Column, max_run: Column
    ) -> Column:
        return struct(
            last_hash.alias("last"),
            run_length.alias("run"),
            best_hash.alias("best"),
            max_run.alias("most"),
        )

    def update_longest_run(acc: Column, word_hash: Column) -> Column:
        run_length = when(word_hash == acc["last"], acc["run"] + 1).otherwise(1)
        best_hash = when(run_length > acc["most"], word_hash).otherwise(acc["best"])
        return make_state(
            word_hash, run_length, best_hash, greatest(run_length, acc["most"])
        )

    def extract_features(words: Column) -> Column:
        long_words = F.filter(
            words, lambda word: octet_length(word) >= _MIN_KEYWORD_BYTES
        )
        hashes = sort_array(transform(long_words, lambda word: xxhash64(word)))
        null_hash = lit(None).cast("long")
        keyword = aggregate(
            hashes, make_state(null_hash, lit(0), null_hash, lit(0)), update_longest_run
        )["best"]
        topic = pmod(keyword, lit(num_topics))
        return struct(
            size(words).cast("long").alias("n_tokens"), topic.cast("int").alias("topic")
        )

    features = transform(array(split_words("text")), extract_features)
    return documents.drop("n_tokens", "topic").select("*", inline(features))


def aggregate_token_cells(documents: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum `n_tokens` per combination of levels and materialize the result, ignoring null or negative counts.

    The functions below accept either documents or cells, so pre-aggregating avoids rescanning the corpus.
    """
    levels = [col(name).cast("string").alias(name) for name in dimensions]
    cells = (
        documents.filter(col("n_tokens") > 0)
        .groupBy(*levels)
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return materialize(cells, "mixture-cells")


def _level_array(dimensions: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in dimensions))


def _cell_key(dimensions: Sequence[str]) -> Column:
    return unhex(md5(to_json(_level_array(dimensions)))).alias("cell")


def compute_tempered_targets(
    documents: DataFrame, dimensions: Sequence[str], power: float, keep: float
) -> Targets:
    """Compute targets proportional to each level's token count raised to `power`, upweighting small levels.

    Each target is capped at the level's available tokens when sampling the fraction `keep` of all tokens.
    The shortfall is redistributed to the other levels through a common scale factor: the maximum required
    over all size cutoffs at which levels could be exhausted.
    """
    tokens = col("n_tokens")
    unpivoted = documents.filter(tokens > 0).select(
        posexplode(_level_array(dimensions)).alias("axis", "level"), tokens
    )
    level_totals = materialize(
        unpivoted.groupBy("axis", "level").agg(F.sum(tokens).alias("n_tokens")),
        "mixture-levels",
    )
    weighted = level_totals.withColumns(
        {"weight": tokens**power, "strain": tokens ** (power - 1)}
    )
    ranked = with_running_totals(
        weighted, ["axis"], ["strain", "level"], ["n_tokens", "weight"]
    )
    surplus = level_totals.groupBy("axis").agg(
        ((1 - keep) * F.sum(tokens)).alias("spare")
    )
    required_scale = (col("running_n_tokens") - col("spare")) / col("running_weight")
    scales = dict(
        ranked.join(broadcast(surplus), "axis")
        .groupBy("axis")
        .agg(F.max(required_scale))
        .collect()
    )

    def compute_shares(axis: int) -> DataFrame:
        share = least(scales.get(axis, 0.0) * col("weight"), tokens)
        return weighted.filter(col("axis") == axis).select(
            "level", share.alias("share")
        )

    return {name: compute_shares(axis) for axis, name in enumerate(dimensions)}


def _build_share_table(spark: SparkSession, targets: Targets) -> DataFrame:
    """Union all targets into one materialized table of `axis`, `level` and `share`."""

    def to_dataframe(axis: int, shares: Shares) -> DataFrame:
        if not isinstance(shares, DataFrame):
            payload = json.dumps(
                [
                    {"level": level, "share": float(share)}
                    for level, share in shares.items()
                ]
            )
            parsed = from_json(
                lit(payload), "array<struct<level: string, share: double>>"
            )
            shares = spark.range(1).coalesce(1).select(inline(parsed))
        return shares.selectExpr(
            f"{axis} AS axis", "string(level) AS level", "double(share) AS share"
        )

    all_shares = reduce(
        DataFrame.union,
        (to_dataframe(axis, shares) for axis, shares in enumerate(targets.values())),
    )
    share = when(col("share") >= 0, col("share")).otherwise(math.nan)
    return materialize(
        all_shares.groupBy("axis", "level").agg(F.sum(share).alias("share")),
        "mixture-targets",
    )


def _with_targets(cells: DataFrame, targets: Targets) -> DataFrame:
    """Return the cells eligible for sampling, with their target `level` and `share` in `target_<axis>`."""
    shares = _build_share_table(cells.sparkSession, targets)
    totals = (
        shares.groupBy("axis")
        .agg(F.sum("share"), F.sum(when(isnull("level"), col("share"))))
        .collect()
    )
    if not all(math.isfinite(total) for _, total, _ in totals):
        raise ValueError("Shares must be finite, and 0 or more")
    default_shares = {axis: share for axis, _, share in totals}

    cells = cells.select(
        _cell_key(list(targets)),
        _level_array(list(targets)).alias("levels"),
        "n_tokens",
    )
    for axis in range(len(targets)):
        axis_shares = shares.filter(col("axis") == axis).drop("axis")
        share = coalesce("share", lit(default_shares.get(axis)))
        cells = cells.join(
            axis_shares, col("levels")[axis] == col("level"), "left"
        ).filter(share > 0)
        cells = cells.withColumn(
            f"target_{axis}", struct("level", share.alias("share"))
        ).drop("level", "share")
    return cells.drop("levels")


def _sampling_probability() -> Column:
    return exp(least("log_weight", lit(0.0)))


def _rake_dimension(
    cells: DataFrame, axis: int, tokens_per_share: float, single_partition: bool
) -> DataFrame:
    """Scale the weights to one dimension's targets. `misplaced_<axis>` is each cell's contribution to the error."""
    target_col = f"target_{axis}"
    expected = col("n_tokens") * _sampling_probability()
    # A window is faster to plan, but causes skew by sending all cells of a level (e.g. a language) to one task.
    if single_partition:
        with_marginals = cells.withColumn(
            "margin", F.sum(expected).over(Window.partitionBy(target_col))
        )
    else:
        with_marginals = cells.join(
            cells.groupBy(target_col).agg(F.sum(expected).alias("margin")), target_col
        )
    ratio = col(target_col)["share"] * tokens_per_share / col("margin")
    updates = {
        f"misplaced_{axis}": expected * F.abs(ratio - 1),
        "log_weight": col("log_weight") + log(ratio),
    }
    return with_marginals.withColumns(updates).drop("margin")


def _fit_weights(
    cells: DataFrame, axes: range, budget: float, single_partition: bool
) -> tuple[DataFrame, float]:
    """Rake the dimensions until the marginals converge or stop improving. Return the weighted cells and error."""
    cells = materialize(cells.withColumn("log_weight", lit(0.0)), "mixture-weights")
    active_targets = cells.select(
        posexplode(array(*(f"target_{axis}" for axis in axes))).alias("axis", "target")
    )
    share_totals = sorted(
        active_targets.distinct().groupBy("axis").agg(F.sum("target.share")).collect()
    )
    if not share_totals:
        return cells, float(budget > 0)

    errors = [math.inf] * _PATIENCE
    while True:
        cells = cells.coalesce(1) if single_partition else cells
        for axis, total in share_totals:
            cells = _rake_dimension(cells, axis, budget / total, single_partition)
        observation = Observation()
        error_sums = (F.sum(f"misplaced_{axis}") for axis in axes)
        cells = materialize(cells.observe(observation, *error_sums), "mixture-weights")
        errors.append(max(observation.get.values()) / budget)
        if not TOLERANCE < errors[-1] < errors[-1 - _PATIENCE] * (1 - _LEAST_PROGRESS):
            return cells, errors[-1]


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the sampling `probability` per `cell`, and the error as a fraction of the token budget."""

    dimensions: list[str]
    cells: DataFrame
    cell_count: int
    error: float


def fit_mixture(
    documents: DataFrame, targets: Targets, keep: float = 0.5, strict: bool = True
) -> Mixture:
    """Fit sampling probabilities that retain the fraction `keep` of all `n_tokens`, split according to `targets`.

    `targets` maps a column to the relative shares of its levels, given as a mapping or as a DataFrame of
    `level` and `share` in which duplicate levels are summed. The level None covers nulls and all unlisted
    levels; without it, those documents are never sampled. The share of a level with no tokens is
    redistributed proportionally, so empty input satisfies any targets.

    Fitting iterates until the marginals are within `TOLERANCE`. It cannot converge if targets conflict or
    require more tokens than a level has, since sampling is without replacement. In that case it raises
    ValueError if `strict`, and otherwise returns the last mixture with its residual `error`.
    """
    if not 0 < keep <= 1 or not targets:
        raise ValueError(
            "`keep` must be above 0 and at most 1, and there must be a target"
        )
    cells = aggregate_token_cells(documents, list(targets))
    cell_count, budget = cells.agg(
        count("*"), keep * zeroifnull(F.sum("n_tokens"))
    ).first()
    weights, error = _fit_weights(
        _with_targets(cells, targets),
        range(len(targets)),
        budget,
        cell_count <= _CELLS_PER_TASK,
    )
    if strict and error > TOLERANCE:
        raise ValueError(
            f"The targets cannot all be met: {error:.2%} of the tokens are off"
        )
    probabilities = weights.select(
        "cell", F.round(_sampling_probability(), 12).alias("probability")
    )
    return Mixture(list(targets), probabilities, cell_count, error)


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling `probability` and a `sampled` flag.

    Sampling uses a hash of `doc_id` and the seed, so it is deterministic across runs and duplicate rows.
    Rows with a null ID are never sampled, and a combination of levels that had no tokens during fitting has
    probability 0. Returns one row per input row. Existing `probability` and `sampled` columns are replaced,
    and all others are preserved.
    """
    input_df = documents.drop("probability", "sampled")
    keyed_rows = input_df.select(
        "doc_id", _cell_key(mixture.dimensions), struct("*").alias("row")
    )
    if mixture.cell_count <= BROADCAST_CELLS:
        weighted = keyed_rows.join(broadcast(mixture.cells), "cell", "left")
    else:
        weighted = salted_left_join(keyed_rows, mixture.cells, ["cell"], "doc_id")
    probability = zeroifnull("probability")
    uniform_draw = (
        shiftrightunsigned(xxhash64("doc_id", lit("mixture"), lit(seed)), 11) / 2.0**53
    )
    is_sampled = col("doc_id").isNotNull() & (uniform_draw < probability)
    return weighted.select(
        "row.*", probability.alias("probability"), is_sampled.alias("sampled")
    )


def sample_tempered_mixture(
    documents: DataFrame, power: float = 0.7, keep: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a mixture using `compute_tempered_targets` for `source`, `lang` and the lexical topic of `text`.

    Returns each row's `doc_id`, the three dimensions, `n_tokens`, `probability`, `sampled` and the fit's
    `margin_error`, which exceeds `TOLERANCE` only if the corpus cannot satisfy all three marginals. A null
    source, language or topic is treated as its own level, and null or empty text has no tokens. Text is
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    dimensions = ["source", "lang", "topic"]
    features = materialize(
        with_tokens_and_topic(documents).select("doc_id", *dimensions, "n_tokens"),
        "mixture",
    )
    cells = aggregate_token_cells(features, dimensions)
    mixture = fit_mixture(
        cells,
        compute_tempered_targets(cells, dimensions, power, keep),
        keep,
        strict=False,
    )
    return sample_mixture(features, mixture, seed).withColumn(
        "margin_error", lit(round(mixture.error, 9))
    )
