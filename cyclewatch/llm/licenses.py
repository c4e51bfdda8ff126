"""Detect the license of each file using only DataFrame functions.

1. Extract *passages*: sentences, paragraphs and comment blocks that mention licensing, anywhere in a file.
   A license file often bundles several licenses, so each of its sections is also a passage.
2. Represent passages and templates as sparse TF-IDF vectors of word unigrams and bigrams, joined on term.
   IDF is computed from the templates, so terms that distinguish licenses get the most weight, and a file's
   result does not depend on the rest of the corpus.
3. A file that declares no license inherits from the license file in its nearest enclosing directory.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cyclewatch.llm.license_texts import PROPRIETARY, standard_templates
from cyclewatch.llm.shuffles import salted_left_join
from cyclewatch.operators.ordering import top_n_per_group
from cyclewatch.sources.scratch import materialize

UNRECOGNIZED = "NOASSERTION"
MIN_SIMILARITY = 0.7
CLOSE_SIMILARITY = 0.8
# Limits the broadcast index to about a million term weights.
MAX_TEMPLATE_CHARACTERS = 4_000_000

# These patterns expect lowercased text.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights reserved|public domain|cc0 1|(?:released|distributed) under"
_LICENSE_FILE_PATTERN = r"^(?:(?:un|mit-)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"
_SENTENCE_END_PATTERN = r"(?<=[.!?;])(?<!\bv\.) +|\n"
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SECTION_END_PATTERN = r"\n(?=[ \t]*+(?:[-=_]{4}|copyright +(?:\(c\)|©|\d)))"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?+)++"
_URL_PATTERN = r"https?://\S+"
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)*+"

_PASSAGE_KEYS = ["file", "section", "passage"]


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear `frequency` of each unigram and bigram in the lowercased `text`, per key."""
    normalized_text = replace(
        regexp_replace("text", _URL_PATTERN, " "), lit("licence"), lit("license")
    )
    tokenized = texts.select(
        *keys, regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    terms = tokenized.select(
        *keys, explode(concat("words", bigrams)).alias("term")
    ).dropna(subset="term")
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _idf(licenses_with_term: Column, license_count: int) -> Column:
    return log((1 + license_count) / (1 + licenses_with_term)) + 1


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], license_count: int
) -> DataFrame:
    """Build an inverted index with each term's IDF (`rarity`) and L2-normalized weight per template (`uses`)."""
    payload = json.dumps(
        [
            {"template": i, "license": name, "text": text}
            for i, (name, text) in enumerate(templates)
        ]
    )
    rows = from_json(
        lit(payload), "array<struct<template: int, license: string, text: string>>"
    )
    texts = (
        spark.range(1)
        .coalesce(1)
        .select(inline(rows))
        .withColumn("text", lower("text"))
    )
    idf = _idf(
        size(collect_set("license").over(Window.partitionBy("term"))), license_count
    )
    weight = col("frequency") * col("rarity")
    posting = struct(
        "template", "license", "length", (weight / col("length")).alias("unit_weight")
    )
    return (
        _compute_term_frequencies(texts, "template", "license")
        .withColumn("rarity", idf)
        .withColumn(
            "length", sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
        )
        .groupBy("term", "rarity")
        .agg(collect_list(posting).alias("uses"))
    )


def _extract_passages(files: DataFrame, keyword_pattern: str) -> DataFrame:
    candidate_files = files.withColumn("text", lower("text")).filter(
        col("text").rlike(keyword_pattern)
    )
    section_texts = when(
        col("is_license_file"), split("text", _SECTION_END_PATTERN)
    ).otherwise(array("text"))
    sections = candidate_files.select(
        "file", "is_license_file", posexplode(section_texts).alias("section", "text")
    )
    segments = concat(
        split("text", _SENTENCE_END_PATTERN),
        split("text", _PARAGRAPH_END_PATTERN),
        regexp_extract_all("text", lit(_COMMENT_BLOCK_PATTERN), 0),
        array(when(col("is_license_file"), col("text"))),
    )
    passages = sections.select(
        "file", "section", explode(segments).alias("text")
    ).filter(col("text").rlike(keyword_pattern))
    # Terms are only grouped within a passage, so partitioning by passage avoids later shuffles. The exploded
    # terms are much larger than the passages, so set the partition count explicitly to stop Spark coalescing.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        passages.withColumn("passage", xxhash64("text"))
        .repartition(num_partitions, *_PASSAGE_KEYS)
        .distinct()
    )


def _match_license_templates(
    passages: DataFrame, index: DataFrame, license_count: int, min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each file with a passage that matches a template."""

    def compute_tfidf(texts: DataFrame) -> DataFrame:
        weight = col("frequency") * coalesce("rarity", _idf(lit(1), license_count))
        return (
            _compute_term_frequencies(texts, *_PASSAGE_KEYS)
            .join(broadcast(index), "term", "left")
            .withColumn("weight", weight)
        )

    # Prune ordinary prose: the fraction of a passage's norm in template terms is an upper bound on cosine similarity.
    squared_weight = col("weight") ** 2
    upper_bound = sqrt(
        F.sum(when(isnotnull("rarity"), squared_weight)) / F.sum(squared_weight)
    )
    bounds = (
        compute_tfidf(passages)
        .groupBy(_PASSAGE_KEYS)
        .agg(F.round(upper_bound, 9).alias("bound"))
    )
    candidates = passages.join(
        bounds.filter(col("bound") >= min_similarity), _PASSAGE_KEYS, "left_semi"
    )
    norm = sqrt(F.sum(squared_weight).over(Window.partitionBy(_PASSAGE_KEYS)))
    vectors = compute_tfidf(candidates).withColumn("weight", col("weight") / norm)
    similarities = (
        vectors.select(*_PASSAGE_KEYS, "weight", inline("uses"))
        .groupBy(*_PASSAGE_KEYS, "template", "license", "length")
        .agg(F.round(F.sum(col("weight") * col("unit_weight")), 9).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    best_matches = top_n_per_group(
        similarities, _PASSAGE_KEYS, [desc("similarity"), "license", "template"]
    )
    # Score only the similarity above the threshold, or a shared disclaimer would outweigh the short grant before it.
    score = F.round((col("similarity") - min_similarity) * col("length"), 6)
    close_section_order = when(
        col("similarity") >= CLOSE_SIMILARITY, col("section")
    ).asc_nulls_last()
    order = [
        col("license") == PROPRIETARY,
        close_section_order,
        score.desc(),
        "license",
        desc("similarity"),
    ]
    return top_n_per_group(best_matches, ["file"], order).select(
        "file", "license", "similarity"
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory to its own license file, falling back to that of its nearest ancestor."""
    license_files = files.filter("is_license_file").select(
        "repository",
        col("directory").alias("ancestor"),
        struct("license", "similarity", col("doc_id").alias("license_doc_id")).alias(
            "grant"
        ),
    )
    order = [desc("grant.similarity"), "grant.license", "grant.license_doc_id"]
    license_files = top_n_per_group(license_files, ["repository", "ancestor"], order)
    ancestor_paths = transform(
        sequence(lit(0), size("directory")), lambda n: F.slice("directory", 1, n)
    )
    directories = (
        files.dropna(subset="directory").select("repository", "directory").distinct()
    )
    ancestors = directories.withColumn("ancestor", explode(ancestor_paths))
    matched = salted_left_join(
        ancestors, license_files, ["repository", "ancestor"], "directory"
    ).dropna(subset="grant")
    return top_n_per_group(
        matched, ["repository", "directory"], [size("ancestor").desc()]
    ).drop("ancestor")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license of each file, given `doc_id`, `repository`, `path` (slash-separated) and `text`.

    Returns the first three columns plus `license`, its cosine `similarity`, `license_doc_id` (the file that
    declares it) and `origin`: 'license_file', 'header', 'inherited' or 'none'. `templates` contains
    (license, text) pairs, and each text must match `keyword_pattern` when lowercased.

    Each passage is matched to its most similar template. Any license takes precedence over "All rights
    reserved", and matches of at least `CLOSE_SIMILARITY` over weaker ones. In a license file, the first
    section with such a match is used, because bundled licenses follow the project's own. Remaining matches
    are ranked by the amount of matching text, with ties broken by license name. An unmatched license file
    gets `NOASSERTION`, which is inherited instead of any ancestor's license. If a directory has several
    license files, the one with the highest similarity applies.

    The full text is scanned. Null or empty text declares no license, and a file without a repository or
    path inherits none. Returns one row per input row, including duplicates and rows with a null ID. Other
    columns are ignored, and empty input produces empty output.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    license_count = len({name for name, _ in templates})
    index = _build_template_index(files.sparkSession, templates, license_count)

    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    enriched_files = files.select(
        "doc_id",
        "repository",
        "path",
        "text",
        concat_ws(":", "doc_id", xxhash64("path", "text")).alias("file"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        lower(try_element_at(path_parts, lit(-1)))
        .rlike(_LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
    )
    matches = _match_license_templates(
        _extract_passages(enriched_files, keyword_pattern),
        index,
        license_count,
        min_similarity,
    )
    scanned = enriched_files.drop("text").join(matches, "file", "left")
    declared_license = coalesce("license", when(col("is_license_file"), UNRECOGNIZED))
    scanned = materialize(scanned.withColumn("license", declared_license), "licenses")

    declares_license = col("license").isNotNull()
    grant = struct("license", "similarity", col("doc_id").alias("license_doc_id"))
    origin = (
        when(col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(col("grant").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        salted_left_join(
            scanned,
            _resolve_inherited_licenses(scanned),
            ["repository", "directory"],
            "file",
        )
        .withColumns(
            {
                "origin": origin,
                "grant": when(declares_license, grant).otherwise(col("grant")),
            }
        )
        .select("doc_id", "repository", "path", "grant.*", "origin")
    )
