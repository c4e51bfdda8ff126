"""Predefined jobs, each applying one operator to a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    sha2,
    size,
    transform,
)

from cyclewatch.llm import language, mixing, packing, token_records, top_k
from cyclewatch.llm.embedding_dedup import find_near_duplicate_vectors
from cyclewatch.llm.jaccard import jaccard_components
from cyclewatch.llm.passages import remove_repeated_passages
from cyclewatch.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from cyclewatch.llm.tables import read_documents, read_embeddings
from cyclewatch.sources.scratch import create_scratch_folder


def get_reference_sql(name: str) -> str:
    """Return a job's DuckDB reference query, covering the output columns that can be expressed in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    `spans` lists every secret as kind:start:end. The per-pattern counts and `base_sha256`, a digest of a list
    in the same format, cover only pattern-matched secrets; `n_parsed` counts decoded keys and tokens.
    The span of an assignment covers the whole match, from the keyword to the end of the value.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*SECRET_PATTERNS)))
        .cast("long")
        .alias("n_parsed"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens with temperature scaling, returning each document's probability and selection flag."""
    return mixing.sample_tempered_mixture(read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label using a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the 25% `held_out` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = language.fit_language_profiles(documents.filter("NOT held_out"))
    return language.identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th id, after quantizing to steps of 1/256."""
    quantized = top_k.quantize("embedding", 256).alias("vector")
    vectors = read_embeddings(spark, data_dir).select("vec_id", quantized)
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-word training sequences. Near-duplicates never share a sequence."""
    documents = read_documents(spark, data_dir)
    clusters = jaccard_components(documents, count_links=False).select(
        "doc_id", col("component_id").alias("cluster")
    )
    token_counts = packing.with_tokens_and_cluster(documents).select(
        "doc_id", "n_tokens", "source"
    )
    return packing.pack_sequences(token_counts.join(clusters, "doc_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that duplicates an earlier one."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read them back and return each offset, length and checksum.

    If `output_dir` is omitted, the records go to a scratch directory that lasts until the application ends.
    """
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    documents = read_documents(spark, data_dir)
    token_records.write_token_records(
        documents, output_dir, token_records.default_tokenizer(), end_id=2
    )
    return token_records.read_token_records(spark, output_dir).select(
        "doc_id",
        "start",
        floor(length("ids") / 4).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
