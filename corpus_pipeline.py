"""Transform raw documents into packed training sequences.

Usage: spark-submit corpus_pipeline.py DATA OUTPUT

Each stage consumes the full output of the previous stage and is checkpointed before the next begins. All but
the last return the `documents` columns and drop any others. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from cyclewatch.llm.jaccard import drop_near_duplicates
from cyclewatch.llm.language import identify_language, fit_language_profiles
from cyclewatch.llm.mixing import sample_tempered_mixture
from cyclewatch.llm.packing import pack_texts
from cyclewatch.llm.secret_scan import redact_secrets
from cyclewatch.llm.shuffles import checkpoint_and_clean_shuffles
from cyclewatch.llm.tables import DOCUMENT_COLUMNS, read_documents
from cyclewatch.session import build_session

# Short or mixed text in known languages scores about 0.4 or more, random letters 0.2, and other scripts 0.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's labelled languages and fill missing labels with predictions.

    Text that is null or has no letters is dropped. If no document has a `lang` to train on, all others are kept.
    """
    docs, profiles = docs.select(*DOCUMENT_COLUMNS), fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_language(docs, profiles).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group. Null ids are dropped."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and recompute `n_chars`. No rows are dropped."""
    return (
        redact_secrets(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, downweighting large sources, languages and topics in favour of small ones.

    Rows with the same id are kept or dropped together. Rows with a null id are dropped.
    """
    sampled_ids_df = sample_tempered_mixture(docs).filter("sampled").select("doc_id")
    return docs.select(*DOCUMENT_COLUMNS).join(sampled_ids_df, "doc_id", "left_semi")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its text and its position in a training sequence."""
    return pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", draw_mixture),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
