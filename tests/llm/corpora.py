"""Small synthetic corpora, and helpers to convert them to and from DataFrames."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """block salt class cell root count key row place position id score lang_pred secrets topic
n_tokens probability sampled piece shard offset bin_id file license directory weight vector pivot page""".split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples. Missing trailing values are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from tuples that start with (doc_id, text)."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES` that is not already present."""
    return rows.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def collect_by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict mapping the first column, which must be unique, to the remaining columns."""
    collected = rows.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 10**6
) -> list[str]:
    """Generate `length` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocab_size: int = 10**6
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = generate_words(
            rng, num_inserted, vocab_size
        )
    return edited


def find_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(rows: DataFrame) -> bool:
    """Return whether the physical plan contains operators that run outside the JVM."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
