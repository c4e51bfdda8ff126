import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from cyclewatch.llm.blocks import BlockedCorpus, DuplicateHashCounter
from cyclewatch.llm.shuffles import salted_left_join
from tests.llm.corpora import make_documents, generate_words


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_hash_counter_returns_counts_and_first_occurrences_with_one_text_shuffle(
    spark, capsys, key_type
):
    rng = random.Random(1)
    texts = {
        doc_id: ["hot", *generate_words(rng, 20, 3000), "hot"]
        for doc_id in range(-100, 200)
    }
    blocks = BlockedCorpus(
        make_documents(spark, ((n, " ".join(words)) for n, words in texts.items())),
        block_bytes=1000,
    )
    hash_counter = DuplicateHashCounter(blocks.count, key_type, doc_id=np.int64)

    def find_duplicate_words(block, hash_counts):
        duplicates, stats = hash_counter.look_up(hash_counts, block.words.hashes)
        return pa.table({"holder": block.ids[block.words.text_of[duplicates]], **stats})

    hash_counts = hash_counter.take(
        blocks, lambda block: (block.words.hashes, block.ids[block.words.text_of])
    )
    result_df = blocks.apply(
        find_duplicate_words, "holder long, count long, doc_id long", hash_counts
    )
    occurrences = [(word, doc_id) for doc_id, words in texts.items() for word in words]
    counts = Counter(word for word, _ in occurrences)
    first_doc_ids = dict(reversed(occurrences))
    expected = [
        (doc_id, counts[word], first_doc_ids[word])
        for word, doc_id in occurrences
        if counts[word] > 1
    ]
    assert blocks.count > 50 and sorted(map(tuple, result_df.collect())) == sorted(
        expected
    )
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_salted_left_join_matches_left_join_and_mitigates_skew(
    spark, many_tasks, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    actual = (
        salted_left_join(skewed_df, lookup_df, ["key"], "id")
        .select("key", "id", "value", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in actual) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
    )
    assert max(Counter(row[3] for row in actual).values()) < 9000 / 16
