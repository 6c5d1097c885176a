from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallystar.llm.blocks import (
    aggregate_corpus_counts,
    map_blocks,
    encode_blocks,
    decode_totals,
)
from tallystar.llm.documents import text_or_empty
from tallystar.sources.scratch import stage
from tests.llm.corpus import generate_corpus, tokenize_lowercase, write_and_read_table


@pytest.mark.parametrize("direct_shards", [100, 1], ids=["direct", "through relays"])
def test_each_block_receives_global_word_counts(
    spark, tmp_path, monkeypatch, direct_shards
):
    monkeypatch.setattr("tallystar.llm.blocks.SHARD_KEYS", 4000)
    monkeypatch.setattr("tallystar.llm.blocks.DIRECT_SHARDS", direct_shards)

    def count_words(block):
        keys, counts = np.unique(block.word_hashes, return_counts=True)
        return keys, np.stack([counts, 1000 * counts], axis=1)

    def build_totals_table(block, encoded_totals):
        counts, scaled_counts = decode_totals(encoded_totals).T
        return pa.table(
            {
                "word": count_words(block)[0].view(np.int64),
                "once": counts,
                "scaled": scaled_counts,
            }
        )

    rows = generate_corpus(30)
    word_counts = Counter(word for row in rows for word in tokenize_lowercase(row[1]))
    # Each text gets its own block, so some blocks have no words to look up.
    columns = [
        col("doc_id").alias("key"),
        text_or_empty(),
        xxhash64("text").alias("part"),
    ]
    blocks_df = stage(
        encode_blocks(write_and_read_table(spark, tmp_path, rows).select(columns))
    )
    corpus_counts_df = stage(
        aggregate_corpus_counts(blocks_df, count_words, word_counts.total())
    )

    assert corpus_counts_df.agg(F.sum("counted_keys")).first()[0] == len(word_counts)
    totals = map_blocks(
        blocks_df,
        corpus_counts_df,
        build_totals_table,
        "word bigint, once bigint, scaled bigint",
    ).collect()
    expected = {
        (xxhash.xxh3_64_intdigest(word.encode()), count, 1000 * count)
        for word, count in word_counts.items()
    }
    assert {
        (word_hash % 2**64, count, scaled_count)
        for word_hash, count, scaled_count in totals
    } == expected
