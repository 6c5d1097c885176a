import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallystar.llm import queries
from tallystar.llm.harmonic_packing import assemble, cut, pack, slot_sizes
from tallystar.llm.tokens import TokenEncoder
from tests.comparing import get_query_plan
from tests.llm.corpus import generate_corpus, write_and_read_table, write_table


def get_tokenizer_path(filename=queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts, tokenizer_file=queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_by_sequence(pieces) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(1)
    fragments = [
        *"    \n\n\t\r\x1c\u0085\u00a0\u2003\u3000«’é漢😀1.,a",
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = TokenEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for batch in (texts[:2000], texts[1000:], [""]):
        ids, counts = encoder.encode(pa.array(["skipped", *batch])[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(batch, name)


@pytest.mark.parametrize("capacity, slack", [(2048, 32), (100, 0), (7, 3), (1, 32)])
def test_padding_per_document_does_not_exceed_slack(capacity, slack):
    slots = slot_sizes(capacity, slack)
    doc_tokens = np.arange(1, 3 * capacity)
    doc_indices, lengths = cut(doc_tokens, slots, slack)
    assert (
        lengths.min() > 0
        and np.bincount(doc_indices, lengths).tolist() == doc_tokens.tolist()
    )
    assert (
        np.bincount(doc_indices, slots[np.searchsorted(slots, lengths)] - lengths).max()
        <= slack
    )


def test_packs_each_token_exactly_once_by_size_class_on_edge_cases(spark, tmp_path):
    rows = generate_corpus()
    packed_df = pack(
        write_and_read_table(spark, tmp_path, rows),
        get_tokenizer_path(),
        end_id=1,
        capacity=256,
        slack=8,
    )
    pieces = packed_df.collect()
    assert "Exchange" not in get_query_plan(packed_df)

    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )

    assembled_by_id = {
        row.sequence_id: row
        for row in assemble(packed_df, pad_id=7, capacity=256).collect()
    }
    for sequence in group_by_sequence(pieces):
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and n_tokens <= 256
        assert {piece.pieces_per_sequence for piece in sequence} in (
            {len(sequence)},
            {None},
        )
        padded_ids = b"".join(piece.ids for piece in sequence) + b"\x07\0\0\0" * (
            256 - n_tokens
        )
        assert assembled_by_id[sequence[0].sequence_id][1:] == (
            n_tokens,
            padded_ids,
            offsets,
        )


def test_sample_documents_are_packed_with_little_padding(spark, data_dir):
    texts = dict(
        queries.read_table(spark, f"{data_dir}/sf0.001")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }
    pieces = queries.packed_pieces(spark, f"{data_dir}/sf0.001").collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.97 * 2048 * len(group_by_sequence(pieces))
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert queries.packed_pieces(spark, write_table(tmp_path, [])).collect() == []
