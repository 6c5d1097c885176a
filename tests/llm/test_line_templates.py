import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tallystar.llm import queries
from tallystar.llm.line_templates import drop_lines, find_recurring_lines
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_corpus,
    write_and_read_table,
    tokenize_words,
    write_table,
)

# Synthetic boilerplate: regex-masked fields, fields detected only by token frequency voting, and no variable fields.
BOILERPLATE = [
    "Last updated {number} days ago by {name}@example.org",
    "Posted by {name} in the category {topic} and tagged as such",
    "  All rights\treserved.\r",
]


def with_boilerplate(rows):
    rng = Random(1)
    for doc_id, text, *rest in rows[:30]:
        fields = {
            "number": doc_id,
            "name": "".join(rng.choices("abcdef", k=6)),
            "topic": rng.choice("xyz"),
        }
        first_line, remaining_text = text.split("\n", 1)
        yield doc_id, f"{first_line}\n{BOILERPLATE[doc_id % 3].format(**fields)}\n{remaining_text}", *rest
    yield from rows[30:]


def remove_boilerplate_brute_force(rows, min_documents=3):
    def tokenize_and_mask(line):
        masked = tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in tokenize_words(line)
        )
        return (
            masked
            if any(map(str.isalpha, "".join(masked)))
            else tuple(tokenize_words(line))
        )

    def extract_fields(tokens):
        return [(len(tokens), tokens[:2], *token) for token in enumerate(tokens[2:])]

    lines_by_doc = {
        row[:2]: [tokenize_and_mask(line) for line in (row[1] or "").split("\n")]
        for row in rows
    }
    support = Counter(
        field
        for tokens in set().union(*lines_by_doc.values())
        for field in extract_fields(tokens)
    )

    def extract_template(tokens):
        sorted_support = sorted(
            (support[field] for field in extract_fields(tokens)), reverse=True
        )
        constant_fields = [
            field
            for field in extract_fields(tokens)
            if support[field] >= sorted_support[-(-3 * len(sorted_support) // 5) - 1]
        ]
        return tokens[:2], *constant_fields

    docs_by_template = defaultdict(set)
    for doc_key, masked_lines in lines_by_doc.items():
        for tokens in filter(None, masked_lines):
            docs_by_template[extract_template(tokens)].add(doc_key)
    for doc_id, text, *_ in rows:
        dropped_indices = [
            i
            for i, tokens in enumerate(lines_by_doc[doc_id, text])
            if len(docs_by_template[extract_template(tokens)]) >= min_documents
        ]
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in dropped_indices
        )
        yield doc_id, cleaned_text, dropped_indices, len(dropped_indices)


def test_matches_brute_force_on_edge_cases_and_shared_prefixes(
    spark, tmp_path, as_if_large
):
    rng, clean_rows = Random(2), generate_corpus()
    tokens = ["a", "a", "a", "b", "b", "c", "d", "7", "x://y", "", "\t"]
    shared_prefix_rows = [
        (
            1000 + i,
            "\n".join(
                " ".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(6)
            ),
        )
        for i in range(200)
    ]
    rows = [
        *with_boilerplate(clean_rows),
        *shared_prefix_rows,
        (2000, "\n".join(f"row {i} of one table" for i in range(9))),
    ]
    cleaned_df = queries.documents_without_boilerplate(
        spark, write_table(tmp_path, rows)
    )
    result = cleaned_df.collect()
    assert_same_rows(result, remove_boilerplate_brute_force(rows))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(cleaned_df))

    texts = {row.doc_id: row.text for row in result}
    assert all(
        texts[doc_id] == text for doc_id, text, *_ in [*clean_rows[:91], rows[-1]]
    )


def test_keep_first_preserves_first_occurrence_and_all_columns(spark, tmp_path):
    docs = write_and_read_table(
        spark,
        tmp_path,
        [(None, "Page 1 of 9"), (5, "Page 2 of 9\nfive"), (6, "six\n\nPage 3 of 9")],
    )
    cleaned_df = drop_lines(docs, find_recurring_lines(docs, keep_first=True)).select(
        "document.*"
    )
    assert cleaned_df.columns == docs.columns
    expected = [(None, ""), (5, "Page 2 of 9\nfive"), (6, "six\n")]
    assert_same_rows(
        cleaned_df.collect(),
        [(*row, None, None, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.documents_without_boilerplate(
            spark, write_table(tmp_path, [])
        ).collect()
        == []
    )


def test_rejects_min_documents_below_two(spark, tmp_path):
    with pytest.raises(ValueError, match="min_documents"):
        find_recurring_lines(write_and_read_table(spark, tmp_path, []), min_documents=1)
