"""Builders for small test corpora. All languages, texts and labels are synthetic."""

from __future__ import annotations

import re
import string
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq

from tallystar import crosscheck
from tests.builders import make_arrow_table
from tests.comparing import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key document size copies kept score hits block part key digest dropped_lines profile held_out".split()

_SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro shi".split(),
    "or": "or ung sch ein ber heit ver zu pf ach ü".split(),
    "el": "el la que ción os ar ñe do ez ue mi".split(),
}

EDGE_CASE_ROWS = [
    (-1, None, "ka", "web"),
    (-2, "", None, None),
    (-3, " \t\r\n\x0b\x0c", "ka", ""),
    (-4, "one", "or", "web"),
    (-5, "ONE", None, "web"),
    (-6, "12 + 34 = 46 !", "el", "Web"),
    (
        -7,
        "a\u00a0b \u2003 É é\x00\x1c 😀\u0085 x\r\n\r\n  it's <|endoftext|> 漢字 \u3000 ",
        "el",
        "😀",
    ),
    (-8, "the same row twice", "ka", "web"),
    (-8, "the same row twice", "ka", "web"),
    (-8, "and its id with another text", "ka", "books"),
    (None, "a text without an id", "ka", "web"),
    (None, "the same  row\ttwice", None, None),
    (-9, "x" * 20_000, "or", "books"),
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    rng = Random(lang)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=1 + min(rank // 8, 3)))
        for rank in range(3000)
    ]
    return words, list(accumulate(1 / rank for rank in range(2, 3002)))


def generate_text(
    rng: Random, num_words: int, lang: str = "ka", words_per_line: int = 25
) -> str:
    vocabulary, cum_weights = _build_vocabulary(lang)
    words = rng.choices(vocabulary, cum_weights=cum_weights, k=num_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def generate_corpus(num_docs: int = 90, seed: int = 1) -> list[tuple]:
    """Generate documents in three languages and four sources, with IDs starting at 0.

    One very long document and the edge-case rows are appended at the end.
    """
    rng, langs = Random(seed), list(_SYLLABLES)
    sources = ["web", "web", "books", "news", "Web"]
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(60, 400), langs[doc_id % 3]),
            langs[doc_id % 3],
            sources[doc_id % 5],
        )
        for doc_id in range(num_docs)
    ]
    return [*rows, (num_docs, generate_text(rng, 30_000), "ka", "web"), *EDGE_CASE_ROWS]


def write_table(
    folder: Path,
    rows,
    ddl: str = DOCUMENT_SCHEMA,
    name: str = "documents",
    files: int = 2,
) -> str:
    """Write the rows to a dataset folder as Parquet, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    (folder / f"{name}.parquet").mkdir(parents=True)
    for file_index in range(files):
        table = make_arrow_table(rows[file_index::files], ddl)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column,
                make_arrow_table([(column,)] * len(table), "extra string")["extra"],
            )
        pq.write_table(table, folder / f"{name}.parquet" / f"{file_index}.parquet")
    return str(folder)


def write_and_read_table(spark, folder: Path, rows, **options):
    return spark.read.parquet(
        f"{write_table(folder, rows, **options)}/{options.get('name', 'documents')}.parquet"
    )


def assert_matches_sql(df, name: str, folder: str, table: str = "documents") -> None:
    path = Path(folder, f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        expected = connection.sql(crosscheck.statement(name))
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
