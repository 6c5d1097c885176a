"""Remove boilerplate lines using log-parser template mining with a fixed-depth parse tree (He et al., 2017).

1. A line's *shape* is its token sequence, with tokens containing a digit, ``@`` or ``://`` replaced by a wildcard.
2. Its path in the tree is its token count followed by its leading tokens.
3. Within each leaf, a token's support is the number of shapes that have it at that position. A shape keeps its
   highest-support tokens and masks the rest to form its *template*. Unlike incremental clustering, this is independent
   of line order.
4. A line is dropped if its template appears in enough documents.

The tree is represented as a table grouped by path and is never built explicitly. Only built-in functions are used.
Shapes, leaves and templates are shuffled as 64-bit hashes, counts are pre-aggregated, and skewed join keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tallystar.llm.documents import to_keyed_documents, row_key
from tallystar.operators.joins import join_lookup_tables
from tallystar.sources.scratch import Stager, stage, working_tables

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*+"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in higher-order functions."""
    return transform(array(value), func)[0]


def _mask_line(line: Column) -> Column:
    """Normalise whitespace and mask variable tokens. Masking is skipped if it would leave no letters."""

    def mask_variables(normalised: Column) -> Column:
        shape = regexp_replace(normalised, _VARIABLE_TOKEN, WILDCARD)
        return when(shape.rlike(r"\p{L}"), shape).otherwise(normalised)

    # Fast path: nearly all prose lines need no changes, which a single scan detects.
    needs_cleanup = concat(lit(" "), line, lit(" ")).contains("  ") | line.rlike(
        r"[0-9@/\x09-\x0D]"
    )
    return when(
        needs_cleanup, mask_variables(trim(regexp_replace(line, r"\s+", " ")))
    ).otherwise(line)


def _extract_line_occurrences(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return the ``row_key``, ``line_no``, ``shape_id`` and ``leaf`` of every non-blank line."""
    texts = docs.select(row_key(), "text")
    lines = texts.select(
        "row_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    masked_lines = lines.where(col("line").rlike(r"\S")).withColumn(
        "shape", _mask_line(col("line"))
    )
    n_spaces = octet_length("shape") - octet_length(replace("shape", lit(" ")))
    leaf = xxhash64(n_spaces, substring_index("shape", " ", leading_tokens))
    return masked_lines.select(
        "row_key", "line_no", xxhash64("shape").alias("shape_id"), leaf.alias("leaf")
    )


def _find_candidate_shapes(
    docs: DataFrame, occurrences: DataFrame, min_documents: int, materialise: Stager
) -> DataFrame:
    """Return the distinct shape strings of the leaves where generalisation could produce a recurring template."""
    leaves = occurrences.groupBy("leaf").agg(
        ((F.min("shape_id") < F.max("shape_id")) & (count("*") >= min_documents)).alias(
            "is_contested"
        )
    )
    candidates = join_lookup_tables(
        occurrences,
        {"leaf": materialise(leaves.where("is_contested").select("leaf"))},
        spread_by="row_key",
    )
    positions_by_doc = candidates.groupBy("row_key").agg(
        collect_set(struct("line_no", "leaf")).alias("places")
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "places",
            lambda pos: struct(
                pos.leaf.alias("leaf"), lines[pos.line_no].alias("line")
            ),
        )

    texts = docs.select(row_key(), "text").join(
        materialise(positions_by_doc), "row_key"
    )
    lines = texts.select(
        inline(_evaluate_once(split("text", "\n"), select_candidate_lines))
    )
    return lines.select("leaf", _mask_line(col("line")).alias("shape")).distinct()


def _generalise_shapes(
    shapes: DataFrame, leading_tokens: int, similarity: float, materialise: Stager
) -> DataFrame:
    """Map ``shape_id`` to ``template_id`` for shapes with at least one token masked for low support."""
    trailing_tokens = expr(
        f"slice(split(shape, ' '), {leading_tokens + 1}, length(shape))"
    )
    tokens = shapes.select(
        "leaf", xxhash64("shape").alias("shape_id"), trailing_tokens.alias("tokens")
    )
    tokens = tokens.select(
        "leaf", "shape_id", posexplode("tokens").alias("place", "token")
    )
    fields = materialise(
        tokens.select("shape_id", xxhash64("leaf", "place", "token").alias("field"))
    )
    support_counts = materialise(
        fields.groupBy("field").agg(count("*").alias("support")).where("support > 1")
    )
    with_support = join_lookup_tables(
        fields, {"field": support_counts}, spread_by="shape_id", how="left"
    ).fillna({"support": 1})
    sorted_fields = sort_array(
        collect_list(struct("support", "field")), asc=False
    ).alias("fields")
    ranked = with_support.groupBy("shape_id").agg(sorted_fields)
    min_constants = ceil(size("fields") * lit(similarity).cast("decimal(7,6)")).cast(
        "int"
    )
    min_support = element_at("fields.support", min_constants)
    constants = _evaluate_once(
        min_support,
        lambda threshold: F.filter("fields", lambda field: field.support >= threshold),
    )
    generalisable = ranked.where(element_at("fields", -1).support < min_support)
    return generalisable.select(
        "shape_id", xxhash64(constants["field"]).alias("template_id")
    )


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
) -> DataFrame:
    """Return the ``row_key`` and zero-based line numbers (``dropped_lines``) of each document with lines to drop.

    A template is recurring if it appears in at least ``min_documents`` documents. It retains the ``leading_tokens`` of
    its lines and at least a ``similarity`` fraction of the remaining tokens; tokens with equal support are retained or
    masked together. With ``keep_first``, the document with the smallest id keeps its lines, so no content is removed
    from the corpus entirely.

    Lines are split on ``\\n`` and never truncated. Blank lines are never dropped, and null or empty texts have nothing
    to drop. Rows with the same id and text count as one document, and null ids sort last.
    """
    if min_documents < 2 or leading_tokens < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "min_documents must be at least 2, leading_tokens at least 1 and similarity within (0, 1]"
        )
    with working_tables(docs.sparkSession) as materialise:
        occurrences = materialise(_extract_line_occurrences(docs, leading_tokens))
        candidate_shapes = _find_candidate_shapes(
            docs, occurrences, min_documents, materialise
        )
        templates = materialise(
            _generalise_shapes(
                candidate_shapes, leading_tokens, similarity, materialise
            )
        )
        lines = join_lookup_tables(
            occurrences, {"shape_id": templates}, spread_by="row_key", how="left"
        )
        lines = materialise(
            lines.select(
                "row_key",
                "line_no",
                coalesce("template_id", "shape_id").alias("template_id"),
            )
        )
        template_stats = lines.groupBy("template_id").agg(
            count_distinct("row_key").alias("documents"),
            F.min("row_key.doc_id").alias("first_id"),
        )
        recurring = materialise(
            template_stats.where(col("documents") >= min_documents).drop("documents")
        )
        lines_to_drop = join_lookup_tables(
            lines, {"template_id": recurring}, spread_by="row_key"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.where("NOT row_key.doc_id <=> first_id")
        return stage(
            lines_to_drop.groupBy("row_key").agg(
                sort_array(collect_set("line_no")).alias("dropped_lines")
            )
        )


def drop_lines(docs: DataFrame, recurring_lines: DataFrame) -> DataFrame:
    """Remove ``recurring_lines`` from each text, returning every row as a ``document`` struct and ``dropped_lines``.

    All other columns pass through unchanged, regardless of name. Null text stays null, text with every line removed
    becomes an empty string, and empty input produces empty output.
    """

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), col("dropped_lines")
        )
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = col("document.text")
    cleaned = when(isnull("dropped_lines"), text).otherwise(
        _evaluate_once(split(text, "\n"), rebuild_text)
    )
    joined = to_keyed_documents(docs).join(recurring_lines, "row_key", "left")
    return joined.select(
        col("document").withField("text", cleaned).alias("document"),
        coalesce("dropped_lines", array().cast("array<int>")).alias("dropped_lines"),
    )
