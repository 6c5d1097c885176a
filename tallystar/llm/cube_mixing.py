"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

Every document in a source has the same expected number of copies: the source's target divided by its size. The integer
part is always sampled, and the fractional part is an inclusion probability. The *flight phase* runs a random walk on
these probabilities, preserving the source's expected word and document counts, until at most two are not 0 or 1. The
*landing phase* rounds those two. A source therefore deviates from its target by at most half the length of one
document, usually one of its shortest.

Large sources are sampled in blocks. Documents left undecided are regrouped for another round, so no task has to hold
an entire large source.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tallystar.llm.documents import to_keyed_documents, row_key
from tallystar.llm.words import map_text_batches, split_words
from tallystar.operators.joins import join_lookup_tables
from tallystar.operators.ranking import running_totals, with_row_number
from tallystar.operators.reshape import union_all
from tallystar.sources.scratch import Stager, stage, working_tables

BLOCK_DOCS = 2000
"""Target number of documents sampled together in one task."""

_NUM_CONSTRAINTS = 2
_TOLERANCE = 1e-9
_MIN_HEADROOM = 1e-3  # Keeps the direction numerically stable when all probabilities but one are near 0 or 1.

Weights = Mapping[str | None, float] | Sequence[float]


def _flight_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an update direction that preserves the expected document and word counts.

    Requires at least three documents, sorted by descending size. The first probability increases and the others offset
    it, weighted by how far each is from 0 or 1. If the others all have the same size they cannot offset it, so two of
    them move in opposite directions instead.
    """
    direction = np.zeros(len(sizes))
    if sizes[1] == sizes[-1]:
        direction[1:3] = 1, -1
        return direction
    headroom = probs[1:] * (1 - probs[1:]) + _MIN_HEADROOM
    weights = headroom / headroom.sum()
    deviations = sizes - weights @ sizes[1:]
    weighted_deviations = weights * deviations[1:]
    direction[0], direction[1:] = 1, -weights - weighted_deviations * (
        deviations[0] / (weighted_deviations @ deviations[1:])
    )
    return direction


def run_flight_phase(
    probs: Sequence[float], sizes: Sequence[int], rng: random.Random
) -> list[float]:
    """Randomly round inclusion probabilities to 0 or 1 until at most two are fractional.

    Preserves the expectation of each probability, as well as the expected document and word counts.

    Each step raises or lowers the probability of the longest undecided document, offset by the others, until one
    reaches 0 or 1. This decides long documents while many remain to balance them, and leaves short ones for the landing
    phase.
    """
    probs = np.array(probs, float)
    sizes = np.array(sizes, float)
    undecided = np.argsort(-sizes, kind="stable")
    undecided = undecided[(probs[undecided] > 0) & (probs[undecided] < 1)]
    while len(undecided) > _NUM_CONSTRAINTS:
        new_probs = probs[undecided]
        direction = _flight_direction(new_probs, sizes[undecided])
        rate_to_one = direction / (1 - new_probs)
        rate_to_zero = direction / new_probs
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        new_probs += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_fractional = (new_probs > _TOLERANCE) & (new_probs < 1 - _TOLERANCE)
        probs[undecided] = np.where(is_fractional, new_probs, new_probs > 0.5)
        undecided = undecided[is_fractional]
    return probs.tolist()


def run_landing_phase(probs: Sequence[float], sizes: Sequence[int]) -> list[float]:
    """Round the remaining fractional probabilities, minimising the error in word count and then in document count."""
    undecided = [i for i, prob in enumerate(probs) if 0 < prob < 1]

    def rounding_error(outcome: Sequence[float]) -> tuple[float, float]:
        errors = {i: selected - probs[i] for i, selected in zip(undecided, outcome)}
        return abs(sum(error * sizes[i] for i, error in errors.items())), abs(
            sum(errors.values())
        )

    rounded = dict(
        zip(
            undecided,
            min(product((0.0, 1.0), repeat=len(undecided)), key=rounding_error),
        )
    )
    return [rounded.get(i, prob) for i, prob in enumerate(probs)]


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("position") - 1) % len(weights)).cast("int"),
    )


def _with_targets(
    sources: DataFrame,
    weights: Weights,
    share: float,
    max_copies: float,
    stager: Stager,
) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of size-to-weight ratio. Capping too few or too many in that order underestimates
    the scale factor, so the correct value is the maximum over all cutoffs.
    """
    weighted = with_row_number(sources, [asc_nulls_last("source")]).withColumn(
        "weight", _source_weight(weights)
    )
    order = [try_divide("source_size", "weight").asc_nulls_last(), "position"]
    totals = stager(
        running_totals(
            weighted, order, {"sizes": col("source_size"), "weights": col("weight")}
        )
    )
    remaining_words = share * col("final_sizes") - max_copies * (
        col("sizes") - col("source_size")
    )
    remaining_weight = col("final_weights") - col("weights") + col("weight")
    scale = (
        totals.where("weight > 0")
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = least(
        scale * col("weight"), max_copies * col("source_size").cast("double")
    )
    return totals.select(*sources.columns, target.alias("target"))


def _sample_blocks(candidates: DataFrame, seed: int) -> DataFrame:
    """Run the flight phase on each block of each source, then the landing phase if the source has only one block."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        fractions, whole_copies = np.modf(block["copies"].to_numpy())
        sizes = block["size"].to_numpy().tolist()
        probs = run_flight_phase(
            fractions.tolist(), sizes, random.Random(block["draw"][0].as_py())
        )
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, sizes)
        return block.drop_columns(["copies", "draw", "block"]).append_column(
            "copies", pa.array(whole_copies + probs)
        )

    hashed = candidates.withColumn("draw", xxhash64("row_key", "blocks", lit(seed)))
    blocks = hashed.withColumn("block", pmod("draw", "blocks")).groupBy(
        "source", "block"
    )
    return blocks.applyInArrow(sample_block, candidates.schema.toNullable())


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Compute how many copies of each document to sample so that each ``source`` is close to its target word count.

    ``weights`` is either a mapping by source name, where missing sources get weight 0, or a list that is cycled over
    the sources in code-point order, nulls last. The targets sum to ``share`` of the total word count. Each is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight.

    The result has ``row_key``, ``doc_id``, ``source``, ``size`` (words), ``rows``, ``source_size``, ``target`` and
    ``copies``. Rows are deduplicated by id, source and text: ``rows`` is the number of input rows in each group, and
    ``copies`` is the total for the group. The plan depends on the data and ``seed``, not on partitioning.

    Null sources and ids are treated as ordinary values. Null or empty text has size 0, and sources without words are
    not sampled. Documents are never truncated, and ties in size are broken by hash. Other columns are ignored, and
    empty input produces an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or max_copies < 1
        or block_docs < 2 * _NUM_CONSTRAINTS
    ):
        raise ValueError(
            "Need weights and a share that are not negative, max_copies from 1 and block_docs from 4"
        )
    word_count = map_text_batches(
        lambda texts: pa.array(split_words(texts)[1]), "bigint"
    ).alias("size")
    # Joins drop null keys, so build a join key that is non-null even for the null source.
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    with working_tables(docs.sparkSession) as stager:
        doc_sizes = docs.select(
            row_key("source"), col("source").cast("string"), word_count
        )
        distinct_docs = stager(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows"))
        )
        n_blocks = ceil(count("*") / block_docs).alias("blocks")
        sources = stager(
            distinct_docs.groupBy("source").agg(
                expr("sum(size * rows)").alias("source_size"), n_blocks
            )
        )
        targets = _with_targets(sources, weights, float(share), max_copies, stager)
        targets = stager(
            targets.withColumn("source_key", source_key)
            .drop("source")
            .hint("rebalance")
        )
        candidates = join_lookup_tables(
            distinct_docs.withColumn("source_key", source_key),
            {"source_key": targets},
            spread_by="row_key",
        )
        expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
            "rows"
        )
        candidates, decided = (
            candidates.drop("source_key").withColumn("copies", expected_copies),
            [],
        )
        while not decided or not candidates.isEmpty():
            sampled = stage(_sample_blocks(candidates, seed))
            decided.append(sampled.where("copies = floor(copies)"))
            next_n_blocks = ceil(col("blocks") * _NUM_CONSTRAINTS / block_docs)
            candidates = sampled.where("copies != floor(copies)").withColumn(
                "blocks", next_n_blocks
            )
    columns = [
        "row_key",
        "row_key.doc_id",
        "source",
        "size",
        "rows",
        "source_size",
        "target",
    ]
    return union_all(decided).select(*columns, col("copies").cast("bigint"))


def resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``plan`` specifies, preserving its id and all other columns."""
    selected = (
        to_keyed_documents(docs, "source")
        .dropDuplicates(["row_key"])
        .join(plan.where("copies > 0"), "row_key")
    )
    return selected.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )
