"""Detect near-duplicate documents by the exact Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. A prefix filter then prunes most sets as having no possible
match, so only the remaining candidates are shuffled in full for the size-aware join in :mod:`tablegate.llm.set_join`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.documents import to_keyed_rows, row_key
from tablegate.llm.set_join import SetJoin
from tablegate.llm.shingles import compute_shingle_sets
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.runtime import materialize, materialize_result

# Each set's prefix is long enough to contain 1 / PREFILTER_RATIO of the shared shingles that a match requires.
PREFILTER_RATIO = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    """Maximum set size that the join treats as small. If None, it is chosen by cost."""

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage above 50 and at most 100."
            )


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``same_set_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``same_set_id`` is the smallest id with an
    identical shingle set. Null ids sort last. Texts that are null or contain no words match nothing, not even each
    other. Duplicate rows are preserved and counted as copies.
    """
    components = materialize_result(
        docs.sparkSession, lambda: _assign_components(docs, config)
    )
    return components.select(
        "row_key.doc_id", "n_shingles", "component_id", "component_size", "same_set_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Rows without words match nothing, so they are kept. Rows with the same id and text are deduplicated.
    """
    duplicate_keys = materialize_result(
        docs.sparkSession,
        lambda: _assign_components(docs, config)
        .where("NOT leads")
        .select("row_key")
        .distinct(),
    )
    keyed_rows = to_keyed_rows(docs, row_key()).dropDuplicates(["row_key"])
    return keyed_rows.join(duplicate_keys, "row_key", "left_anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, a larger ``other_id`` and the ``jaccard`` similarity for each matching pair of distinct sets.

    Each set is identified by its ``same_set_id`` from :func:`find_similarity_groups`, so duplicates add no extra pairs.
    """

    def compute_pairs() -> DataFrame:
        _, sets, join = _build_set_join(docs, config)
        ids = sets.select("set_no", "leader.row_key.doc_id")
        pairs = skew_join(
            skew_join(join.links(), ids.toDF("set_no", "a"), ["set_no"]),
            ids.toDF("other", "b"),
            ["other"],
        )
        return pairs.selectExpr(
            "least(a, b) AS doc_id",
            "if(a <=> least(a, b), b, a) AS other_id",
            "jaccard",
        )

    return materialize_result(docs.sparkSession, compute_pairs)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows, sets, join = _build_set_join(docs, config)
    members = sets.join(join.components().toDF("set_no", "root"), "set_no", "left")
    members = define(
        members, root="coalesce(root, set_no)", same_set_id="leader.row_key.doc_id"
    )
    components = aggregate(
        members, ["root"], head="min(leader).row_key", component_size="sum(n_rows)"
    )
    set_components = skew_join(members, components, ["root"]).select(
        "digest", "same_set_id", "head", "component_size"
    )
    return skew_join(rows, set_components, ["digest"], "left").selectExpr(
        "row_key",
        "size AS n_shingles",
        "coalesce(head, row_key).doc_id AS component_id",
        "coalesce(component_size, 1) AS component_size",
        "coalesce(same_set_id, row_key.doc_id) AS same_set_id",
        "coalesce(head, row_key) = row_key AS leads",
    )


def _build_set_join(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, SetJoin]:
    """Return the rows with their set digests, the distinct non-empty sets, and the similarity join over those sets."""
    percent = config.percent

    def prefix_length(size: int) -> int:
        min_overlap = -(-size * percent // 100)
        return size - min_overlap + -(-min_overlap // PREFILTER_RATIO)

    texts = docs.select(row_key(), F.col("text").cast("string"))
    rows = materialize(
        define(
            compute_shingle_sets(texts, config.width, prefix_length),
            row_no="monotonically_increasing_id()",
        )
    )
    distinct_sets = aggregate(
        rows.where("size > 0"),
        ["digest", "size"],
        set_no="min(row_no)",
        n_rows="count(*)",
        leader="min((row_key.doc_id IS NULL AS unnamed, row_key))",
        n_inspected="max(size(shingles))",
    )
    sets = materialize(distinct_sets)
    prefixes = rows.join(
        no_broadcast(sets.selectExpr("set_no AS row_no")), "row_no", "left_semi"
    )
    candidates = _filter_candidate_sets(
        sets,
        prefixes.selectExpr("row_no AS set_no", "explode(shingles) AS shingle"),
        percent,
    )
    candidate_keys = materialize(candidates.select("leader.row_key", "set_no"))
    candidate_texts = texts.dropDuplicates(["row_key"]).join(
        no_broadcast(candidate_keys), "row_key"
    )
    full_sets = materialize(
        compute_shingle_sets(candidate_texts.select("set_no", "text"), config.width)
    )
    return rows, sets, SetJoin(full_sets, percent, config.boundary)


def _filter_candidate_sets(
    sets: DataFrame, prefix_shingles: DataFrame, percent: int
) -> DataFrame:
    """Apply a prefix filter to drop sets that cannot match any other set.

    If a set of n elements shares at least t with another, their k smallest shared hashes are among its n - t + k
    smallest, and likewise for the other set. A set with a match therefore has at least k prefix elements that also
    appear in another set's prefix, where k is determined by the smallest set it could match.
    """
    shingle_counts = aggregate(
        prefix_shingles, ["shingle"], n="count(*)", set_no="min(set_no)"
    )
    unshared_counts = aggregate(
        shingle_counts.where("n = 1"), ["set_no"], n_lone="count(*)"
    )
    min_overlap = f"(((size * {percent} + 99) DIV 100) * {percent} + 99) DIV 100"
    is_candidate = (
        f"(n_inspected - coalesce(n_lone, 0)) * {PREFILTER_RATIO} >= {min_overlap}"
    )
    return sets.join(unshared_counts, "set_no", "left").where(is_candidate)
