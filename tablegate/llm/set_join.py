"""An exact, size-aware Jaccard self-join of sets (after Deng, Tao and Li, 2018).

With elements ordered from rare to frequent, two similar sets share elements within a short prefix of each. *Small*
sets enumerate the two-element subsets of their prefix, which costs more rows but meets few false partners. *Large*
sets scan the inverted list of each prefix element, and small sets that could match a large one enter those lists
too. The boundary between them is the size at which the estimated cost is least. Subsets and single elements are both
*signatures*; sets that share one are candidates, and every candidate pair is verified on the whole sets.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.components import connected_components
from tablegate.operators.frames import aggregate, define, empty_frame, skew_join
from tablegate.runtime import materialize

# Once the lists leave no more than this many pairs per entry, comparing them all is as cheap as one more pivot pass.
PAIRS_PER_ENTRY = 4


class SetJoin:
    """The links among distinct sets whose intersection is at least ``percent`` of their union.

    ``sets`` has ``set_no``, ``size`` and sorted ``shingles``. Sets of up to ``boundary`` elements count as small;
    results are the same for every boundary, and by default it is chosen by cost.
    """

    def __init__(
        self, sets: DataFrame, percent: int, boundary: int | None = None
    ) -> None:
        self._percent = percent
        self._sets = materialize(self._rarest_first(sets))
        self.boundary = self._cheapest_boundary() if boundary is None else boundary
        self._entries = materialize(self._signatures())

    def links(self) -> DataFrame:
        """Every link as ``set_no``, ``other`` and ``jaccard``. There are quadratically many among near copies."""
        return self._verified(
            _pairs_across_groups(define(self._entries, root="set_no"))
        )

    def components(self) -> DataFrame:
        """Each linked set as ``node`` with the ``root`` of its component, found without listing every link.

        Sets are first compared only with the pivot of each of their lists, which unites a crowd of near copies in
        linear time. That is repeated while it pays. Then all pairs that share a list but no component are compared.
        """
        entries = self._entries
        roots = empty_frame(self._sets.sparkSession, "node bigint, root bigint")
        cheap = PAIRS_PER_ENTRY * entries.count()
        open_before = float("inf")
        for attempt in count():
            priority = f"xxhash64(set_no, {attempt})" if attempt else "centrality"
            roots = self._united(roots, _pairs_with_pivots(entries, priority))
            entries = materialize(_find_unresolved_entries(entries, roots))
            open_pairs = entries.agg(F.sum("strangers") / 2).first()[0]
            if not open_pairs:
                return roots
            if open_pairs <= cheap or open_pairs > 0.9 * open_before:
                break
            open_before = open_pairs
        return self._united(roots, _pairs_across_groups(entries))

    def _united(self, roots: DataFrame, candidates: DataFrame) -> DataFrame:
        return connected_components(
            self._verified(candidates).select("set_no", "other").union(roots)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        sets = self._sets.select("set_no", "size", "shared")
        pairs = skew_join(candidates.distinct(), sets, ["set_no"])
        pairs = skew_join(
            pairs, sets.toDF("other", "other_size", "other_shared"), ["other"]
        )
        # As a generator, the intersection is computed once and not again inside the filter.
        counted = pairs.selectExpr(
            "*",
            "explode(array(bigint(size(array_intersect(shared, other_shared))))) AS common",
        )
        linked = counted.where(
            f"100 * common >= {self._percent} * (size + other_size - common)"
        )
        return linked.selectExpr(
            "set_no", "other", "common / (size + other_size - common) AS jaccard"
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Keep the elements that other sets have too. The rest would come first, so they shorten the ``prefix``."""
        elements = sets.selectExpr("set_no", "size", "explode(shingles) AS shingle")
        frequencies = aggregate(elements, ["shingle"], frequency="count(*)").where(
            "frequency > 1"
        )
        ordered = aggregate(
            skew_join(elements, frequencies, ["shingle"]).repartition("set_no"),
            ["set_no", "size"],
            shared="sort_array(collect_list((frequency, shingle))).shingle",
            centrality="sum(frequency) / size",
            family="min(shingle)",
        )
        least_overlap = f"(size * {self._percent} + 99) DIV 100"
        return define(ordered, prefix=f"int(size(shared) - {least_overlap} + 1)").where(
            "prefix > 0"
        )

    def _cheapest_boundary(self) -> int:
        """Weigh, for each doubling of the size, the subsets to enumerate against the list entries to scan.

        Sets with the same least hash form a family. These are mostly near copies that one pivot unites, so a list
        costs each of its members a step per family.
        """
        sets = define(self._sets, size_class="int(ceil(log2(size)))")
        entries = sets.selectExpr(
            "size_class", "family", "explode(slice(shared, 1, prefix)) AS shingle"
        )
        mixed = aggregate(
            entries, ["shingle"], families="count(DISTINCT family)"
        ).where("families > 1")
        scans = skew_join(entries, mixed, ["shingle"]).selectExpr(
            "size_class", "double(families - 1) AS saving"
        )
        rows = sets.selectExpr(
            "size_class", "prefix - double(prefix) * (prefix + 1) / 2 AS saving"
        )
        boundary = saved = most_saved = 0
        for size_class, saving in sorted(
            aggregate(scans.union(rows), ["size_class"], saving="sum(saving)").collect()
        ):
            saved += saving
            if saved > most_saved:
                boundary, most_saved = 2**size_class, saved
        return boundary

    def _signatures(self) -> DataFrame:
        """The list entries. ``reach`` is the largest partner possible if this is the first signature the two share."""
        scanning = self._sets.where(
            f"100 * size >= {self._percent} * {self.boundary + 1}L"
        )
        singles = scanning.selectExpr(
            "set_no",
            "size",
            "centrality",
            "inline(transform(slice(shared, 1, prefix), (x, i) -> (x AS signature, size(shared) - i AS overlap)))",
        )
        subset = "(xxhash64(x, y) AS signature, size(shared) - j + 1 AS overlap)"
        ending_at = f"transform(slice(shared, 1, j), x -> {subset})"
        subsets = self._sets.where(f"size <= {self.boundary}").selectExpr(
            "set_no",
            "size",
            "centrality",
            f"inline(flatten(transform(slice(shared, 1, prefix + 1), (y, j) -> {ending_at})))",
        )
        reach = f"bigint(overlap) * {100 + self._percent} DIV {self._percent} - size"
        return define(singles.union(subsets), reach=reach).drop("overlap")


def _pairs_with_pivots(entries: DataFrame, priority: str) -> DataFrame:
    pivots = aggregate(
        entries,
        ["signature"],
        other=f"max_by(set_no, {priority})",
        other_size=f"max_by(size, {priority})",
        other_reach=f"max_by(reach, {priority})",
    )
    pairs = skew_join(entries, pivots, ["signature"])
    return pairs.where(
        "set_no <> other AND other_size <= reach AND size <= other_reach"
    ).select("set_no", "other")


def _find_unresolved_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """The entries of lists with several components, each with its ``root`` and its ``strangers`` in the list."""
    labelled = skew_join(
        entries.drop("root", "strangers"),
        roots.toDF("set_no", "root"),
        ["set_no"],
        "left",
    )
    labelled = define(labelled, root="coalesce(root, set_no)")
    groups = aggregate(labelled, ["signature", "root"], n="double(count(*))")
    lists = aggregate(
        groups,
        ["signature"],
        n_groups="count(*)",
        strangers="sum(n) - sum(n * n) / sum(n)",
    )
    return skew_join(
        labelled, lists.where("n_groups > 1").drop("n_groups"), ["signature"]
    )


def _pairs_across_groups(entries: DataFrame) -> DataFrame:
    """Pair each entry with the other groups of its list first, so that no pair inside a group is ever formed.

    The smaller set of a link reaches at least its own size, so only such entries need to be found.
    """
    found = entries.where("reach >= size").selectExpr(
        "signature",
        "root AS other_root",
        "set_no AS other",
        "size AS other_size",
        "reach AS other_reach",
    )
    groups = aggregate(
        found,
        ["signature", "other_root"],
        least_size="min(other_size)",
        most_reach="max(other_reach)",
    )
    probes = skew_join(entries, groups, ["signature"])
    probes = probes.where(
        "root <> other_root AND least_size <= least(size, reach) AND size <= most_reach"
    )
    pairs = skew_join(probes, found, ["signature", "other_root"])
    smaller = "other_size < size OR other_size = size AND other < set_no"
    return pairs.where(
        f"({smaller}) AND other_size <= reach AND size <= other_reach"
    ).select("set_no", "other")
