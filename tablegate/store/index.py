"""Path-based index for locating a submission's rows.

Files are stored at ``<table>/shard=<n>/ids=<lowest>_<highest>_<write>_<k>/<name>``. A *shard* is a range of consecutive
submission ids; shards are created as needed. A *segment* is a subdirectory of a shard that holds the files of one
write and encodes their id range in its name. A job lists only its batch's shards and prunes segments whose range
contains none of its ids, so no other file is listed or opened. Because the range is part of the file path, the index
needs no maintenance job and cannot get out of sync with the data.

A write that touches many adjacent shards would leave a small file in each of them, for every table. It goes to the
directory of their *span* instead, ``shard=span<n>``, so that its file count scales with data volume.
"""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tablegate.functions.sql import is_in
from tablegate.paths import matching_paths, visible_names

# These three constants define the partition layout, so they must not change for an existing store.
IDS_PER_SHARD = 4096
SHARDS_PER_SPAN = 256
# Sequential ids never get this large, so larger ids are hashes. Range sharding would create one file per hashed id,
# so they share a single shard, where segment ranges still allow pruning.
HASHED_ID_THRESHOLD = 2**48

# A write that touches up to this many shards of a span produces separate files for each shard.
FEW_SHARDS = 2
# Probe up to this many directories individually; beyond that, find them with a single listing of the table.
MAX_PROBED_FOLDERS = 8
# Precompute partition values for writes to at most this many directories, to avoid building a path for every row.
NAMED_FOLDERS = 16

_IDS_PER_SPAN = IDS_PER_SHARD * SHARDS_PER_SPAN
_IS_SEQUENTIAL_ID = (
    f"submission_id BETWEEN {-HASHED_ID_THRESHOLD} AND {HASHED_ID_THRESHOLD - 1}"
)
_RANGE_START = "(bigint(submission_id) - pmod(submission_id, {}))"
_SHARD = f"if({_IS_SEQUENTIAL_ID}, {_RANGE_START.format(IDS_PER_SHARD)} DIV {IDS_PER_SHARD}, {HASHED_ID_THRESHOLD // IDS_PER_SHARD})"
_SPAN = f"if({_IS_SEQUENTIAL_ID}, {_RANGE_START.format(_IDS_PER_SPAN)} DIV {_IDS_PER_SPAN}, NULL)"
# Shuffle key for writes, so that each task writes large files to a few directories rather than small files to all.
LANE = f"submission_id DIV {_IDS_PER_SPAN // 16}"
_SEGMENT_PATTERN = re.compile(
    r".*/ids=(?P<lowest>-?\d+)_(?P<highest>-?\d+)_(?P<write>[^_]+)_\d+"
)


class Extent(NamedTuple):
    """Statistics for a set of submission ids: an upper bound on their count, their range, and their shards."""

    n_ids: int
    lowest: int
    highest: int
    shards: list[int]

    @property
    def spans(self) -> list[int]:
        """The spans in which this extent covers more than ``FEW_SHARDS`` shards."""
        shard_counts = Counter(shard // SHARDS_PER_SPAN for shard in self.shards)
        return sorted(
            span for span, n_shards in shard_counts.items() if n_shards > FEW_SHARDS
        )

    @property
    def n_folders(self) -> int:
        """The number of shard and span directories that a write of these ids touches."""
        spans = set(self.spans)
        return len(spans) + sum(
            shard // SHARDS_PER_SPAN not in spans for shard in self.shards
        )


# SQL aggregates that compute the fields of an extent.
EXTENT_AGGREGATES = {
    "n_ids": "count(submission_id)",
    "lowest": "coalesce(min(submission_id), 0)",
    "highest": "coalesce(max(submission_id), 0)",
    "shards": f"collect_set({_SHARD})",
}
EMPTY_EXTENT = Extent(0, 0, 0, [])


class Segment(NamedTuple):
    """Index entry for a directory: the ``write`` that created it, its id range, and its table-relative path."""

    write: str
    lowest: int
    highest: int
    folder: str

    @classmethod
    def at(cls, path: str) -> Segment:
        """Parse a segment from the table-relative path of its directory or one of its files."""
        if not (match := _SEGMENT_PATTERN.match(path)):
            raise ValueError(f"{path} does not state its range of submission ids.")
        return cls(
            match["write"], int(match["lowest"]), int(match["highest"]), match[0]
        )


def list_segments(spark: SparkSession, table: str, extent: Extent) -> Iterator[Segment]:
    """Yield a table's segments in the extent's shards and their enclosing spans."""
    shards = [
        *map(str, extent.shards),
        *{f"span{shard // SHARDS_PER_SPAN}" for shard in extent.shards},
    ]
    folders = [f"shard={shard}" for shard in shards]
    if len(folders) > MAX_PROBED_FOLDERS:
        folders = map(
            posixpath.basename,
            matching_paths(spark, table, f"shard={{{','.join(shards)}}}"),
        )
    for folder in folders:
        yield from (
            Segment.at(f"{folder}/{name}")
            for name in visible_names(spark, f"{table}/{folder}")
        )


def segment_name(lowest: str, highest: str, write_id: str, number: str = "0") -> str:
    """Build SQL for a segment's partition value from expressions for its id range and number within the write."""
    return f"concat_ws('_', {lowest}, {highest}, '{write_id}', {number})"


def partition_exprs(extent: Extent, write_id: str) -> dict[str, str]:
    """Build SQL for the ``shard`` and ``ids`` (segment) partitions. Rows outside the extent get a wider id range."""
    in_span = is_in(_SPAN, extent.spans)
    width = f"if({in_span}, {_IDS_PER_SPAN}, {IDS_PER_SHARD})"
    start = f"if({_IS_SEQUENTIAL_ID}, {_RANGE_START.format(width)}, NULL)"
    lowest = f"greatest({extent.lowest}L, {start})"
    highest = f"least({extent.highest}L, {start} + {width} - 1)"
    shard = f"if({in_span}, concat('span', {_SPAN}), string({_SHARD}))"
    ids = segment_name(
        f"least({lowest}, submission_id)",
        f"greatest({highest}, submission_id)",
        write_id,
    )
    for name, min_id, max_id in (
        _sequential_id_folders(extent) if extent.n_folders <= NAMED_FOLDERS else ()
    ):
        in_range = f"submission_id >= {min_id}L AND submission_id <= {max_id}L"
        shard = f"if({in_range}, '{name}', {shard})"
        ids = f"if({in_range}, {segment_name(f'{min_id}L', f'{max_id}L', write_id)}, {ids})"
    return {"shard": shard, "ids": ids}


def common_shard(files: Sequence[str]) -> str:
    """Return the files' common shard, or their span if the shards differ. All files must belong to one span."""
    first, *others = sorted(
        {file.partition("/")[0].removeprefix("shard=") for file in files}
    )
    return f"span{int(first) // SHARDS_PER_SPAN}" if others else first


def shard_of(path: str) -> str:
    """Build SQL that extracts the shard or span from a table-relative file path."""
    return f"substring_index(substring_index({path}, '/', 1), '=', -1)"


def span_of(shard: str) -> str:
    """Build SQL that maps a :func:`shard_of` result to its enclosing span."""
    return f"coalesce(concat('span', floor(try_cast({shard} AS bigint) / {SHARDS_PER_SPAN})), {shard})"


def write_of(path: str) -> str:
    """Build SQL that extracts the write id from a table-relative file path."""
    return f"split_part({path}, '_', 3)"


def _sequential_id_folders(extent: Extent) -> Iterator[tuple[str, int, int]]:
    """Yield each target span or shard with its id range clamped to the extent, skipping the hashed-id shard."""
    spans = extent.spans
    standalone_shards = (
        shard
        for shard in sorted(extent.shards)
        if shard // SHARDS_PER_SPAN not in spans
    )
    for prefix, numbers, width in (
        ("span", spans, _IDS_PER_SPAN),
        ("", standalone_shards, IDS_PER_SHARD),
    ):
        for number in numbers:
            if (start := number * width) < HASHED_ID_THRESHOLD:
                yield f"{prefix}{number}", max(extent.lowest, start), min(
                    extent.highest, start + width - 1
                )
