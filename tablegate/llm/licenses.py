"""Detect licences in documents using the Dice coefficient between the word bigrams of a passage and a template.

A passage is a sliding window of words, so a notice can match anywhere, even mid-sentence. Adding another template
bigram never lowers the coefficient, so windows start and end with a maximal run of template bigrams.

Two bigram sets can reach a coefficient t only if the smaller is at least t / (2 - t) times the size of the larger.
This length filter prunes templates for a whole document and bounds the window size. Windows grow by distinct bigrams
and skip words that add none, so the scan stays linear on repeated lines.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.llm.documents import select_clean_texts
from tablegate.llm.license_templates import (
    CATEGORIES,
    SPDX_TAG,
    Template,
    standard_templates,
)
from tablegate.llm.ragged import slice_text_batches

Bigram = tuple[str, str]

WORD = re.compile(r"[^\W_]+")
UNSPACED = re.compile(r"\S+")
SPDX_LINE = re.compile(f"{SPDX_TAG}.*")
SPDX_OPERATOR = re.compile(r"(?<= )(?:AND|OR)(?= )")


class Match(NamedTuple):
    """A template match from character offset ``start`` to ``stop``, including leading and trailing punctuation."""

    license: str
    category: str
    dice: float
    start: int
    stop: int


class Passage(NamedTuple):
    """A candidate match from word ``first`` to ``last``, with ``shared`` distinct bigrams in common with a template."""

    template: Template
    dice: float
    shared: int
    first: int
    last: int


MATCH_TYPE = pa.struct(
    zip(Match._fields, (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()))
)
SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, templates: Iterable[Template] | None = None, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, the distinct ``licenses``, the most restrictive ``category`` and the ``matches`` for each row.

    Overlapping matches are resolved by the highest product of Dice coefficient and shared bigram count, so a full
    licence outranks a notice that it quotes. Ties are broken by shorter passage, earlier position, then licence id.
    Texts are never truncated. Unmatched, null or empty texts get empty lists and a null category. Duplicate rows are
    preserved, other columns are not read, and empty input returns no rows. The templates are sent to every task, so
    no shuffle is needed.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_percent
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    [index.scan(text) for text in batch["text"].to_pylist()],
                ],
                SCAN_SCHEMA,
            )

    categories = f"array{CATEGORIES}"
    strictest = f"array_max(transform(matches.category, name -> (array_position({categories}, name), name AS name)))"
    matches = select_clean_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(SCAN_SCHEMA)
    )
    licenses = "sort_array(array_distinct(matches.license)) AS licenses"
    return matches.selectExpr(
        "doc_id", licenses, f"{strictest}.name AS category", "matches"
    )


def normalized_words(text: str) -> list[str]:
    """Tokenize text into alphanumeric words, normalizing case, Unicode form (NFKC) and the spelling of "licence".

    A compound SPDX expression is expanded to one tag per licence.
    """
    expanded = (
        SPDX_LINE.sub(lambda line: SPDX_OPERATOR.sub(SPDX_TAG, line[0]), text)
        if SPDX_TAG in text
        else text
    )
    return WORD.findall(
        unicodedata.normalize("NFKC", expanded).lower().replace("licenc", "licens")
    )


class IndexedText:
    """The normalized words of a text, with their character spans and a positional index of bigrams."""

    def __init__(self, text: str) -> None:
        lines = SPDX_LINE.finditer(text)
        operator_offsets = {
            match.start()
            for line in lines
            for match in SPDX_OPERATOR.finditer(text, *line.span())
        }
        self.words: list[str] = []
        self.spans: list[tuple[int, int]] = []
        for token in UNSPACED.finditer(text):
            words = normalized_words(
                SPDX_TAG if token.start() in operator_offsets else token[0]
            )
            self.words += words
            self.spans += [token.span()] * len(words)
        self._places: dict[Bigram, list[int]] = defaultdict(list)
        prev_positions = []
        for pos, bigram in enumerate(pairwise(self.words)):
            positions = self._places[bigram]
            prev_positions.append(positions[-1] if positions else -1)
            positions.append(pos)
        self.previous = np.array(prev_positions)

    def holds(self, bigrams: set[Bigram]) -> np.ndarray:
        """Return a boolean mask of the positions where any of the given bigrams starts."""
        mask = np.zeros(len(self.previous), bool)
        mask[[pos for bigram in bigrams for pos in self._places.get(bigram, ())]] = True
        return mask

    def starts_of(self, phrase: list[str]) -> np.ndarray:
        """Return the start positions of ``phrase``, followed by a sentinel past the end of the text."""
        positions = (
            self._places.get(tuple(phrase[:2]), ())
            if len(phrase) > 1
            else range(len(self.words))
        )
        return np.array(
            [
                *(i for i in positions if self.words[i : i + len(phrase)] == phrase),
                len(self.words) + 1,
            ]
        )


class TemplateIndex:
    """An inverted index from bigrams to templates."""

    def __init__(self, templates: Iterable[Template], min_percent: int) -> None:
        if not 0 < min_percent <= 100:
            raise ValueError(
                "The least coefficient must be above 0 and at most 100 percent."
            )
        self._templates = list(templates)
        self._percent = min_percent
        self._bigrams = [
            set(pairwise(normalized_words(template.text)))
            for template in self._templates
        ]
        self._names = [normalized_words(template.name) for template in self._templates]
        self._holders: dict[Bigram, list[int]] = defaultdict(list)
        for template_idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)
        self._known = frozenset(self._holders)

    def scan(self, text: str) -> list[Match]:
        """Return the best non-overlapping matches in document order."""
        known_bigrams = self._known.intersection(pairwise(normalized_words(text)))
        candidates = [
            idx
            for idx, n_shared in Counter(
                chain.from_iterable(map(self._holders.get, known_bigrams))
            ).items()
            if n_shared * (200 - self._percent)
            >= len(self._bigrams[idx]) * self._percent
        ]
        if not candidates:
            return []
        indexed = IndexedText(text)
        return _resolve_overlaps(
            indexed,
            chain.from_iterable(self._passages(indexed, idx) for idx in candidates),
        )

    def _passages(self, text: IndexedText, template_idx: int) -> Iterator[Passage]:
        """Yield the passages that match a template by growing a window from each run of its bigrams.

        Runs are processed in reverse order. ``window`` holds the first position of each distinct bigram in the window.
        """
        name = self._names[template_idx]
        template_size = len(self._bigrams[template_idx])
        name_starts = text.starts_of(name)
        if len(name_starts) == 1:
            return
        in_template = text.holds(self._bigrams[template_idx])
        run_starts, run_ends = (
            np.flatnonzero(np.diff(in_template, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        max_window_size = template_size * (200 - self._percent) // self._percent
        window = np.empty(0, int)
        for next_start, start in pairwise(
            [len(in_template), *reversed(run_starts.tolist())]
        ):
            window = np.append(np.arange(start, next_start), window)
            window = window[text.previous[window] < start][:max_window_size]
            hits = window[in_template[window]]
            if len(hits) * (200 - self._percent) < template_size * self._percent:
                continue
            ends = np.unique(run_ends[np.searchsorted(run_ends, hits, "right")])
            shared_counts = np.searchsorted(hits, ends)
            total_counts = np.searchsorted(window, ends) + template_size
            contains_name = (
                ends >= name_starts[np.searchsorted(name_starts, start)] + len(name) - 1
            )
            is_match = contains_name & (
                200 * shared_counts >= self._percent * total_counts
            )
            for n_shared, n_total, end in np.column_stack(
                [shared_counts, total_counts, ends]
            )[is_match].tolist():
                yield Passage(
                    self._templates[template_idx],
                    2 * n_shared / n_total,
                    n_shared,
                    start,
                    end,
                )


def _resolve_overlaps(text: IndexedText, candidates: Iterable[Passage]) -> list[Match]:
    def sort_key(passage: Passage) -> tuple:
        return (
            -passage.dice * passage.shared,
            passage.last - passage.first,
            passage.first,
            passage.template.license,
        )

    covered, matches = bytearray(len(text.words)), []
    for template, dice, _, first, last in sorted(candidates, key=sort_key):
        if covered.find(1, first, last + 1) < 0:
            covered[first : last + 1] = b"\1" * (last + 1 - first)
            matches.append(
                Match(
                    template.license,
                    template.category,
                    dice,
                    text.spans[first][0],
                    text.spans[last][1],
                )
            )
    return sorted(matches, key=lambda match: match.start)
