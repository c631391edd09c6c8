"""Find the words in a sorted list at Levenshtein distance exactly 1 from a query, using dynamic programming.

Row d of the edit distance matrix depends only on the first d characters of a word, so each word reuses the rows for
its common prefix with the previous word. Once every cell in a row exceeds 1, no word with that prefix can match, and
the scan skips them all. Only the three cells around the diagonal can be below 2, so each row stores just that band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

_DISTANCE_CUTOFF = 2


class SortedWords:
    """Distinct words in code-point order.

    Attributes:
        shared: the longest common prefix (LCP) length of each word and its predecessor, followed by a sentinel 0.
        next_lower: for each word, the next index with a smaller ``shared`` value.
        n_rows: the number of matrix rows computed so far across all scans.
    """

    def __init__(self, words: Sequence[str]) -> None:
        self.words, self.n_rows = words, 0
        self.shared = [0, *(len(commonprefix(pair)) for pair in pairwise(words)), 0]
        self.next_lower = [len(words)] * len(words)
        for index in reversed(range(len(words))):
            self.next_lower[index] = self._end_of_range(
                index, max(self.shared[index], 1)
            )

    def one_edit_from(self, query: str) -> Iterator[int]:
        """Yield the indices of words that differ from the query by exactly one insertion, deletion or substitution."""
        # Row d holds the distances from a word's first d characters to the query's first d - 1, d and d + 1.
        rows = [(_DISTANCE_CUTOFF, 0, 1)]
        query_chars = [None, *query, None, None, None]
        index = 0
        while index < len(self.words):
            word = self.words[index]
            del rows[self.shared[index] + 1 :]
            left, diagonal, right = rows[-1]
            for depth in range(len(rows), len(word) + 1):
                char = word[depth - 1]
                left = min(left + (char != query_chars[depth - 1]), diagonal + 1)
                diagonal = min(
                    diagonal + (char != query_chars[depth]), right + 1, left + 1
                )
                right = min(right + (char != query_chars[depth + 1]), diagonal + 1)
                self.n_rows += 1
                if min(left, diagonal, right) >= _DISTANCE_CUTOFF:
                    index = self._end_of_range(index, depth)
                    break
                rows.append((left, diagonal, right))
            else:
                cell = len(query) - len(word) + 1
                if 0 <= cell <= 2 and rows[-1][cell] == 1:
                    yield index
                index += 1

    def _end_of_range(self, index: int, depth: int) -> int:
        """Return the index of the next word that does not share the first ``depth`` characters of ``words[index]``."""
        index += 1
        while self.shared[index] >= depth:
            index = self.next_lower[index]
        return index
