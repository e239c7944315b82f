"""Byte-pair merges compiled into a deterministic automaton whose arcs are labelled with tokens.

The automaton accepts exactly the token sequences that applying the merges can produce (Berglund,
Martens and van der Merwe 2024). It starts as one state that loops on every byte. The gadget for a
merge (left, right) adds an arc for the merged token alongside every path `left right`, and then
redirects `left` to a copy of its target state without the arc `right`. Each word corresponds to
exactly one accepting path, whose labels are its tokens.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from epitide.llm.batches import packed_batch_sizes

NO_TOKEN = -1

_PAGE_SHIFT = 10
_PAGE_BITS = 1 << _PAGE_SHIFT
# Below this many words, vectorized encoding is slower than a scalar loop.
_SMALL_BATCH_WORDS = 32


class Merge(NamedTuple):
    """A BPE merge rule: the ids of two adjacent tokens and of the merged token."""

    left: int
    right: int
    merged: int


class TokenAutomaton(NamedTuple):
    """Transition tables whose rows are split into pages, with identical pages shared across states.

    All arcs with the same label lead to the same state, so the label serves as the state id and
    only the presence of an arc is stored. A second, byte-level table (Aho-Corasick) gives the
    candidate tokens ending at each byte, longest first. Lookups accept both scalars and arrays.
    """

    column: np.ndarray
    arc_rows: np.ndarray
    arc_pages: np.ndarray
    byte_rows: np.ndarray
    byte_pages: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray

    @property
    def start(self) -> int:
        """The initial state, before a word's first token."""
        return len(self.column)

    def has_arc(self, state, token):
        """Return whether `state` has an outgoing arc for `token`."""
        column = self.column[token]
        page = self.arc_rows[state, column >> _PAGE_SHIFT]
        return (
            self.arc_pages[page, (column & _PAGE_BITS - 1) >> 3] >> (column & 7) & 1
            == 1
        )

    def read_byte(self, node, byte):
        """Return the next Aho-Corasick node after consuming `byte`."""
        return self.byte_pages[self.byte_rows[node, byte >> 4], byte & 15]

    def encode(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token ending at each byte of the words `data[start:end]`, or `NO_TOKEN`."""
        order = np.argsort(starts - ends)
        starts, ends = starts[order], ends[order]
        last_token, tokens = np.full((2, len(data)), NO_TOKEN, np.int32)
        self._follow_together(
            data,
            starts[_SMALL_BATCH_WORDS:],
            ends[_SMALL_BATCH_WORDS:],
            last_token,
            tokens,
        )
        scalar_view = self._make(map(memoryview, self))
        for start, end in zip(starts[:_SMALL_BATCH_WORDS], ends[:_SMALL_BATCH_WORDS]):
            scalar_view._follow_one(
                *(memoryview(array[start:end]) for array in (data, last_token, tokens))
            )
        return tokens

    def _follow_one(self, word, last_token, tokens) -> None:
        """Encode one word: find the last token of each prefix, then backtrack to fill `tokens`."""
        node = 0
        for pos, byte in enumerate(word):
            node = self.read_byte(node, byte)
            token = self.longest[node]
            while (size := self.length[token]) <= pos and not self.has_arc(
                last_token[pos - size], token
            ):
                token = self.shorter[token]
            last_token[pos] = token
        pos = len(word) - 1
        while pos >= 0:
            tokens[pos] = last_token[pos]
            pos -= self.length[last_token[pos]]

    def _follow_together(self, data, starts, ends, last_token, tokens) -> None:
        """Run a vectorized `_follow_one` over words sorted by descending length."""
        node = np.zeros(len(starts), np.int32)
        for depth, batch_size in enumerate(packed_batch_sizes(ends - starts)):
            pos = starts[:batch_size] + depth
            node = self.read_byte(node[:batch_size], data[pos])
            token = self.longest[node]
            while len(pos):
                last_token[pos] = token
                size = self.length[token]
                rejected = ~self.has_arc(
                    np.where(size > depth, self.start, last_token[pos - size]), token
                )
                pos = pos[rejected]
                token = self.shorter[token[rejected]]
        pos = ends - 1
        while len(pos):
            tokens[pos] = last_token[pos]
            pos = pos - self.length[last_token[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> TokenAutomaton:
    """Compile priority-ordered merges into an automaton. `labels[id]` holds each token's bytes.

    Each merge must create a new token from previously defined tokens, as BPE training guarantees.
    """
    byte_tokens = {token for token, label in enumerate(labels) if len(label) == 1}
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"the merge that makes {labels[merged]!r} is repeated or out of order"
            )
        known_tokens.add(merged)
    column, first_column = _lay_out_columns(len(labels), byte_tokens, merges)
    rows, pages, reachable = _apply_gadgets(column, first_column, byte_tokens, merges)
    byte_tables = _build_byte_table(
        {labels[token]: token for token in reachable}, len(labels)
    )
    lengths = np.array([len(label) for label in labels], np.int32)
    return TokenAutomaton(
        np.array(column, np.int32), rows, pages, *byte_tables, lengths
    )


def _lay_out_columns(
    vocabulary_size: int, byte_tokens: set[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the first column of its subtree.

    A merged token is a child of its left token. Columns are assigned in post-order, with children
    in merge order, so a token and its unbuilt descendants always occupy a contiguous range.
    """
    subtree_size = [1] * vocabulary_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    first_column, offset = [0] * vocabulary_size, 0
    for token in sorted(byte_tokens):
        first_column[token], offset = offset, offset + subtree_size[token]
    next_column = list(first_column)
    for left, _, merged in merges:
        first_column[merged] = next_column[merged] = next_column[left]
        next_column[left] += subtree_size[merged]
    return next_column, first_column


def _apply_gadgets(
    column: list[int],
    first_column: list[int],
    byte_tokens: set[int],
    merges: Sequence[Merge],
) -> tuple[np.ndarray, np.ndarray, set[int]]:
    """Return the rows and pages of the arc table, and the set of reachable tokens.

    A merged token inherits the arcs its left token has at merge time. Its column is therefore
    set up front, and a gadget removes `right` together with all its unbuilt descendants.
    """
    pages = [(1 << _PAGE_BITS) - 1]
    page_to_index = {pages[0]: 0}
    rows = np.zeros((len(column) + 1, len(column) // _PAGE_BITS + 1), np.int32)
    first_unbuilt_column = list(first_column)
    reachable = set(byte_tokens)

    def remove_arcs(state: int, start: int, end: int) -> None:
        for slot in range(start // _PAGE_BITS, (end - 1) // _PAGE_BITS + 1):
            low = max(start - slot * _PAGE_BITS, 0)
            high = min(end - slot * _PAGE_BITS, _PAGE_BITS)
            page = pages[rows[state, slot]] & ~((1 << high) - (1 << low))
            if page not in page_to_index:
                page_to_index[page] = len(pages)
                pages.append(page)
            rows[state, slot] = page_to_index[page]

    for left, right, merged in merges:
        slot, bit = divmod(column[right], _PAGE_BITS)
        if (
            left in reachable
            and right in reachable
            and pages[rows[left, slot]] >> bit & 1
        ):
            reachable.add(merged)
            rows[merged] = rows[right]
            remove_arcs(left, first_unbuilt_column[right], column[right] + 1)
        first_unbuilt_column[left] = column[merged] + 1
    packed = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages)
    return rows, np.frombuffer(packed, np.uint8).reshape(len(pages), -1), reachable


def _build_byte_table(
    label_to_token: dict[bytes, int], vocabulary_size: int
) -> list[np.ndarray]:
    """Build the Aho-Corasick rows, pages, longest token per node and longest suffix token per token."""
    prefixes = {
        label[:end] for label in label_to_token for end in range(len(label) + 1)
    }
    prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    children = defaultdict(list)
    for node, prefix in enumerate(prefixes[1:], 1):
        children[prefix[:-1]].append((prefix[-1], node))
    rows = [[0] * 16] * len(prefixes)
    pages = [[0] * 16]
    suffix_link = [0] * len(prefixes)
    longest = [NO_TOKEN] * len(prefixes)
    shorter = [NO_TOKEN] * vocabulary_size
    for node, prefix in enumerate(prefixes):
        rows[node] = list(rows[suffix_link[node]])
        longest[node] = label_to_token.get(prefix, longest[suffix_link[node]])
        if prefix in label_to_token:
            shorter[label_to_token[prefix]] = longest[suffix_link[node]]
        for slot, arcs in groupby(
            children.get(prefix, ()), key=lambda arc: arc[0] >> 4
        ):
            page = list(pages[rows[node][slot]])
            for byte, child in arcs:
                suffix_link[child], page[byte & 15] = page[byte & 15], child
            rows[node][slot] = len(pages)
            pages.append(page)
    return [np.array(table, np.int32) for table in (rows, pages, longest, shorter)]
