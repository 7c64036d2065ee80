"""Byte-level BPE: text to token ids and back.

A text is cut into pieces by a split pattern and each piece is merged on its
own, always at the lowest merge rank and, among equal ranks, at the leftmost
place. The pending merges of a piece sit in buckets by rank under a
three-level bitmap: finding the next rank takes three find-first-set steps
however long the piece is, and entries that a neighbouring merge has made
obsolete are skipped when their turn comes. The pieces of many texts share one
queue, so that a step merges a pair wherever it occurs.

Ids are stored as packed little-endian unsigned 32-bit integers, the layout
that training jobs map into memory.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers, other signs (each with a leading space) and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a Python worker remembers (about 250 bytes each), and characters that it encodes at once.
REMEMBERED_PIECES = 250_000
SLICE_CHARS = 2_000_000

#: Stands in for characters that the split pattern must take for neither letter nor number.
NO_CHARACTER = "\uffff"


class RankQueue:
    """Positions waiting at merge ranks, handed out rank by rank.

    A set bit in ``words`` marks a rank with positions, one in ``groups`` a
    word with set bits and one in ``top`` a group with set bits.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((ranks >> 6) + 1)
        self.groups = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions, each at its own rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.concatenate(([True], ranks[1:] != ranks[:-1]))).tolist()
        buckets, words, groups = self.buckets, self.words, self.groups
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            bucket = buckets.get(rank)
            if bucket is None:
                buckets[rank] = [positions[start:end]]
                word = rank >> 6
                words[word] |= 1 << (rank & 63)
                groups[word >> 6] |= 1 << (word & 63)
                self.top |= 1 << (word >> 6)
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its positions; the queue must not be empty."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        word = (group << 6) + (bits & -bits).bit_length() - 1
        bits = self.words[word]
        rank = (word << 6) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.groups[group] &= self.groups[group] - 1
            if not self.groups[group]:
                self.top &= self.top - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class Tokenizer:
    """Encoder and decoder of one vocabulary. It numbers the pieces it meets and keeps the packed ids of each."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, unknown: str = ""):
        self.numbers: dict[str, int]
        self.packed: list[bytes]
        self.forget()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.pattern = regex.compile(pattern)
        self.unknown = frozenset(unknown)
        self.first_unknown = min(unknown, default=chr(0x10FFFF))
        self.size = max(self.ranks.values()) + 1
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {self.ranks[t[:i]] * (self.size + 1) + self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*map(pairs.get, sorted(pairs)), self.size])
        tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([*map(len, tokens)])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which two neighbouring tokens merge; ``size`` if they never do."""
        keys = left * (self.size + 1) + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], self.size)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece. All pieces share one queue: they don't touch, so each is merged in its own order."""
        sizes = np.array([*map(len, pieces)])
        ends = np.cumsum(sizes)
        n, never = int(ends[-1]), self.size
        # One more position at the end stands for "no neighbour"; its token merges with nothing.
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], never)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[ends - sizes], after[n] = n, n, n
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        waiting = np.append(self.joined(token[:-1], token[after[:-1]]), never).astype(np.int32)
        queue = RankQueue(never)
        if len(first := np.flatnonzero(waiting < never)):
            queue.push(waiting[first], first)
        while queue.top:
            rank, at = queue.pop()
            at = at[waiting[at] == rank]  # a neighbour's merge has made the others obsolete
            if not len(at):
                continue
            if len(at) > 1:
                at = np.unique(at)
                at, later = self.leftmost(rank, at, token, after, before, owner)
                if len(later):
                    queue.push(np.full(len(later), rank), later)
            middle = after[at]
            end = after[middle]
            token[at], after[at], before[end] = rank, end, at
            waiting[middle], token[middle] = never, never
            token[n], after[n] = never, n
            changed = np.concatenate((at, before[at]))
            changed = changed[changed < n]
            ranks = self.joined(token[changed], token[after[changed]])
            waiting[changed] = ranks
            if (live := ranks < never).any():
                queue.push(ranks[live], changed[live])
        kept = token[:n] < never
        packed = token[:n][kept].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(np.bincount(owner[kept], minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def leftmost(self, rank, at, token, after, before, owner):
        """Split sorted positions of one rank into those that merge now and those that wait.

        Of overlapping pairs every second merges. A piece merges all of its
        pairs at once only if no merge among them makes a pair of the same or a
        lower rank, which would come first; else only its leftmost one.
        """
        index = np.arange(len(at))
        apart = np.append(True, after[at[:-1]] != at[1:])
        now = (index - np.maximum.accumulate(np.where(apart, index, 0))) % 2 == 0
        follows = np.append(False, owner[at[1:]] == owner[at[:-1]])
        if follows.any():
            next_token, previous = token[after[after[at]]], token[before[at]]
            same = np.full(len(at), rank)
            early = np.minimum(self.joined(same, next_token), self.joined(previous, same)) <= rank
            early |= self.joined(same[:1], same[:1])[0] <= rank
            now &= ~(follows & np.isin(owner[at], owner[at[early]]))
        return at[now], at[~now]

    def pieces(self, text: str) -> list[str]:
        """``text`` cut by the pattern; the characters in ``unknown`` count as neither letters nor numbers."""
        if max(text, default="") < self.first_unknown or self.unknown.isdisjoint(text):
            return self.pattern.findall(text)
        known = "".join(NO_CHARACTER if c in self.unknown else c for c in text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(known)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text, some texts at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= SLICE_CHARS:
                yield from self.encode_together(some)
                some, size = [], 0
        yield from self.encode_together(some)

    def encode_together(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text; the new pieces of all texts are merged together."""
        if len(self.packed) > REMEMBERED_PIECES:
            self.forget()
        number = self.numbers.__getitem__
        numbered = [np.fromiter(map(number, self.pieces(text)), np.int32) for text in texts]
        new = [piece.encode("utf-8") for piece in islice(self.numbers, len(self.packed), None)]
        whole = [*map(self.ranks.get, new)]
        merged = iter(self.merge([piece for piece, rank in zip(new, whole) if rank is None]) if None in whole else ())
        self.packed += [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]
        return (b"".join(map(self.packed.__getitem__, pieces.tolist())) for pieces in numbered)

    def forget(self) -> None:
        """Drop the pieces met so far."""
        self.numbers, self.packed = defaultdict(count().__next__), []

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        sizes = self.token_sizes[ids]
        shift = self.token_starts[ids] - (np.cumsum(sizes) - sizes)
        return self.token_bytes[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))].tobytes()


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes, pattern: str, unknown: str = "") -> Tokenizer:
    """One tokenizer per Python worker and vocabulary, kept from task to task."""
    return Tokenizer(rank_file, pattern, unknown)


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers of the ``regex`` package that are too new for tiktoken, which knows an earlier Unicode version."""
    letters = r"[\p{L}\p{N}]"
    only_letters = tiktoken.Encoding("letters", pat_str=letters, special_tokens={}, mergeable_ranks={bytes([b]): b for b in range(256)})
    newer = ""
    for start in range(0, 0x110000, 0x800):
        if not 0xD800 <= start < 0xE000:  # surrogates are no characters
            found = "".join(regex.findall(letters, "".join(map(chr, range(start, start + 0x800)))))
            known = only_letters.decode(only_letters.encode_ordinary(found))
            newer += "".join(sorted({*found} - {*known}))
    return newer


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file ``name`` of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text, as tiktoken gives them; a null or empty text has none. Special tokens are ordinary text."""
    unknown = newer_characters()

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer(rank_file, pattern, unknown)
        for texts in batches:
            yield pa.array(encoder.encode(t.as_py() or "" for t in texts), pa.binary())
            pa.default_memory_pool().release_unused()
        encoder.forget()  # Spark keeps the worker for other jobs, which need the memory

    # Spark would encode a text again for every use of its ids, if it took the function for one that may be repeated.
    return packed_ids.asNondeterministic()(text)


def decode(packed: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed token ids stand for; null stands for none."""

    @F.arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        decoder = tokenizer(rank_file, pattern)
        return pa.array((decoder.decode(i.as_py() or b"") for i in ids), pa.binary())

    return token_bytes(packed)


def token_count(packed: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(packed) / 4).cast("long")
