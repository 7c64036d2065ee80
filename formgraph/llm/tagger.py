"""A character tagger: two LSTMs, one for each direction, under a conditional random field.

Gates and cell outputs are clipped straight lines instead of sigmoids, which
keeps the tagger fast enough to read every character of a corpus. All arrays
have features first and texts last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 8
EMBEDDED = 8
GATES = 4 * HIDDEN  # input, forget, output, new value
#: ASCII characters, any other character, and the padding behind a text.
OTHER, PADDING = 128, 129
SYMBOLS = 130

#: Characters read in one go, and how many of them neighbouring windows share.
WINDOW = 320
OVERLAP = 40
#: Characters searched on both sides of a run that may have a tag.
MARGIN = 12
#: Windows read side by side.
WIDTH = 1024

#: Largest size of a cell's value and, in training, of a gradient that is passed on from step to step.
LARGEST = np.float32(2)
STEEPEST = np.float32(1)
#: Loss per character on held-out examples from which on a training has failed. Usually less than 0.05 is left.
POOR = 0.15

LOWEST = np.repeat(np.array([0, 0, 0, -1], np.float32), HIDDEN)[:, None]


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER).astype(np.uint8)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags characters with 0 (nothing) or one of ``tags - 1`` kinds."""

    def __init__(self, tags: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.embedding = normal(EMBEDDED, SYMBOLS, scale=0.5)
        self.cells = normal(2, GATES, HIDDEN + EMBEDDED + 1, scale=0.25)
        self.cells[:, :, -1] = np.repeat([0.5, 0.8, 0.5, 0], HIDDEN)
        self.output = normal(tags, 2 * HIDDEN + 1, scale=0.3)
        self.moves = normal(tags, tags, scale=0.1) + 2 * np.eye(tags, dtype=np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.cells, self.output, self.moves]

    def read(self, texts: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Scores (tag, position, text) of symbols (position, text). ``steps`` collects what training needs."""
        length, width = texts.shape
        seen = np.take(self.embedding, texts.astype(np.intp), axis=1, mode="clip")  # the fastest way to look up
        hidden = np.empty((length, 2 * HIDDEN + 1, width), np.float32)
        hidden[:, -1] = 1
        state = np.zeros((2, HIDDEN + EMBEDDED + 1, width), np.float32)
        state[:, -1] = 1
        cell = np.zeros((2, HIDDEN, width), np.float32)
        gates, shown = np.empty((2, GATES, width), np.float32), np.empty_like(cell)
        largest = np.full_like(cell, LARGEST)
        lowest, highest = np.zeros_like(gates) + LOWEST, np.ones_like(gates)  # whole arrays, as numpy is slow to stretch small ones
        for t in range(length):
            state[0, HIDDEN:-1], state[1, HIDDEN:-1] = seen[:, t], seen[:, length - 1 - t]
            np.matmul(self.cells, state, out=gates)
            if steps is not None:
                steps.append((state.copy(), gates.copy(), cell.copy()))
            np.minimum(np.maximum(gates, lowest, out=gates), highest, out=gates)
            take, keep, show, new = (gates[:, k * HIDDEN:(k + 1) * HIDDEN] for k in range(4))
            cell *= keep
            new *= take
            cell += new
            np.minimum(np.maximum(cell, -largest, out=cell), largest, out=cell)
            np.minimum(np.maximum(cell, lowest[:, -HIDDEN:], out=shown), highest[:, :HIDDEN], out=shown)
            np.multiply(show, shown, out=state[:, :HIDDEN])
            hidden[t, :HIDDEN], hidden[length - 1 - t, HIDDEN:-1] = state[0, :HIDDEN], state[1, :HIDDEN]
        if steps is not None:
            steps.append(hidden)
        return (self.output @ hidden).transpose(1, 0, 2)

    def gradients(self, texts: np.ndarray, gold: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss per character and its gradients, for the right tags ``gold`` (position, text)."""
        steps: list = []
        scores = self.read(texts, steps)
        hidden = steps.pop()
        tags, length, width = scores.shape
        moves = self.moves[:, :, None]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, None, t - 1] + moves, 0) + scores[:, t]
            s = length - 1 - t
            behind[:, s] = log_sum(moves + (scores[:, s + 1] + behind[:, s + 1])[None], 1)
        total = log_sum(ahead[:, -1], 0)
        right = np.arange(tags)[:, None, None] == gold
        d_scores = np.exp(ahead + behind - total) - right
        pairs = np.exp(ahead[:, None, :-1] + moves[..., None] + (scores + behind)[None, :, 1:] - total)
        d_moves = pairs.sum(axis=(2, 3)) - np.einsum("itb,jtb->ij", right[:, :-1].astype(np.float32), right[:, 1:].astype(np.float32))
        reached = (scores * right).sum() + self.moves[gold[:-1], gold[1:]].sum()

        d_output = np.tensordot(d_scores, hidden, ([1, 2], [0, 2]))
        d_hidden = np.tensordot(self.output[:, :-1].T, d_scores, 1)
        d_cells, d_embedding = np.zeros_like(self.cells), np.zeros_like(self.embedding)
        d_state, d_cell = np.zeros((2, HIDDEN, width), np.float32), np.zeros((2, HIDDEN, width), np.float32)
        for t in range(length - 1, -1, -1):
            state, raw, before = steps[t]
            gates = np.clip(raw, LOWEST, 1)
            take, keep, show, new = (gates[:, k * HIDDEN:(k + 1) * HIDDEN] for k in range(4))
            cell = np.clip(keep * before + take * new, -LARGEST, LARGEST)
            d_show = d_state + np.stack([d_hidden[:HIDDEN, t], d_hidden[HIDDEN:, length - 1 - t]])
            d_cell = np.clip(d_cell + d_show * show * np.where(np.abs(cell) < 1, 1, 0.05), -STEEPEST, STEEPEST)
            d_gates = np.concatenate([d_cell * new, d_cell * before, d_show * np.clip(cell, -1, 1), d_cell * take], axis=1)
            d_gates *= np.where((raw > LOWEST) & (raw < 1), 1, 0.05)  # clipped gates keep a little slope, or they'd never learn
            d_cells += d_gates @ state.transpose(0, 2, 1)
            d_input = self.cells.transpose(0, 2, 1) @ d_gates
            d_state, d_cell = np.clip(d_input[:, :HIDDEN], -STEEPEST, STEEPEST), d_cell * keep
            for way, at in ((0, t), (1, length - 1 - t)):
                for row, grad in zip(d_embedding, d_input[way, HIDDEN:-1]):
                    row += np.bincount(texts[at], grad, SYMBOLS)
        size = length * width
        return float(total.sum() - reached) / size, [d / size for d in (d_embedding, d_cells, d_output, d_moves)]

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.02) -> float:
        """Adam steps over batches of symbols and tags.

        The first batch is held out. The parameters that do best on it are kept,
        and their loss is returned.
        """
        unseen = next(batches)
        means = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        best, kept = np.inf, []
        for step, (texts, gold) in enumerate(batches, 1):
            _, found = self.gradients(texts, gold)
            norm = np.sqrt(sum(float(np.square(g, dtype=np.float64).sum()) for g in found))
            for parameter, grad, (first, second) in zip(self.parameters(), found, means):
                grad = grad * min(1, 1 / (norm + 1e-9))
                first += 0.1 * (grad - first)
                second += 0.01 * (grad ** 2 - second)
                parameter -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
            if step % 20 == 0 and (loss := self.gradients(*unseen)[0]) < best:
                best, kept = loss, [p.copy() for p in self.parameters()]
        if not best < POOR:
            raise ArithmeticError(f"the tagger has not learnt its examples: loss {best} per character")
        self.embedding, self.cells, self.output, self.moves = kept
        return best

    def scores(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Scores (tag, position) of whole texts of symbols, read in overlapping windows.

        Where two windows overlap, each half takes the scores of the window
        that sees more text around it.
        """
        stride = WINDOW - OVERLAP
        starts = [(k, a) for k, text in enumerate(texts) for a in range(0, max(len(text) - OVERLAP, 1), stride)]
        out = [np.empty((len(self.output), len(text)), np.float32) for text in texts]
        for at in range(0, len(starts), WIDTH):
            some = starts[at:at + WIDTH]
            windows = np.full((len(some), WINDOW), PADDING, np.uint8)
            for row, (k, a) in zip(windows, some):
                part = texts[k][a:a + WINDOW]
                row[:len(part)] = part
            found = self.read(np.ascontiguousarray(windows.T)).transpose(2, 0, 1)
            for row, (k, a) in zip(found, some):
                skip = OVERLAP // 2 if a else 0
                into = out[k][:, a + skip:a + WINDOW]
                into[:] = row[:, skip:skip + into.shape[1]]
        return out

    def spans(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
        """(tag, start, end) of the best tagging of each whole text.

        Only stretches where a run of some tag gains more than it costs to enter
        and leave it are searched, with ``MARGIN`` characters around them; all
        else is 0.
        """
        scores = self.scores(texts)
        stay = (np.diag(self.moves) - self.moves[0, 0])[1:, None]
        price = (np.diag(self.moves) + self.moves[0, 0] - self.moves[0] - self.moves[:, 0])[1:, None]
        stretches = []
        for k, found in enumerate(scores):
            total = np.cumsum(found[1:] + stay - found[0], axis=1, dtype=np.float64)
            lead = total - np.minimum(np.minimum.accumulate(total, axis=1), 0)  # of the best run of a tag that ends here
            ahead = np.flatnonzero((lead > price).any(axis=0))
            if not len(ahead):
                continue
            behind = np.flatnonzero((lead <= 0).all(axis=0))
            starts = np.append(-1, behind)[np.searchsorted(behind, ahead)] + 1
            first = np.flatnonzero(np.append(True, starts[1:] > ahead[:-1] + 2 * MARGIN))
            for a, b in zip(starts[first].tolist(), ahead[np.append(first[1:], len(ahead)) - 1].tolist()):
                stretches.append((k, max(0, a - MARGIN), min(found.shape[1], b + MARGIN + 1)))
        stretches.sort(key=lambda s: s[2] - s[1])
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        while stretches:  # those of similar length together
            longest = 2 * (stretches[0][2] - stretches[0][1])
            until = next((i for i, (_, a, b) in enumerate(stretches) if b - a > longest), len(stretches))
            some, stretches = stretches[:until], stretches[until:]
            for (k, a, _), tags in zip(some, self.best([scores[k][:, a:b] for k, a, b in some])):
                edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
                out[k] += [(int(tags[i]), a + i, a + j) for i, j in zip(edges.tolist(), edges[1:].tolist()) if tags[i]]
        return [sorted(s, key=lambda x: x[1]) for s in out]

    def best(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        """The best tagging of each (tag, position) score table."""
        sizes = np.array([p.shape[1] for p in parts])
        length = int(sizes.max())
        table = np.zeros((length, len(parts), len(self.output)), np.float32)
        for k, part in enumerate(parts):
            table[:sizes[k], k] = part.T
            table[sizes[k]:, k, 1:] = -1e6  # nothing behind the end
        came = np.empty(table.shape, np.int8)
        reached = table[0]
        for t in range(1, length):
            options = reached[:, :, None] + self.moves
            came[t] = options.argmax(axis=1)
            reached = options.max(axis=1) + table[t]
        tags = np.empty((length, len(parts)), np.int8)
        tags[-1] = reached.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(len(parts)), tags[t]]
        return [tags[:n, k] for k, n in enumerate(sizes)]
