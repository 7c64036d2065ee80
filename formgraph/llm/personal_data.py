"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Exact patterns with their checks (ranges, digit counts, checksums) give the base
spans. A pattern takes the longest run it can and gives up if the check fails, so
two numbers side by side, a card number with a typo or an address behind a phone
number escape it. A character tagger reads the whole text for those: it has
learnt from labelled spans how each kind looks amid other text. What it finds is
added where it doesn't touch a base span and still has the makings of its kind.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")

#: Characters of an e-mail address before its @, and what follows them.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Per other kind: a character without which there is none, and the pattern. None starts within a run of digits, so long runs are read once.
PATTERNS = {
    "ip": (".", re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")),
    "card": ("", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
}
#: What is kept of a tagged stretch; one stretch may hold several finds side by side.
LIKELY = {
    "email": re.compile(r"(?<![^\s@])[^\s@]+@[^\s@]+\.[^\s@.]*\w"),
    "ip": re.compile(r"\d{1,3}(\.\d{1,3}){3}"),
    "card": re.compile(r"(?<!\d)(\d{13,19}|\d{4}([ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"),
    "phone": re.compile(r"\+\d([ ().-]{0,2}\d){8,14}"),
}

#: Texts that lend their words to the training examples, and characters taken from each.
TRAINING_TEXTS = 400
TRAINING_CHARS = 2000
STEPS = 240
#: Characters tagged at once.
SLICE_CHARS = 2_000_000
BATCH = 192
LENGTH = 72


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c.isdecimal()]


def luhn(number: list[int]) -> bool:
    """Whether the checksum of a card number is right."""
    doubled = [d * 2 - 9 * (d > 4) for d in number[-2::-2]]
    return (sum(number[-1::-2]) + sum(doubled)) % 10 == 0


CHECKS = {
    "ip": lambda text: all(int(part) <= 255 for part in text.split(".") if len(part.lstrip("0")) <= 3) and all(len(p.lstrip("0")) <= 3 for p in text.split(".")),
    "card": lambda text: 13 <= len(number := digits(text)) <= 19 and luhn(number),
    "phone": lambda text: 9 <= len(digits(text)) <= 15,
}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by the exact patterns, by kind and start."""
    return mail_spans(text) + [(kind, *m.span()) for kind, (mark, pattern) in PATTERNS.items() if mark in text
                               for m in pattern.finditer(text) if CHECKS[kind](m[0])]


def mail_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, found from each @, so that long texts without any cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        free = at + 1
        if start < at and (host := MAIL_HOST.match(text, at)):
            found.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", free)
    return found


def made_up(kind: int, rng: np.random.Generator) -> str:
    """An invented span of a kind, or for 0 something that only resembles one."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(map(chr, rng.integers(97, 123, rng.integers(2, 9))))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 1:
        return f"{word()}{pick('', '.' + number(2), '_' + word())}@{word()}{pick('', number(1))}.{pick('', word() + '.')}{pick('com', 'org', 'net', 'de')}"
    if kind == 2:
        return ".".join(str(rng.integers(0, 256)) for _ in range(4))
    if kind == 3:
        return pick("", " ", "-").join(number(4) for _ in range(4)) if rng.random() < 0.5 else number(rng.integers(13, 18))
    if kind == 4:
        return f"+{rng.integers(1, 99)} {pick('({}) {}-{}', '{} {} {}', '{}-{}-{}', '{}{}{}').format(number(3), number(3), number(4))}"
    code = "".join("0123456789abcdef"[i] for i in rng.integers(0, 16, rng.integers(12, 41)))
    return pick(f'"{code}"', code, number(rng.integers(1, 7)), f"{rng.integers(1, 9)}.{rng.integers(0, 9)}.{rng.integers(0, 99)}",
                f"{rng.integers(1900, 2100)}-{number(2)}-{number(2)}", f"@{word()}", f"{word()}.{word()}", f"+{number(1)}")


def examples(texts: list[str], steps: int = STEPS, seed: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of text cuttings with labelled spans set into them, as symbols and tags."""
    rng = np.random.default_rng(seed)
    texts = [t for t in (re.sub("[0-9@+]", "", t) for t in texts) if t] or [" a "]
    for _ in range(steps):
        batch, tags = np.full((BATCH, LENGTH), 32, np.uint8), np.zeros((BATCH, LENGTH), np.int64)
        for row, gold in zip(batch, tags):
            text = texts[rng.integers(len(texts))]
            at = rng.integers(max(1, len(text) - LENGTH))
            # Up to far into the cutting, or the tagger forgets what a span looks like after a stretch of plain text.
            parts = [(text[at:at + rng.integers(0, 50)], 0)]
            for _ in range(rng.integers(0, 4)):
                # Often the same kind again: side by side is where the patterns fail.
                kind = parts[-1][1] if parts[-1][1] and rng.random() < 0.4 else int(rng.integers(0, 5))
                parts += [(("", " ", " ", ", ")[rng.integers(4)] if kind == 0 or parts[-1][1] == 0 else " ", 0), (made_up(kind, rng), kind)]
            parts.append(((" ", " ", "\n", ". ", "### ")[rng.integers(5)] + text[at + 30:at + 30 + LENGTH], 0))
            whole = symbols("".join(p for p, _ in parts))[:LENGTH]
            row[:len(whole)] = whole
            gold[:len(whole)] = np.repeat([k for _, k in parts], [len(p) for p, _ in parts])[:LENGTH]
        yield np.ascontiguousarray(batch.T), np.ascontiguousarray(tags.T)


def train(docs: DataFrame, max_texts: int = TRAINING_TEXTS, steps: int = STEPS) -> Tagger:
    """A tagger trained on labelled spans amid the words of at most ``max_texts`` texts of ``docs``.

    The texts are picked by their ids alone and only then read, ``TRAINING_CHARS``
    characters of each. Without any text the spans stand alone.
    """
    ids = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    some = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", F.substring("text", 1, TRAINING_CHARS))
    texts = [text or "" for _, text in sorted(some.collect())]
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(examples(texts, steps))
    return tagger


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """Base spans and added spans of each text."""
    out = []
    for text, tagged in zip(texts, tagger.spans([*map(symbols, texts)])):
        base, added = base_spans(text), []
        for tag, start, end in tagged:
            kind = KINDS[tag - 1]
            added += [(kind, *m.span()) for m in LIKELY[kind].finditer(text, start, end)
                      if not any(a < m.end() and m.start() < b for _, a, b in base)]
        out.append((base, added))
    return out


@lru_cache(maxsize=2)
def unpacked(model: bytes) -> Tagger:
    return pickle.loads(model)


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Some texts at a time, with about ``SLICE_CHARS`` characters."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= SLICE_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def find_spans(text: Column, tagger: Tagger) -> Column:
    """Array of (kind, start, stop, base) of a text: by kind and start, in code points, stop exclusive.

    ``base`` tells the exact patterns' spans from added ones. A null or empty
    text has none. A text of any length is read as a whole, in time that grows
    with its length and with about 150 bytes of memory for each character.
    """
    model = pickle.dumps(tagger)

    @F.arrow_udf("array<struct<kind: string, start: int, stop: int, base: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for some in slices(texts):
            for base, added in all_spans(some, unpacked(model)):
                found = [(*s, True) for s in base] + [(*s, False) for s in added]
                found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "stop", "base"), s)) for s in found])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())])))

    return spans(text)
