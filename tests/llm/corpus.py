"""Small corpora for the tests and plain versions of what the jobs compute."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(text: str) -> str:
    return sha_bytes(text.encode("utf-8"))


def sha_bytes(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def numbered(*texts):
    """Document rows with ids from 0."""
    return [(i, t, "en", "made up", len(t) if t else None) for i, t in enumerate(texts)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def plain_contamination(docs, items):
    """doc_id to (words, words hit, sorted item ids), by comparing every window."""
    windows = defaultdict(set)
    for item, text in items:
        words = benchmark_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows[tuple(words[i:i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words, hit, found = benchmark_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        out[doc] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    return out


def plain_line_dedup(docs, least=40, documents=5):
    """doc_id to (lines, lines dropped, text left)."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= least and len(held[key(x)]) >= documents and max(held[key(x)]) != doc)]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def plain_components(marks, bits=2):
    """doc_id to the smallest linked doc_id, by comparing every pair of fingerprints."""
    docs = sorted(marks)
    first = {d: d for d in docs}

    def root(d):
        while first[d] != d:
            d = first[d]
        return d

    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if (marks[a] ^ marks[b]).bit_count() <= bits:
                x, y = sorted((root(a), root(b)))
                first[y] = x
    return {d: root(d) for d in docs}


def plain_fingerprint(text, size=3):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode("utf-8"), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_passage_dedup(docs, size=20):
    """doc_id to (words, words removed, text left), by remembering every window."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out
