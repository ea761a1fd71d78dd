"""Plain Python versions of what the corpus operators return, for small tables."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def kept_lines(documents: dict[int, str | None], min_chars: int = 10) -> dict[int, tuple[int, int, str]]:
    """doc_id -> (lines, dropped lines, kept text)."""
    lines = {i: (t or "").split("\n") for i, t in documents.items()}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            key = lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) >= min_chars:
                holders[key].add(i)
    result = {}
    for i, own in lines.items():
        kept = [x for x in own if min(holders.get(lower(x.strip(" \t\n\x0b\x0c\r")), {i})) == i]
        result[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return result


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(lower(text or ""))
    return frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def jaccard_components(documents: dict[int, str | None], percent: int = 90) -> dict[int, tuple[int, int]]:
    """doc_id -> (set size, smallest document reachable)."""
    sets = {i: shingles(t) for i, t in documents.items()}
    holding = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holding[x].append(i)
    links = []
    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holding[x] if j < i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                links.append((i, j))
    found = components(list(sets), links)
    return {i: (len(sets[i]), found[i]) for i in sets}


def page_records(pages: dict[int, str | None]) -> dict[int, tuple[int, str, str, int | None]]:
    """page_id -> (payload bytes, digest, record type, page it refers to)."""
    first: dict[bytes, int] = {}
    result = {}
    for i in sorted(pages):
        payload = (pages[i] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        origin = first.setdefault(payload, i)
        result[i] = (len(payload), digest, "response" if origin == i else "revisit", None if origin == i else origin)
    return result


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k : k + 5])].append(k)
    repeated = {k + d for starts in windows.values() if len(starts) > 1 for k in starts for d in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
