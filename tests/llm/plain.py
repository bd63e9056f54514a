"""The operators' results stated in plain Python, for small tables."""

import re
from itertools import combinations

FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LEAST = -(1 << 63)


def doc(i):
    return LEAST if i is None else i


def spaced(text, fold=False):
    data = (text or "").encode()
    return (data.translate(FOLD) if fold else data).split()


def alphanumeric(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(FOLD))


def without_repeats(rows, window):
    words, first = [spaced(t) for _, t in rows], {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1):
            run = tuple(w[k:k + window])
            first[run] = min(first.get(run, 1 << 63), doc(i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < doc(i):
                gone[k:k + window] = [True] * window
        out.append((i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return out


def without_common_lines(rows, min_chars=20, min_docs=3):
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").translate(FOLD).decode()
    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc(i))
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc(i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def groups(rows, width, num, den):
    sets = []
    for _, t in rows:
        w = spaced(t, fold=True)
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return [(i, len(sets[k]), least.get(find(k)) if sets[k] else i) for k, (i, _) in enumerate(rows)]


def overlaps(rows, items, window=13):
    phrases = {}
    for i, t in items:
        w = alphanumeric(t)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            phrases.setdefault(tuple(w[k:k + size]), set()).add("" if i is None else str(i))
    out = []
    for i, t in rows:
        w = alphanumeric(t)
        hit, found = [False] * len(w), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(w) - size + 1):
                if names := phrases.get(tuple(w[k:k + size])):
                    hit[k:k + size] = [True] * size
                    found |= names
        out.append((i, len(w), sum(hit), sorted(found)))
    return out
