"""The same results worked out one document at a time, in plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def archive(pages):
    out = []
    for page_id, html in pages:
        payload = (html or "").encode()
        same = [p for p, h in pages if (h or "").encode() == payload and p is not None]
        first = min(same, default=None) if len(payload) >= 100 else page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                    *(("response", None) if page_id == first else ("revisit", first))))
    return out


def secrets(text):
    text, spans, counts = text or "", [], []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]):
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
        spans += found
        counts.append(len(found))
    return (*counts, sha(",".join(s for *_, s in sorted(spans))))


def contamination(text, items):
    words = ITEM_WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        w = ITEM_WORD.findall(lower(item))
        for window in {tuple(w[i:i + 13]) for i in range(max(len(w) - 12, 1))} if w else ():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)


def quality(text):
    text = text or ""
    words = BLANK_WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if BLANK_WORD.search(line):
            copies += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def licences(text):
    words, places = ITEM_WORD.findall(lower(text)), []
    for phrase, label in {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))


def token_store(documents, encode, end_id):
    start = 0
    for key, text in sorted(documents, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, (d[1] or "").encode())):
        ids = [*encode(text or ""), end_id]
        yield key, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def shingles(text):
    words = BLANK_WORD.findall(lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def near_duplicates(documents):
    """Components by comparing every two documents that share a shingle."""
    sets = {key: shingles(text) for key, text in documents}
    group, holders = {k: k for k in sets}, defaultdict(set)

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for key, s in sets.items():
        for other in {o for x in s for o in holders[x]}:
            both = len(s & sets[other])
            if 100 * both >= 80 * (len(s) + len(sets[other]) - both):
                a, b = top(key), top(other)
                group[max(a, b)] = min(a, b)
        for x in s:
            holders[x].add(key)
    return [(k, len(s), top(k)) for k, s in sets.items()]


def manifest(rows):
    """(key, leaf, subroot, root, siblings' digest) of rows (key, source, *other values), level by level."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def proofs(nodes):
        """The top of a tree and, for each node, the siblings on its way there."""
        level, ways, at = nodes, ["" for _ in nodes], list(range(len(nodes)))
        while len(level) > 1:
            for i, p in enumerate(at):
                run = p // 3 * 3
                ways[i] += "".join(level[run:p] + level[p + 1:run + 3])
                at[i] = p // 3
            level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        return level[0], ways

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], sha("".join(map(field, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    trees = [proofs([leaf for _, leaf in groups[g]]) for g in order]
    root, upper = proofs([top for top, _ in trees])
    return [(key, leaf, top, root, sha(way + up)) for g, (top, ways), up in zip(order, trees, upper) for (key, leaf), way in zip(groups[g], ways)]


def repair(turns):
    """Faults, cheapest edits and result of a conversation (role, text), by trying all edits."""
    blanks, seen, marked, repaired = " \t\n\x0b\x0c\r", set(), [], []
    for role, text in turns:
        fault = ("blank" if not text.strip(blanks) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(blanks)[-1] not in ".!?" else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    known = {}

    def best(i, last, added=0):
        """Cheapest (cost, edits) of the turns from i on after a turn of role ``last``."""
        if (i, last, added) not in known:
            need = "a" if last == "u" else "u"
            options = [(0, "")] if i == len(marked) and last in ("", "a") else []
            steps = [("I", 2, 0, need)] if added < 3 else []
            if i < len(marked):
                role, _, fault = marked[i]
                steps.append(("D", 3, 1, last))
                if fault in ("", "truncated"):
                    extra = fault == "truncated"
                    steps += [("R", 2 + extra, 1, need)] + [("K", extra, 1, role[:1])] * (role[:1] == need or role[:1] == "s" and not last)
            for edit, cost, taken, now in steps:
                c, rest = best(i + taken, now, 0 if taken else added + 1)
                options.append((cost + c, edit + rest))
            known[i, last, added] = min(options, default=(10**9, ""))
        return known[i, last, added]

    cost, edits = best(0, "")
    at, last = 0, ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else marked[at][:2]
        at += edit != "I"
        if edit != "D":
            last = role[:1] if edit == "K" else "a" if last == "u" else "u"
            repaired.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    count = Counter(fault for *_, fault in marked)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return count["blank"], count["duplicate"], count["truncated"], illegal, cost, edits, sha("\n".join(repaired))
