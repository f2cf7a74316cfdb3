"""Licence notices in documents, found by ordered signature rules.

A rule is a regular expression over the text's words with a keyword that must occur
before it is tried.  Rules stand in order of priority: a detection that lies inside
one of an earlier rule is dropped, so "GNU Lesser General Public License" is not
also reported by a rule for a shorter name.  Plain phrases are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.files import small_batches

# A-Z in lower case, every other ASCII character except letters and digits a blank.
FOLD = bytes(c if c > 0x7F or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
             for c in range(256))
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword and how the licence is named, longest names first.
NAMES = [
    ("agpl", "affero", r"(?:gnu )?affero general public"), ("agpl", "agpl", r"(?:gnu )?agpl(?:v3)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"), ("lgpl", "library general", r"(?:gnu )?library general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v2|v3)?"), ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("gpl", "general public", r"(?:gnu )?general public"), ("gpl", "gpl", r"(?:gnu )?gpl(?:v2|v3)?"),
    ("apache", "apache", r"apache(?: software)?"), ("mit", "mit", r"(?:the )?mit"), ("mit", "expat", r"expat"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd"), ("bsd-3-clause", "bsd 3", r"bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd"), ("bsd-2-clause", "bsd 2", r"bsd 2 clause"),
    ("bsd", "bsd", r"bsd(?: style)?"), ("isc", "isc", r"isc"), ("mpl", "mozilla", r"mozilla public"), ("mpl", "mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public"), ("epl", "epl", r"epl"), ("eupl", "european union", r"european union public"),
    ("eupl", "eupl", r"eupl"), ("cddl", "common development", r"common development and distribution"), ("cddl", "cddl", r"cddl"),
    ("cc-by-nc-nd", "nd", r"(?:cc|creative commons) by nc nd"),
    ("cc-by-nc-nd", "attribution", r"(?:cc|creative commons) attribution non ?commercial no ?deriv\w+"),
    ("cc-by-nc-sa", "sa", r"(?:cc|creative commons) by nc sa"),
    ("cc-by-nc-sa", "share", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "nc", r"(?:cc|creative commons) by nc"), ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "nd", r"(?:cc|creative commons) by nd"), ("cc-by-nd", "attribution", r"creative commons attribution no ?deriv\w+"),
    ("cc-by-sa", "sa", r"(?:cc|creative commons) by sa"), ("cc-by-sa", "share", r"creative commons attribution share ?alike"),
    ("cc-by", "cc by", r"cc by"), ("cc-by", "creative commons", r"creative commons (?:by|attribution)"), ("cc0", "cc0", r"cc0"),
    ("boost", "boost", r"boost(?: software)?"), ("zlib", "zlib", r"zlib(?: libpng)?"), ("artistic", "artistic", r"artistic"),
    ("wtfpl", "wtfpl", r"wtfpl"), ("ofl", "open font", r"(?:sil )?open font"), ("odbl", "open database", r"open database"),
]
# Score, keyword (besides the name's) and wording around a name, most telling first.
WORDINGS = [
    (1.0, "spdx", r"spdx license identifier {name}(?: \d(?: \d)?)?(?: only| or later)?"),
    (0.95, "under", r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?"),
    (0.9, "subject to", r"subject to (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?"),
    (0.85, "version", r"{name}(?: licen[cs]e)? version \d(?: \d)?"),
    (0.8, "0", r"{name} \d 0"),
    (0.8, "licen", r"{name} (?:public )?licen[cs]e(?:s)?(?: v?\d(?: \d)?)?"),
    (0.7, "licen", r"licen[cs]e (?:is )?(?:the )?{name}"),
]
# Notices that name no licence.
NOTICES = [
    ("public-domain", "public domain", 0.8, r"(?:dedicated to|released into|placed in|in) the public domain"),
    ("unlicense", "unencumbered", 1.0, r"free and unencumbered software released into the public domain"),
    ("mit", "permission is hereby", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", 0.9, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", 0.9, r"redistribution and use in source and binary forms with or without modification"),
    ("all-rights-reserved", "rights reserved", 0.6, r"all rights reserved"),
]


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    score: float
    pattern: re.Pattern[bytes]


def _rule(label: str, keywords: tuple[str, ...], score: float, pattern: str) -> Rule:
    # Keywords begin a word; short ones are a whole word.
    return Rule(label, tuple(f" {k}{' ' * (len(k) < 4 and k != 'gpl')}".encode() for k in keywords), score, re.compile(rf"(?<= )(?:{pattern})(?= )".encode()))


#: Every wording of every name; the order is the priority.
RULES = [*(_rule(label, (k,), score, p) for label, k, score, p in NOTICES[1:]),
         *(_rule(label, (k, more), score, wording.replace("{name}", f"(?:{name})"))
           for score, more, wording in WORDINGS for label, k, name in NAMES),
         _rule(NOTICES[0][0], (NOTICES[0][1],), *NOTICES[0][2:])]


def detect(words: bytes) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) in blank-separated words, none inside an earlier rule's."""
    present = {k for k in KEYWORDS if k in words}
    kept: list[tuple[int, int, Rule]] = []
    starts, reach = [], []  # of the kept ones: sorted starts, and the furthest end up to each
    for rule in RULES if present else ():
        if present.issuperset(rule.keywords):
            new = [(m.start(), m.end(), rule) for m in rule.pattern.finditer(words)]
            new = [d for d in new if not ((i := bisect_right(starts, d[0])) and reach[i - 1] >= d[1])]
            if new:
                kept += new
                starts, ends = zip(*sorted(d[:2] for d in kept))
                reach = list(accumulate(ends, max))
    return kept


KEYWORDS = {k for rule in RULES for k in rule.keywords}


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """Where each plain phrase begins, as (word number, label)."""
    places = []
    for phrase, label in PHRASES.items():
        want, at = f" {phrase} ".encode(), -1
        while (at := words.find(want, at + 1)) >= 0:
            places.append((at, label))
    numbered, word, last = [], 0, 0
    for at, label in sorted(places):
        word, last = word + words.count(b" ", last, at), at
        numbered.append((word, label))
    return numbered


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the licences each document names: ``key``, counts, places, labels and score.

    ``base_labels`` are those of the plain phrases, ``labels`` also those of the
    rules, both distinct, sorted and comma-joined (empty if none); ``score`` is that
    of the most telling rule, and 0 without any.  Null and empty texts have no words
    and no labels.  Every row is judged by itself, so repeated rows get equal
    results and an empty table an empty one.  Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(1):
                words = (t.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
                line = b" %b " % b" ".join(words)
                base, found = phrase_places(line), detect(line)
                own = {label for _, label in base}
                rows.append((len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                             ",".join(sorted(own)), ",".join(sorted(own | {r.label for *_, r in found})),
                             max((r.score for *_, r in found), default=0.5 if base else 0.0)))
            columns = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                [key, *(c.split()[0] for c in RESULT.split(", "))])

    small_batches(docs.sparkSession)
    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, {RESULT}")
