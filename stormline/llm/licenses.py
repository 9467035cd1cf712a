"""Scan texts for licence notices with an ordered list of signature rules.

Every rule is a regular expression over a text's words.  A rule runs only on texts
that hold all of its keywords, which leaves most texts after one set lookup.  Where
detections overlap, a detection that lies inside one of higher priority is dropped:
"GNU General Public License version 3" is GPL-3.0, not also GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import table

#: Phrases whose labels always stay, whatever else is found around them.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licences: label, the words of its SPDX identifier, its name in words, and keywords of the name.
#: Words are lower-cased runs of letters and digits, so "GPL-3.0" reads "gpl 3 0".  Of keywords
#: joined by "|", one is enough.
LICENCES = [
    ("0bsd", "0bsd", "(zero clause bsd|bsd zero clause)", "bsd zero"),
    ("afl-3.0", "afl 3 0", "academic free license( version| v)? ?3( 0)?", "academic free"),
    ("agpl-3.0", "agpl 3 0", "(gnu )?affero general public license( version| v)? ?3( 0)?", "affero"),
    ("agpl", "agpl", "(gnu )?affero general public license", "affero"),
    ("apache-1.1", "apache 1 1", "apache (software )?license( version| v)? ?1 1", "apache 1"),
    ("apache-2.0", "apache 2 0", "apache (software )?license( version| v)? ?2( 0)?", "apache"),
    ("artistic-2.0", "artistic 2 0", "artistic license( version)? 2( 0)?", "artistic license"),
    ("blueoak-1.0", "blueoak 1 0 0", "blue oak model license", "oak model"),
    ("bsd-2-clause", "bsd 2 clause", "(simplified bsd license|freebsd license|2 clause bsd license|bsd 2 clause license)", "license"),
    ("bsd-3-clause", "bsd 3 clause", "(new bsd license|modified bsd license|revised bsd license|3 clause bsd license|bsd 3 clause license)", "bsd license"),
    ("bsd-4-clause", "bsd 4 clause", "(original bsd license|4 clause bsd license|bsd 4 clause license)", "bsd license"),
    ("bsl-1.0", "bsl 1 0", "boost software license", "boost software"),
    ("bsd", "bsd", "bsd( style)? license", "bsd license"),
    ("busl-1.1", "busl 1 1", "business source license", "business source"),
    ("cc0-1.0", "cc0 1 0", "(cc0|creative commons zero)( 1 0)?( universal)?", "cc0|creative"),
    ("cc-by-4.0", "cc by 4 0", "(cc by 4 0|creative commons attribution 4 0)( international)?", "by|attribution 4"),
    ("cc-by-3.0", "cc by 3 0", "(cc by 3 0|creative commons attribution 3 0)( unported)?", "by|attribution 3"),
    ("cc-by-sa", "cc by sa", "(cc by sa|creative commons attribution share ?alike)( [1-4] [05])?", "cc|creative by|attribution"),
    ("cc-by-nc", "cc by nc", "(cc by nc|creative commons attribution non ?commercial)( [1-4] [05])?", "cc|creative by|attribution"),
    ("cc-by-nd", "cc by nd", "(cc by nd|creative commons attribution no ?deriv(ative)?s)( [1-4] [05])?", "cc|creative by|attribution"),
    ("cc-by-nc-sa", "cc by nc sa", "(cc by nc sa|creative commons attribution non ?commercial share ?alike)( [1-4] [05])?", "cc|creative by|attribution"),
    ("cc-by-nc-nd", "cc by nc nd", "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( [1-4] [05])?", "cc|creative by|attribution"),
    ("cddl-1.0", "cddl 1 0", "common development and distribution license", "common development distribution"),
    ("cecill-2.1", "cecill 2 1", "cecill( free software)? license( agreement)?", "cecill"),
    ("cpl-1.0", "cpl 1 0", "common public license", "common public license"),
    ("ecl-2.0", "ecl 2 0", "educational community license", "educational community"),
    ("elastic-2.0", "elastic 2 0", "elastic license( 2 0)?", "elastic license"),
    ("epl-1.0", "epl 1 0", "eclipse public license( version| v)? ?1( 0)?", "eclipse public"),
    ("epl-2.0", "epl 2 0", "eclipse public license( version| v)? ?2( 0)?", "eclipse public"),
    ("eupl-1.2", "eupl 1 2", "european union public licen[cs]e", "european union public"),
    ("fdl-1.3", "gfdl 1 3", "gnu free documentation license", "gnu documentation"),
    ("gpl-1.0", "gpl 1 0", "(gnu general public license|gnu gpl|gpl)( version| v)? ?1( 0)?( or later)?", "gpl|gnu|gpl1"),
    ("gpl-2.0", "gpl 2 0", "(gnu general public license|gnu gpl|gpl)( version| v)? ?2( 0)?( or later)?", "gpl|gnu|gpl2"),
    ("gpl-3.0", "gpl 3 0", "(gnu general public license|gnu gpl|gpl)( version| v)? ?3( 0)?( or later)?", "gpl|gnu|gpl3"),
    ("isc", "isc", "isc license", "isc license"),
    ("lgpl-2.1", "lgpl 2 1", "(gnu )?lesser general public license( version| v)? ?2 1", "lesser general public"),
    ("lgpl-3.0", "lgpl 3 0", "(gnu )?lesser general public license( version| v)? ?3( 0)?", "lesser general public"),
    ("lgpl", "lgpl", "(gnu )?(lesser|library) general public license", "general public license"),
    ("lppl-1.3c", "lppl 1 3c", "latex project public license", "latex project"),
    ("mit", "mit", "(the )?(mit|expat) license", "license"),
    ("mit-0", "mit 0", "mit no attribution( license)?", "attribution mit"),
    ("mpl-1.1", "mpl 1 1", "mozilla public license( version| v)? ?1 1", "mozilla public"),
    ("mpl-2.0", "mpl 2 0", "mozilla public license( version| v)? ?2( 0)?", "mozilla public"),
    ("ms-pl", "ms pl", "microsoft public license", "microsoft public license"),
    ("ms-rl", "ms rl", "microsoft reciprocal license", "microsoft reciprocal"),
    ("mulanpsl-2.0", "mulanpsl 2 0", "mulan permissive software license", "mulan"),
    ("ncsa", "ncsa", "university of illinois ncsa open source license", "ncsa"),
    ("odbl-1.0", "odbl 1 0", "open (data commons open )?database license", "open database license"),
    ("ofl-1.1", "ofl 1 1", "(sil )?open font license", "open font"),
    ("osl-3.0", "osl 3 0", "open software license( version| v)? ?3( 0)?", "open software"),
    ("openssl", "openssl", "openssl license", "openssl license"),
    ("php-3.01", "php 3 01", "php license", "php license"),
    ("postgresql", "postgresql", "postgresql license", "postgresql license"),
    ("psf-2.0", "psf 2 0", "python software foundation license", "python foundation"),
    ("sspl-1.0", "sspl 1 0", "server side public license", "server side public"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("upl-1.0", "upl 1 0", "universal permissive license", "universal permissive"),
    ("vim", "vim", "vim license", "vim license"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public license", "fuck public license"),
    ("zlib", "zlib", "zlib( libpng)? license", "zlib license"),
    ("zpl-2.1", "zpl 2 1", "zope public license", "zope"),
]

#: How a licence is referred to: pattern around its name or identifier, keywords, priority, certainty.
FORMS = [
    ("{name}", "", 1, 0.5),
    ("(licen[cs]ed|released|distributed|published|available|provided) under (the )?(terms of )?(the )?{name}", "under", 2, 0.8),
    ("(subject to|governed by|accordance with) (the )?(terms of )?(the )?{name}", "", 2, 0.8),
    ("licen[cs]e {id}", "", 2, 0.7),
    ("spdx license identifier {id}( only| or later)?", "spdx identifier", 3, 1.0),
]

#: Sentences that grant or deny rights without naming a licence: label, pattern, keywords.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission hereby granted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission distribute software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution binary"),
    ("public-domain", "(dedicated to|released into|placed in|is in) the public domain", "public domain"),
    ("proprietary", "all rights reserved", "rights reserved"),
    ("proprietary", "may not be (copied|reproduced|redistributed) without (prior |written |express )*permission", "without permission"),
]

#: Everything between words becomes a space; letters lose their case.
TO_WORDS = bytes((c | 32 if chr(c).isalpha() else c if chr(c).isdigit() else 32) if c < 128 else c for c in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    keywords: tuple[frozenset[bytes], ...]
    priority: int
    certainty: float


def _rule(label: str, pattern: str, keywords: str, priority: int, certainty: float) -> Rule:
    return Rule(label, re.compile(f" {pattern}(?= )".encode()),
                tuple(frozenset(k.split(b"|")) for k in keywords.encode().split()), priority, certainty)


def rules() -> list[Rule]:
    """All signature rules: every form of reference to every licence, then whole sentences."""
    named = [_rule(label, form.format(name=f"(?:{name})", id=ident),
                   f"{keywords} {words if '{name}' in form else ident}", priority, certainty)
             for form, keywords, priority, certainty in FORMS for label, ident, name, words in LICENCES]
    return named + [_rule(label, pattern, words, 2, 0.9) for label, pattern, words in SENTENCES]


def _numbers(text: bytes, matches: Iterable[re.Match]) -> list[tuple[int, int]]:
    """(first word, end word) of each match; the text has a space before every word."""
    spans = [m.span() for m in matches]
    if not spans:
        return []
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return list(map(tuple, np.searchsorted(spaces, spans).tolist()))


def detections(words: list[bytes], all_rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """(first word, end word, rule) of every detection that no stronger one contains.

    A detection is stronger by its priority, then by its length, then by its rule's place.
    """
    present = set(words)
    text = b" " + b" ".join(words) + b" "
    matches = [(m, rule) for rule in all_rules if not any(present.isdisjoint(k) for k in rule.keywords)
               for m in rule.pattern.finditer(text)]
    found = [(*span, rule) for span, (_, rule) in zip(_numbers(text, [m for m, _ in matches]), matches)]
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    kept = []
    for priority in sorted({d[2].priority for d in found}, reverse=True):
        reached = -1  # the furthest end so far of a detection at least as strong that starts no later
        for one in found:
            if one[2].priority >= priority:
                if one[2].priority == priority and one[1] > reached:
                    kept.append(one)
                reached = max(reached, one[1])
    return kept


def scan_licenses(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per row of ``docs``: key, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Base phrases are found at every place, even inside other detections; first_word and
    last_word are the first and last of their starts, counting words from 0, or null.
    Labels are distinct, sorted and comma-joined; score is the surest detection's
    certainty.  A null text has no words.
    """
    ship_package(docs.sparkSession)
    spans = ("key {}, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_rules = rules()
        any_keyword = frozenset().union(*(k for r in all_rules for k in r.keywords))
        base = [(re.compile(f" {phrase}(?= )".encode()), label) for phrase, label in BASE.items()]
        for b in batches:
            out = []
            for t in b.column(1).to_pylist():
                words = (t or "").encode().translate(TO_WORDS).split()
                starts, base_labels, labels, score = [], set(), set(), 0.0
                if not any_keyword.isdisjoint(words):
                    joined = b" " + b" ".join(words) + b" "
                    for pattern, label in base:
                        places = [first for first, _ in _numbers(joined, pattern.finditer(joined))]
                        starts += places
                        base_labels |= {label} if places else set()
                    found = detections(words, all_rules)
                    labels = base_labels | {d[2].label for d in found}
                    score = max([0.5 * bool(starts), *(d[2].certainty for d in found)])
                out.append((len(words), len(starts), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted(base_labels)), ",".join(sorted(labels)), score))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*out) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, types)],
                                             ["key", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, spans.format(rows.schema["key"].dataType.simpleString())).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(table(spark, tables_dir, "documents"), "doc_id", "text")
