"""Operators on documents against plain versions of what they compute, on small rows with odd ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from stormline.llm import (decontamination, language, language_model, licenses, mixing, repeated_text,
                           simhash, training_order)
from stormline.session import ensure_checkpoint_dir

from ..conftest import tables

LONG = "one two three four five six seven eight nine ten eleven twelve "
#: Made-up texts: copies, near copies, repeats, null, empty, very short, and not in Latin letters.
TEXTS = [LONG * 30, LONG * 30, LONG * 29 + "thirteen " + LONG, "x" * 900, "ab" * 700, None, "", " \t\n", "word", "Ünï çödé " * 80,
         "see " + LONG + "and more", "Это текст на другом языке", "the quick brown fox jumps over the lazy dog " * 12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "b" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "loose text", None, "a", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string")


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def ascii_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))


def test_simhash_groups_equal_all_pairs(docs):
    prints = {}
    for key, text in pairs(docs):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    for r in simhash.near_duplicates(docs, "doc_id", "text", 4, 4).collect():
        assert r.fingerprint % 2**64 == prints[r.doc_id]
        assert r.component_id == min((k for k in group[r.doc_id] if k is not None), default=None)


@pytest.mark.parametrize("bits", range(8))
def test_close_fingerprints_share_a_list(bits):
    rng = np.random.default_rng(bits)
    sets = simhash.byte_positions(bits)
    for _ in range(300):
        differ = {int(b) // 8 for b in rng.choice(64, bits, replace=False)}
        assert any(differ.isdisjoint(s) for s in sets)


def test_contamination_equals_every_window(spark, docs):
    items = [(1, LONG), (2, "lazy dog"), (3, None), (None, "quick brown"), (1, LONG)]
    found = decontamination.contamination(docs, "doc_id", "text", spark.createDataFrame(items, "k long, t string"), "k", "t")
    windows = {}
    for key, text in items:
        words = ascii_words(text or "")
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(key)
    want = Counter()
    for key, text in pairs(docs):
        words, hit, keys = ascii_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    keys |= windows[tuple(words[i:i + size])]
        want[key, len(words), len(hit), tuple(sorted(str(k) for k in keys if k is not None)), bool(hit)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_keys), r.contaminated) for r in found.collect()) == want


def test_repeats_are_removed_bytewise(docs):
    texts = [t.encode() for _, t in pairs(docs)]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for (key, _), t in zip(pairs(docs), texts):
        gone = [False] * len(t)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        kept = bytes(c for c, g in zip(t, gone) if not g)
        want[key, len(t), sum(gone), sum(g and not b for b, g in zip([False, *gone], gone)), kept] += 1
    cut = repeated_text.without_repeats(docs, "doc_id", "text")
    assert Counter((*tuple(r)[:4], bytes(r.kept)) for r in cut.collect()) == want


def test_mix_meets_its_targets(docs):
    placed, pieces = mixing.mixture(docs, "doc_id", "text", "source", block=7)
    taken = Counter()
    for r in pieces.collect():
        taken[r.copy] += r.n_words
    by_source = {}
    for r in placed.collect():
        assert taken[r.copy] <= 2 * r.size
        by_source.setdefault((r.source_size, r.target), []).append(taken[r.copy])
    for (size, target), words in by_source.items():
        assert sum(words) == round(target) <= 2 * size
    words = sum(len(t.encode().split()) for _, t in pairs(docs))
    assert math.isclose(sum(t for _, t in by_source), 1.5 * words)
    texts = mixing.mixed_texts(docs, "doc_id", "text", "source")
    assert texts.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in texts.collect()) == sum(taken.values())


def test_training_order_round_trip(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    stored, vocabulary = spark.read.parquet(str(tmp_path / "docs")), training_order.default_vocabulary()
    out = training_order.write_training_order(stored, "doc_id", "text", vocabulary, str(tmp_path / "order"), 16, 40).collect()
    assert sorted(r.slot for r in out) == list(range(len(out)))
    with open(vocabulary, "rb") as f:
        encoding = training_order._tokenizer(f.read())
    want = Counter()
    for key, text in pairs(docs):
        ids = [*encoding.encode_ordinary(text), 50256]
        want.update((-1 if key is None else key, tuple(ids[i:i + 16])) for i in range(0, len(ids), 16))
    assert Counter((r.doc_id, tuple(r.tokens)) for r in out) == want


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_a_bijection(size):
    assert sorted(training_order.permute(np.arange(size), size, 3)) == list(range(size))


def test_word_frequencies_and_held_out_gain(spark, docs):
    rows = docs.selectExpr("doc_id", "text", "doc_id % 4 = 2 AS held")
    counts = Counter()
    for r in rows.collect():
        if not r.held:
            counts.update([*(r.text or "").encode().lower().split(), b""])
    total, kinds = sum(counts.values()), len(counts)
    texts = dict(pairs(docs))
    scored = language_model.score_texts(rows, "doc_id", "text", "held").collect()
    for r in scored:
        tokens = [*texts[r.doc_id].encode().lower().split(), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens), abs_tol=1e-9)
    assert sum(r.score - r.base_score for r in scored if r.held_out) > 0


def test_scores_do_not_depend_on_what_is_sent(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "OFTEN", 3)
    rows = docs.selectExpr("doc_id", "text", "doc_id % 4 = 2 AS held")
    sent, joined = ({r.doc_id: r.score for r in language_model.score_texts(rows, "doc_id", "text", "held", sent_bytes=b).collect()}
                    for b in (1 << 27, 0))
    assert sent.keys() == joined.keys() and all(math.isclose(sent[k], joined[k], rel_tol=1e-9) for k in sent)


def test_scoring_keeps_less_than_the_texts(spark):
    """Words outside the broadcast ones must not take many times their own bytes of disk."""
    texts = [" ".join(f"word{(i * 7919 + k * k) % 20011}" for k in range(3000)) for i in range(150)]
    rows = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "k long, t string, h boolean")
    kept = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = sum(f.stat().st_size for f in kept.rglob("part-*"))
    assert language_model.score_texts(rows, "k", "t", "h", known_words=100).count() == len(texts)
    assert 0 < sum(f.stat().st_size for f in kept.rglob("part-*")) - before < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize("bounds", [{}, {"known_words": 40}, {"known_words": 40, "sent_bytes": 0}])
def test_every_word_pair_has_its_own_count(spark, bounds):
    chain = [f"w{i}" for i in range(6000)]
    texts = [" ".join(chain), " ".join(chain[:3000]), "w1 w2 w1 w2 w1", " ".join(chain[4000:4100]), " ".join(chain[4100:4000:-1])]
    rows = spark.createDataFrame([(i, t, i > 2) for i, t in enumerate(texts)] + [(0, texts[0], False)], "k long, t string, h boolean")
    pairs, words, after = Counter(), Counter(), {}
    for t in [*texts[:3], texts[0]]:
        tokens = ["", *t.split(), ""]
        pairs.update(zip(tokens, tokens[1:]))
        words.update(tokens[1:])
    for (a, _), n in pairs.items():
        after.setdefault(a, []).append(typical(n))
    whole = sum(words.values()) + len(words) + 1
    scored = language_model.score_texts(rows, "k", "t", "h", **bounds).collect()
    for r in scored:
        tokens, want = ["", *texts[r.k].split(), ""], 0.0
        for a, b in zip(tokens, tokens[1:]):
            kinds = len(after[a])
            want += math.log10((typical(pairs[a, b]) + kinds * (words[b] + 1) / whole) / (sum(after[a]) + kinds))
        # The filter rarely reads a pair as one level more frequent than it is.
        assert math.isclose(r.score, want, rel_tol=0.03 if r.k < 4 else 0.05)


def typical(count):
    """The middle of the counts with as many binary digits."""
    return 1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count > 1 else count


def _stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_rare_languages_pass_the_language_stage(spark, tmp_path):
    texts = {"it": "la casa e il giardino con i quali vivevano ancora insieme", "en": "the house and the garden with which they were living there",
             "pl": "dom i ogród w którym wtedy jeszcze razem mieszkali", "ru": "дом и сад где они тогда ещё жили вместе"}
    rows = [(i, t, k, "a", "own") for i, k in enumerate(["en"] * 300 + ["it", "pl", "ru"] * 4) for t in [texts[k]]]
    odd = [(900, None, "en", "a", None), (901, "", None, None, "own"), (902, "12 34", "en", None, None), (None, texts["en"], "en", None, "own")]
    docs = _stored(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, language string"), tmp_path / "docs")
    model = language.text_model(docs, "doc_id", "text", "lang")
    found = {r.doc_id: r.language for r in language.identify(docs, "doc_id", "text", "lang", "source", model).collect()}
    assert all(found[i] == k for i, _, k, *_ in rows)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} | {None}
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_benchmark_and_mixing_stages(spark, tmp_path):
    passage = "one of the questions that a model must not have seen before its test"
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"before {passage} after", "a"), (2, "a clean text", "a"), (3, None, None), (4, "another clean text", "b"), (4, "another clean text", "b")]
    docs = _stored(spark.createDataFrame(rows, "doc_id long, text string, source string"), tmp_path / "docs")
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted((r.doc_id for r in kept.collect())) == [2, 3, 4, 4]
    mixed = corpus_pipeline.mixed_sources(spark, _stored(kept, tmp_path / "kept"), "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {2, 3, 4} and mixed.count() > 0


def test_one_row_of_near_duplicates_stays(spark, tmp_path):
    other = "an entirely different text about ships and the sea " * 5
    rows = [(7, LONG), (7, LONG), (9, LONG), (None, LONG), (None, other), (None, other), (3, "alone in its group")]
    spark.createDataFrame([(*r, "here") for r in rows], "doc_id long, text string, place string").repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.one_of_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(7, LONG, "here"), (None, other, "here"), (3, "alone in its group", "here")])


def test_languages(spark, docs):
    texts = {"en": "the house and the garden with which they were living there",
             "de": "das haus und der garten mit dem sie dort gelebt haben",
             "fr": "la maison et le jardin avec lesquels ils vivaient toujours",
             "es": "la casa y el jardín con los que vivían siempre allí"}
    rows = spark.createDataFrame([(i, t, k, f"www.a{i}.org") for i, (k, t) in enumerate(texts.items())] * 5,
                                 "k long, t string, d string, h string")
    model = language.text_model(rows, "k", "t", "d")
    assert {(r.k, r.language) for r in language.identify(rows, "k", "t", "d", "h", model).collect()} == \
        {(i, k) for i, k in enumerate(texts)}
    found = {r.doc_id: r.language for r in language.identify(docs, "doc_id", "text", "lang", "source", model).collect()}
    assert found[5] is None and found[6] is None and found[11] is None and found[12] == "en"


def test_declared_languages_are_learnt(spark):
    texts = {"it": "la casa e il giardino con i quali vivevano sempre nella città degli uomini",
             "en": "the house and the garden with which they were living there",
             "xx": "zq wv kx jq"}
    rows = spark.createDataFrame([(i, texts[k], "it-IT" if k == "it" else k, f"www.a{i}.org") for i, k in enumerate(
        ["it"] * 60 + ["en"] * 60 + ["xx"] * 3)] + [(200, texts["it"], None, None)], "k long, t string, d string, h string")
    model = language.text_model(rows, "k", "t", "d")
    assert model.languages == ("en", "it", "xx")
    assert language.text_model(rows, "k", "t", "d", least_rows=50).languages == ("en", "it")
    found = {r.k: r.language for r in language.identify(rows, "k", "t", "d", "h", model).collect()}
    assert (found[0], found[60], found[200]) == ("it", "en", "it")


def test_licences():
    def labels(text):
        return {d[2].label for d in licenses.detections(text.encode().translate(licenses.TO_WORDS).split(), licenses.rules())}

    assert labels("Licensed under the GNU General Public License, version 3.") == {"gpl-3.0"}
    assert labels("SPDX-License-Identifier: Apache-2.0") == {"apache-2.0"}
    assert labels("mit der Lizenz") == set()
    assert len(licenses.rules()) > 200


def wordings(pattern):
    """All texts that a pattern of words, groups and optional parts matches; optional parts at most once."""
    ends = [m.start() for m in re.finditer(r"[(|)]", pattern)]
    if not ends:
        parts = re.findall(r"(\[.*?\]|.)(\??)", pattern)
        return ["".join(p) for p in product(*([*c.strip("[]").replace("1-4", "1234")] + [""] * bool(q) for c, q in parts))]
    depth, start, options, done = 0, 0, [], [""]
    for i, c in enumerate(pattern + "|"):
        if c == "(":
            if not depth:
                done = [a + b for a in done for b in wordings(pattern[start:i])]
                start = i + 1
            depth += 1
        elif c == ")":
            depth -= 1
            if not depth:
                optional = pattern[i + 1:i + 2] in ("?", "*")
                inner = wordings(pattern[start:i].removeprefix("?:")) + [""] * optional
                done, start = [a + b for a in done for b in inner], i + 1 + optional
        elif c == "|" and not depth:
            options += [a + b for a in done for b in wordings(pattern[start:i])]
            done, start = [""], i + 1
    return options


def test_every_wording_of_a_licence_has_its_keywords():
    for label, _, name, keywords in licenses.LICENCES:
        rule = licenses._rule(label, f"(?:{name})", keywords, 1, 1.0)
        for text in wordings(name):
            assert rule.pattern.search(f" {text} ".encode()), text
            assert not any(k.isdisjoint(text.encode().split()) for k in rule.keywords), (label, text)
    found = licenses.detections(b"creative commons attribution 4 0 international".split(), licenses.rules())
    assert [d[2].label for d in found] == ["cc-by-4.0"]


def _strongest(words, all_rules):
    """Labelled spans by comparing every detection with every stronger one."""
    text, found = b" " + b" ".join(words) + b" ", []
    for rule in all_rules:
        if all(k & set(words) for k in rule.keywords):
            for m in rule.pattern.finditer(text):
                first = text[:m.start()].count(b" ")
                found.append((first, first + m[0].count(b" "), rule))
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    return {(a, b, r.label) for i, (a, b, r) in enumerate(found) if not any(x <= a and b <= y for x, y, _ in found[:i])}


def test_overlapping_licence_notices():
    draw, all_rules = random.Random(4), licenses.rules()
    pieces = ("licensed under the terms of the|gnu|gnu general public license|version 3|or later|apache license|2 0|mit license|cc by|4 0|"
              "spdx license identifier|bsd|license|the|lesser general public license|all rights reserved|plain words").split("|")
    for n in (1, 5, 30, 200, 2000):
        words = " ".join(draw.choices(pieces, k=n)).encode().split()
        found = licenses.detections(words, all_rules)
        assert {(a, b, r.label) for a, b, r in found} == _strongest(words, all_rules)


def test_licence_phrases_equal_a_word_by_word_search(spark):
    stored = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    rows = {r.doc_id: r for r in licenses.scan_licenses(stored, "doc_id", "text").collect()}
    assert len(rows) == stored.count() and any(r.n_base for r in rows.values())
    for key, text in pairs(stored):
        words = ascii_words(text)
        places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts, r = [i for i, _ in places], rows[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_licence_rows(spark):
    rows = spark.createDataFrame([(1, "A MIT License; the MIT license"), (2, None), (None, "CC BY")], "k long, t string")
    got = {r.k: tuple(r)[1:7] for r in licenses.scan_licenses(rows, "k", "t").collect()}
    assert got == {1: (6, 2, 1, 4, "mit", "mit"), 2: (0, 0, None, None, "", ""), None: (2, 1, 0, 0, "cc-by", "cc-by")}


def test_empty_tables(docs):
    none = docs.where("false")
    assert simhash.near_duplicates(none, "doc_id", "text", 4, 4).count() == 0
    assert repeated_text.without_repeats(none, "doc_id", "text").count() == 0
    assert decontamination.contamination(none, "doc_id", "text", none, "doc_id", "text").count() == 0
    assert [t.count() for t in mixing.mixture(none, "doc_id", "text", "source")] == [0, 0]
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "true AS h"), "doc_id", "text", "h").count() == 0
