"""Score texts with a word-pair model held in a log-frequency Bloom filter.

The filter (Talbot and Osborne 2007) stores the logarithm of each pair's count in
unary: a pair of level q was added together with 1, 2, ..., q, and probing these in
turn until one is missing reads the level back.  It holds every pair of neighbouring
words, in parts that are each as large as their pairs need.  A small filter is sent to
every worker; of a larger one, each part meets the pairs that are looked up in it.
Statistics of common words are broadcast.  Those of the long tail are joined, once for
each word of a few hundred texts.  Most pairs are of two common words, and travel as
their ranks.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import settled_small, table

#: Words whose statistics are broadcast (2**18 words take 8 MB).
KNOWN_WORDS = 1 << 18
#: Bytes of text for each part of the filter, and the fewest parts.
PART_TEXT = 1 << 18
LEAST_PARTS = 1 << 10
#: Bits for each pair and level in the filter.
ENTRY_BITS = 12
PROBES = 5
#: A filter of at most this many bytes is broadcast.
SENT_BYTES = 1 << 27
#: Exact levels of pairs seen more than this often, and once in so many bytes of text, are broadcast as well.
OFTEN = 1_000
OFTEN_TEXT = 1 << 22
#: The end of a text counts as a word; no other word is empty.
END = b""
CACHED_WORDS = 250_000
#: Pairs that a task counts before it passes them on.
HELD_PAIRS = 1 << 21


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class Numbers(dict):
    """Numbers words: a known word's rank from 0, or -1, -2, ... for others, listed in ``rare``."""

    def __init__(self, ranks: dict[int, int]) -> None:
        self.ranks, self.rare = ranks, []

    def __missing__(self, word: bytes) -> int:
        code = word_hash(word)
        number = self.ranks.get(code)
        if number is None:
            self.rare.append(code)
            number = -len(self.rare)
        self[word] = number
        return number

    def texts(self, batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, numbers of all words, words per text) for a few texts at a time."""
        for at in range(0, batch.num_rows, 512):
            if len(self) > CACHED_WORDS:
                self.clear()
                self.rare.clear()
            words, sizes = [], []
            for t in batch.column(column).slice(at, 512).to_pylist():
                own = (t or "").encode().lower().split()
                words += own
                words.append(END)
                sizes.append(len(own) + 1)
            yield at, np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.array(sizes)


def _previous(words: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The word before each word; texts start after an end."""
    before = np.r_[end, words[:-1]] if len(words) else words
    before[np.cumsum(sizes) - sizes] = end
    return before


def pair_hash(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.view(np.uint64)).view(np.int64)


def part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The pairs' parts of the filter, which rise with the unsigned hash."""
    return ((pairs.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


class PairFilter:
    """A Bloom filter over (pair, level), from the words of each of its parts."""

    def __init__(self, parts: list[np.ndarray]) -> None:
        self.words = np.concatenate(parts)
        self.sizes = np.array([len(p) for p in parts], np.uint64)
        self.starts = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes

    @classmethod
    def of(cls, pairs: np.ndarray, levels: np.ndarray) -> PairFilter:
        """A filter of one part that holds these pairs."""
        made = cls([np.zeros(int(levels.sum()) * ENTRY_BITS // 64 + 1, np.uint64)])
        for level in range(1, int(levels.max(initial=0)) + 1):
            for word, bit in made._places(pairs[levels >= level], level):
                np.bitwise_or.at(made.words, word, bit)
        return made

    def _places(self, pairs: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        part = part_of(pairs, len(self.sizes))
        start, size = self.starts[part], self.sizes[part]
        x = pairs.view(np.uint64) + np.uint64(level * 0xD1B54A32D192ED03 % 2**64)
        for _ in range(PROBES):
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            yield start + ((x >> np.uint64(32)) * size >> np.uint64(32)), np.uint64(1) << (x >> np.uint64(8) & np.uint64(63))

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        found, open_, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 1
        while open_.size:
            present = np.ones(len(open_), bool)
            for word, bit in self._places(pairs[open_], level):
                present &= (self.words[word] & bit) > 0
            open_ = open_[present]
            found[open_] = level
            level += 1
        return found


class SentPairs:
    """Exact levels of the most frequent pairs; for others those in the filter, or -1 if it was too large to send."""

    def __init__(self, pairs: np.ndarray, levels: np.ndarray, others: PairFilter | None) -> None:
        order, self.others = np.argsort(pairs), others
        self.pairs, self.known = np.r_[pairs[order], 0], np.r_[levels[order], -1]

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.pairs[:-1], pairs)
        found = np.where(self.pairs[at] == pairs, self.known[at], -1)
        if self.others is not None:
            found[found < 0] = self.others.levels(pairs[found < 0])
        return found


def level_of(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts)).astype(np.int64) + 1


def count_at(levels: np.ndarray) -> np.ndarray:
    """A count typical of the level: 0, 1, then the middle of 2-3, 4-7, ...; -1 stays."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1) - 0.5, levels)


def _runs(parts: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal numbers."""
    cuts = (np.flatnonzero(np.diff(parts)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(parts)]) if len(parts) else iter(())


#: What is learnt: rows for parts of the filter, for words before others, and for frequent pairs.
LEARNT = {"part": pa.int64(), "bits": pa.binary(), "word": pa.int64(), "n": pa.int64(), "followed": pa.float64(),
          "variety": pa.int64(), "pair": pa.int64(), "level": pa.int64()}


def _learnt(**columns: np.ndarray | list) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in LEARNT.items()], list(LEARNT))


def common_words(texts: DataFrame, most: int) -> np.ndarray:
    """Hashes of up to ``most`` words that are frequent in many texts, the commonest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def repeated() -> pa.RecordBatch:
            found = [(word_hash(w), n) for w, n in seen.most_common(most) if n > 1]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(found, np.int64).reshape(-1, 2).T.copy()], ["word", "n"])

        for b in batches:
            for text in b.column(0):
                seen.update((text.as_py() or "").encode().lower().split())
                seen[END] += 1
                if len(seen) > CACHED_WORDS:
                    yield repeated()
                    seen.clear()
        yield repeated()

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow().column(0).to_numpy()


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, the lowest bytes first: those above are alike and compress well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: pa.Buffer, width: int) -> np.ndarray:
    low = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((low.shape[1], 8), np.uint8)
    values[:, :width] = low.T
    return values.view("<i8")[:, 0].astype(np.int64)


def learn_pairs(texts: DataFrame, parts: int, often: int, common: np.ndarray) -> DataFrame:
    """Rows as in ``LEARNT`` from every pair of neighbouring words; a word may have several.

    Pairs of ``common`` words are sent to their part by rank, which takes a few bytes.
    """
    size_of = max(len(common), 1)
    width = -(-(size_of * size_of).bit_length() // 8)
    shared = texts.sparkSession.sparkContext.broadcast((common, {w: i for i, w in enumerate(common.tolist())}))
    columns = {"part": pa.int64(), "words": pa.list_(pa.int64()), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
               "ranks": pa.binary(), "ranked": pa.binary()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, lookup = shared.value
        numbers, ranks, others, size = Numbers(lookup), [], [], 0

        def sent(part: np.ndarray, **found: list | pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(found[c], t) if c in found else pa.nulls(len(part), t) for c, t in [*columns.items()][1:])],
                list(columns))

        def counted() -> Iterator[pa.RecordBatch]:
            both, times = np.unique(np.concatenate(ranks), return_counts=True)
            if len(both):
                part = part_of(pair_hash(common[both // size_of], common[both % size_of]), parts)
                order = np.argsort(part, kind="stable")
                both, times, part = both[order], times[order], part[order]
                runs = [*_runs(part)]
                yield sent(part[[a for a, _ in runs]], ranks=[packed(np.diff(both[a:b], prepend=0), width) for a, b in runs],
                           ranked=[packed(times[a:b], 4) for a, b in runs])
            before, pairs = (np.concatenate(x) for x in zip(*others))
            pairs, first, times = np.unique(pairs.view(np.uint64), return_index=True, return_counts=True)
            part = part_of(pairs, parts)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
            offsets = pa.array(np.r_[starts, len(part)].astype(np.int32))
            yield sent(part[starts], **{c: pa.ListArray.from_arrays(offsets, pa.array(x)) for c, x in (
                ("words", before[first]), ("pairs", pairs.view(np.int64)), ("times", times))})

        for b in batches:
            for _, words, sizes in numbers.texts(b, 0):
                before = _previous(words, sizes, numbers[END])
                code = np.r_[common, np.array(numbers.rare[::-1], np.int64)]  # rare words count from the end
                known = (before >= 0) & (words >= 0)
                ranks.append(before[known] * size_of + words[known])
                others.append((code[before[~known]], pair_hash(code[before[~known]], code[words[~known]])))
                size += len(words)
                if size > HELD_PAIRS:
                    yield from counted()
                    ranks, others, size = [], [], 0
        if size:
            yield from counted()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, part, rows, words, size = shared.value[0], None, [], [], 0

        def of_part() -> Iterator[pa.RecordBatch]:
            before, pairs, times = (np.concatenate(x) for x in zip(*rows))
            pairs, first, place = np.unique(pairs, return_index=True, return_inverse=True)
            n = np.bincount(place, times).astype(np.int64)
            level = level_of(n)
            words.append((before[first], n, count_at(level)))
            yield _learnt(part=[part], bits=[PairFilter.of(pairs, level).words.tobytes()])
            if (n > often).any():
                yield _learnt(pair=pairs[n > often], level=level[n > often])

        def of_words() -> pa.RecordBatch:
            before, n, followed = (np.concatenate(x) for x in zip(*words))
            word, place = np.unique(before, return_inverse=True)
            return _learnt(word=word, n=np.bincount(place, n).astype(np.int64), followed=np.bincount(place, followed), variety=np.bincount(place))

        for b in batches:
            for start, end in _runs(b.column("part").to_numpy()):
                number = b.column("part")[start].as_py()
                if rows and part != number:
                    yield from of_part()
                    rows, size = [], size + len(words[-1][0])
                    if size > HELD_PAIRS:
                        yield of_words()
                        words, size = [], 0
                part = number
                own = b.slice(start, end - start)
                rows.append([own.column(c).flatten().to_numpy() for c in ("words", "pairs", "times")])
                ranked = [(np.cumsum(unpacked(x.as_buffer(), width)), unpacked(n.as_buffer(), 4))
                          for x, n in zip(own.column("ranks"), own.column("ranked")) if x.is_valid]
                if ranked:
                    both, times = (np.concatenate(x) for x in zip(*ranked))
                    before = common[both // size_of]
                    rows.append([before, pair_hash(before, common[both % size_of]), times])
        if rows:
            yield from of_part()
            yield of_words()

    dealt = texts.mapInArrow(count, "part long, words array<long>, pairs array<long>, times array<long>, ranks binary, ranked binary")
    return settled_small(dealt.repartition("part").sortWithinPartitions("part"), learn,
                         "part long, bits binary, word long, n long, followed double, variety long, pair long, level long")


def looked_up(asked: DataFrame, filters: DataFrame, parts: int) -> DataFrame:
    """The rows of ``asked`` whose ``pair`` is in the filter, with its ``level``."""
    columns, kinds = asked.columns, ", ".join(f"{c} {t}" for c, t in asked.dtypes)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        for b in batches:
            levels = np.zeros(b.num_rows, np.int64)
            for start, end in _runs(b.column("part").to_numpy()):
                bits = b.column("bits")[start].as_py()
                if bits is not None:  # sorted before all pairs of its part
                    part, held = b.column("part")[start], PairFilter([np.frombuffer(bits, np.uint64)])
                    start += 1
                if start < end and part == b.column("part")[start]:
                    levels[start:end] = held.levels(b.column("pair").slice(start, end - start).to_numpy())
            seen = pa.array(np.flatnonzero(levels))
            yield pa.RecordBatch.from_arrays([*(b.column(c).take(seen) for c in columns), pa.array(levels[levels > 0])],
                                             [*columns, "level"])

    part = F.shiftright(F.shiftrightunsigned("pair", 32) * F.lit(parts).cast("long"), 32)
    both = asked.withColumn("part", part).unionByName(filters, allowMissingColumns=True)
    return (both.repartition("part").sortWithinPartitions("part", F.col("bits").isNull())
            .mapInArrow(look, f"{kinds}, level long"))


def score_texts(docs: DataFrame, key: str, text: str, held_out: str, known_words: int = KNOWN_WORDS,
                sent_bytes: int = SENT_BYTES) -> DataFrame:
    """One row per row of ``docs``: key, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from all rows whose boolean column ``held_out`` is not true and scores every
    row.  Tokens are runs of anything but ASCII white space, A-Z lower-cased, and the end.
    base_score is the log10 probability under add-one word frequencies, score that of
    the pair model; n_known counts tokens seen in training.  A null text is empty.
    ``known_words`` and ``sent_bytes`` bound what is broadcast and change no score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col(text).alias("text"))

    training = rows.where("NOT held_out").select("text")
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_TEXT)
    common = common_words(training, known_words)
    learnt = learn_pairs(training, parts, max(OFTEN, size // OFTEN_TEXT), common)
    # Every word, the end included, comes before another as often as it occurs.
    counts = settled_small(learnt.where("word IS NOT NULL").groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "followed", "variety")]))
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    whole = total + distinct + 1
    # Witten-Bell smoothing: the more kinds of followers, the more weight on word frequencies.
    counts = counts.select("word", "n", F.col("variety").cast("double").alias("variety"),
                           F.log10(F.col("variety") / (F.col("followed") + F.col("variety"))).alias("rest"))
    ranked = spark.createDataFrame(pa.table({"word": common, "rank": np.arange(len(common))}))
    known = counts.join(F.broadcast(ranked), "word").toArrow().sort_by("rank")
    statistics = spark.sparkContext.broadcast(tuple(known.column(c).to_numpy() for c in ("n", "variety", "rest")))
    lookup = spark.sparkContext.broadcast({w: i for i, w in enumerate(common.tolist())})

    filters = learnt.where("bits IS NOT NULL").select("part", "bits")
    sent = (filters.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= sent_bytes
    if sent:
        bits = [np.zeros(1, np.uint64)] * parts
        for b in filters.toArrow().to_batches():
            for part, own in zip(b.column("part").to_pylist(), b.column("bits")):
                bits[part] = np.frombuffer(own.as_buffer(), np.uint64)
        others = PairFilter(bits)
        del bits
    else:
        others = None
    often = learnt.where("pair IS NOT NULL").select("pair", "level").toArrow()
    shared = spark.sparkContext.broadcast((SentPairs(*(c.to_numpy() for c in often.columns), others), common))

    def gains(before: np.ndarray, words: np.ndarray, level: np.ndarray, n: np.ndarray, variety: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """What each word's log-probability gains over its frequency from the word before it."""
        seen = (level > 0) & (variety[before] > 0) & (n[words] > 0)
        likely = np.where(seen, variety[before] * (n[words] + 1.0) / whole, 1.0)
        return rest[before] + np.where(seen, np.log10(1 + count_at(level) / likely), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held, common), (n, variety, rest) = shared.value, statistics.value
        numbers, logs = Numbers(lookup.value), np.r_[np.log10(n + 1.0), 0]
        for b in batches:
            for at, words, sizes in numbers.texts(b, 2):
                before, text = _previous(words, sizes, numbers[END]), np.repeat(np.arange(len(sizes)), sizes)
                # Words that are not known have negative numbers and count from the end.
                code = np.r_[common, np.array(numbers.rare[::-1], np.int64)]
                pair, place = np.unique(pair_hash(code[before], code[words]), return_inverse=True)
                found = held.levels(pair)
                asked = np.flatnonzero(found < 0)
                found[asked] = -1 - np.arange(len(asked))
                level = found[place]
                # The rest of the work on a word waits until it, the one before and their pair are all known.
                waits = (before < 0) | (words < 0) | (level < 0)
                rare = np.unique(np.r_[words[words < 0], before[before < 0]])
                gain = np.zeros(len(words))
                gain[~waits] = gains(before[~waits], words[~waits], level[~waits], n, variety, rest)
                own = {"key": b.column(0).slice(at, len(sizes)), "held_out": b.column(1).slice(at, len(sizes)), "n_tokens": sizes,
                       "n_seen": np.bincount(text, words >= 0).astype(np.int64),
                       "own": np.bincount(text, logs[np.maximum(words, -1)]), "gain": np.bincount(text, gain),
                       "waiting": np.bincount(text, waits).astype(np.int32), "level": level[waits].astype(np.int32),
                       **{c: np.where(x < 0, -1 - np.searchsorted(rare, x), x).astype(np.int32) for c, x in (("before", before[waits]), ("word", words[waits]))},
                       "rare": code[rare], "asked": pair[asked]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x))
                                                           for x in own.values())], ["texts", *own])

    kind = rows.schema["key"].dataType.simpleString()
    scored = settled_small(rows, score, (
        f"texts long, key array<{kind}>, held_out array<boolean>, n_tokens array<long>, n_seen array<long>, own array<double>, gain array<double>, "
        "waiting array<int>, level array<int>, before array<int>, word array<int>, rare array<long>, asked array<long>"))
    answers = (scored.select("texts", F.posexplode("rare").alias("place", "word")).join(counts, "word")
               .groupBy("texts").agg(F.collect_list(F.struct("place", "n", "variety", "rest")).alias("words")))
    both = scored.drop("rare", "asked").join(answers, "texts", "left")
    if sent:
        both = both.withColumn("pairs", F.lit(None).cast("array<struct<place: int, level: bigint>>"))
    else:
        levels = looked_up(scored.select("texts", F.posexplode("asked").alias("place", "pair")), filters, parts)
        both = both.join(levels.groupBy("texts").agg(F.collect_list(F.struct("place", "level")).alias("pairs")), "texts", "left")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = statistics.value
        for b in batches:
            for i in range(b.num_rows):
                row = {c: b.column(c)[i].values for c in b.schema.names if c != "texts"}
                sizes, level, before, word = (row[c].to_numpy() for c in ("n_tokens", "level", "before", "word"))
                # Rare words count from the end again; those never seen in training keep zeros.
                tail = np.zeros((3, -min(before.min(initial=0), word.min(initial=0))))
                if row["words"] is not None:
                    place, *values = (x.to_numpy() for x in row["words"].flatten())
                    tail[:, -1 - place] = values
                n, variety, rest = (np.r_[x, y] for x, y in zip(known, tail))
                found = np.zeros(1 - level.min(initial=0), np.int64)
                if row["pairs"] is not None:
                    place, levels = (x.to_numpy() for x in row["pairs"].flatten())
                    found[place] = levels
                level = np.where(level < 0, found[np.maximum(-1 - level, 0)], level)
                text = np.repeat(np.arange(len(sizes)), row["waiting"].to_numpy())
                late = np.where(word < 0, n[word], 0) if len(word) else np.zeros(0)
                seen, own, gain = (np.bincount(text, x, len(sizes)) for x in (late > 0, np.log10(late + 1), gains(before, word, level, n, variety, rest)))
                base = row["own"].to_numpy() + own - sizes * np.log10(whole)
                yield pa.RecordBatch.from_arrays(
                    [row["key"], row["held_out"], row["n_tokens"], pa.array(row["n_seen"].to_numpy() + seen.astype(np.int64)),
                     pa.array(np.full(len(sizes), total)), pa.array(base), pa.array(base + row["gain"].to_numpy() + gain)], names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return both.mapInArrow(complete, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of their id, are held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), "doc_id", "text", "held_out")
