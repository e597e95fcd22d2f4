"""Phrases whose words occur together more often than their parts suggest.

The texts are read several times, each time in tasks that need memory of a fixed
size, however many texts there are:

1. Words and pairs are counted in the buckets of their hashes, then longer runs
   likewise. Buckets that stay below the least count rule out all their runs.
2. Runs are proposed as candidates if their own bucket and every run within them
   passed, since no phrase is more frequent than its parts.
3. Tries of candidates, built in tasks too, go to all tasks. All positions of a text take their next
   step through a trie together, word by word, and the phrases reached are
   counted. Each task sends one sum per phrase.

A trie holds a bounded number of candidates. Large collections have many more, and
a reading for each trie would make the work grow with the square of their size.
If more buckets than that are frequent, one reading replaces the last two steps:
tasks send the phrases that they find together with their counts, and these are
added up. Counts are exact: buckets only decide which phrases are looked at.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.llm.ngram_join import mixed
from cityscope.llm.tables import read_table, stored
from cityscope.operators.ranking import top_n_per_group_exact

MAX_WORDS = 5
MIN_COUNT = 100
COVERED_PERCENT = 100
TOP = 2000
CHUNK_CHARS = 1 << 21
BYTES_PER_BUCKET = 64
SLICE_BITS = 16
MAX_BITS = 26
SLICES = "slice int, used binary, times binary"
TRIE_PHRASES = 1 << 19
TASK_PHRASES = 1 << 20
PART_BITS = 10
DIGIT_BITS = 8

# Marks the end of a piece. The byte occurs in no UTF-8 text.
END = b"\xff"
MARKS = bytes(END[0] if c in b".,;:!?\n\v\f\r" else c for c in range(256))


def tokens(texts: Iterable[str]) -> list[bytes]:
    """Words of all texts in order, with A to Z in lower case, and an end mark
    behind each piece."""
    joined = ("\n".join(texts) + "\n").encode("utf-8", "surrogatepass").lower()
    return joined.translate(MARKS).replace(END, b" " + END + b" ").split()


def chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and tokens of whole texts, a bounded number of characters at a
    time unless one text has more."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            part, size = [], 0
            for text in texts:
                part.append(text)
                size += len(text)
                if size >= CHUNK_CHARS:
                    yield lang, tokens(part)
                    part, size = [], 0
            if part:
                yield lang, tokens(part)


def runs(lang: str, words: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the hash of the run that starts at each token,
    and whether it lies within a piece."""
    # Not a word's hash: a language may be named like one of its words.
    seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"), seed=1)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    is_word = single != np.uint64(xxhash.xxh3_64_intdigest(END))
    hashes, whole = mixed(single ^ np.uint64(seed)), is_word
    for size in range(1, longest + 1):
        yield hashes, whole
        hashes = mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[size:])
        whole = whole[:-1] & is_word[size:]


def sliced(total: np.ndarray) -> pd.DataFrame:
    """The counts above zero, in one row for each stretch of the array."""
    rows = []
    for i, first in enumerate(range(0, len(total), 1 << SLICE_BITS)):
        part = total[first:first + (1 << SLICE_BITS)]
        used = np.flatnonzero(part)
        if len(used):
            rows.append((i, used.astype(np.uint16).tobytes(), part[used].tobytes()))
    return pd.DataFrame(rows, columns=["slice", "used", "times"])


def sums(batches: Iterable[pd.DataFrame], kind: type, most: int) -> dict[int, np.ndarray]:
    """Each stretch added up over all tasks, sums over ``most`` cut to it."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, used, times in zip(batch["slice"], batch["used"], batch["times"]):
            part = total.setdefault(i, np.zeros(1 << SLICE_BITS, kind))
            place = np.frombuffer(used, np.uint16)
            part[place] = np.minimum(part[place] + np.frombuffer(times, kind), most)
    return total


def safe_runs(
    lang: str, words: list[bytes], longest: int, frequent: np.ndarray, bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: hashes and buckets of all runs, and which of
    them may be frequent by the rows of ``frequent``, one for each length known
    so far."""
    safe = None
    for size, (hashes, whole) in enumerate(runs(lang, words, longest)):
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint32)
        safe = whole if safe is None else whole & safe[:-1] & safe[1:]
        if size < len(frequent):
            safe = safe & (frequent[size][bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 == 1)
        yield hashes, bucket, safe


def frequent_buckets(docs: DataFrame, bits: int, min_count: int, longest: int, known: np.ndarray) -> np.ndarray:
    """``known`` with a row for each further length up to ``longest``. A row has
    one bit for each bucket: whether its runs occur often enough together. The
    size of the array depends on ``bits`` only; a task sends no more than it read."""
    full = min(min_count, 127)  # so that two sums fit in a byte
    lengths = longest - len(known)
    slices = 1 << (bits - SLICE_BITS)
    frequent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((lengths, 1 << bits), np.uint8)
        with np.errstate(over="ignore"):
            for lang, words in chunks(batches):
                found = list(safe_runs(lang, words, longest, frequent.value, bits))[-lengths:]
                for row, (_, bucket, safe) in zip(total, found):
                    used, times = np.unique(bucket[safe], return_counts=True)
                    row[used] = np.minimum(row[used] + np.minimum(times, full), full)
        yield sliced(total.ravel())

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sums(batches, np.uint8, full)
        yield pd.DataFrame({"slice": list(total), "bits": [np.packbits(part >= full).tobytes() for part in total.values()]})

    added = np.zeros((lengths * slices, (1 << SLICE_BITS) // 8), np.uint8)
    counted = docs.mapInPandas(count, SLICES).repartition("slice")
    for i, row in counted.mapInPandas(add, "slice int, bits binary").collect():
        added[i] = np.frombuffer(row, np.uint8)
    return np.concatenate((known, added.reshape(lengths, -1)))


def frequent_runs(docs: DataFrame, min_count: int, longest: int) -> np.ndarray:
    """The frequent buckets of all lengths up to ``longest``; more for larger texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_BUCKET).bit_length(), SLICE_BITS), MAX_BITS)
    known = np.zeros((0, (1 << bits) // 8), np.uint8)
    # Single words and pairs first: they leave few longer runs to be counted.
    for reach in sorted({min(2, longest), longest}):
        known = frequent_buckets(docs, bits, min_count, reach, known)
    return known


def bucket_bits(known: np.ndarray) -> int:
    return (8 * known.shape[1]).bit_length() - 1


class Tally:
    """Counts of phrases, which are told apart by their hashes."""

    def __init__(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # by hash
        self.phrases: list[bytes] = []
        self.times = np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, times: np.ndarray, spell: Callable[[np.ndarray], Iterable[bytes]]) -> None:
        """``hashes`` ascend; ``spell`` gives the phrases at some of their places."""
        at = np.searchsorted(self.hashes, hashes)
        old = np.zeros(len(at), bool)
        inside = at < len(self.hashes)
        old[inside] = self.hashes[at[inside]] == hashes[inside]
        self.times[self.ids[at[old]]] += times[old]
        new = np.flatnonzero(~old)
        self.ids = np.insert(self.ids, at[new], len(self.phrases) + np.arange(len(new)))
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.times = np.concatenate((self.times, times[new]))
        self.phrases.extend(spell(new))

    def lists(self) -> Iterator[tuple[int, str, bytes]]:
        """Phrases and counts by the first bits of their hashes."""
        part = (self.hashes >> np.uint64(64 - PART_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for first, ids in zip(starts, np.split(self.ids, starts[1:])):
            if len(ids):
                phrases = b"\n".join(map(self.phrases.__getitem__, ids.tolist()))
                yield int(part[first]), phrases.decode("utf-8", "surrogatepass"), self.times[ids].tobytes()


def listed_counts(docs: DataFrame, known: np.ndarray, min_count: int, longest: int) -> DataFrame:
    """lang, phrase and a, its occurrences within pieces, of all phrases that
    occur ``min_count`` times or more, and for each lang a row with the empty
    phrase and the number of words. The texts are read once."""
    bits = bucket_bits(known)
    frequent = docs.sparkSession.sparkContext.broadcast(known)
    columns = ["part", "lang", "phrases", "times"]

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tallies: dict[str, Tally] = defaultdict(Tally)
        totals: Counter = Counter()

        def sent() -> pd.DataFrame:
            rows = [(part, lang, *rest) for lang, tally in tallies.items() for part, *rest in tally.lists()]
            tallies.clear()
            return pd.DataFrame(rows, columns=columns)

        with np.errstate(over="ignore"):
            for lang, words in chunks(batches):
                totals[lang] += len(words) - words.count(END)
                for size, (hashes, _, safe) in enumerate(safe_runs(lang, words, longest, frequent.value, bits), 1):
                    at = np.flatnonzero(safe)
                    own, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
                    at = at[first]
                    tallies[lang].add(own, times, lambda new: [b" ".join(words[i:i + size]) for i in at[new].tolist()])
                if sum(len(tally.phrases) for tally in tallies.values()) >= TASK_PHRASES:
                    yield sent()
        yield sent()
        rows = [(0, lang, None, np.int64(total).tobytes()) for lang, total in totals.items()]
        yield pd.DataFrame(rows, columns=columns)

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = defaultdict(Counter)
        totals: Counter = Counter()
        for batch in batches:
            for lang, phrases, times in zip(batch["lang"], batch["phrases"], batch["times"]):
                times = np.frombuffer(times, np.int64).tolist()
                if phrases is None:
                    totals[lang] += times[0]
                    continue
                own = found[lang]
                for phrase, n in zip(phrases.split("\n"), times, strict=True):
                    own[phrase] += n
        yield pd.DataFrame([(lang, "", total) for lang, total in totals.items()], columns=["lang", "phrase", "a"])
        for lang, own in found.items():
            often = [(lang, phrase, n) for phrase, n in own.items() if n >= min_count]
            yield pd.DataFrame(often, columns=["lang", "phrase", "a"])

    lists = docs.mapInPandas(count, "part int, lang string, phrases string, times binary").repartition("part")
    return lists.mapInPandas(add, "lang string, phrase string, a long")


def candidates(docs: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """lang and phrase of every run of words that may be frequent, and for each
    lang a row with the empty phrase and the number of words in ``total``."""
    bits = bucket_bits(known)
    frequent = docs.sparkSession.sparkContext.broadcast(known)

    def propose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            for lang, words in chunks(batches):
                found, new = defaultdict(list), [seen]
                for size, (hashes, _, safe) in enumerate(safe_runs(lang, words, longest, frequent.value, bits), 1):
                    at = np.flatnonzero(safe)
                    own, first = np.unique(hashes[at], return_index=True)
                    unseen = ~np.isin(own, seen)
                    new.append(own[unseen])
                    for part, i in zip((new[-1] >> np.uint64(56)).tolist(), at[first[unseen]].tolist()):
                        found[part].append(b" ".join(words[i:i + size]))
                seen = np.concatenate(new)
                lists = [b"\n".join(phrases).decode("utf-8", "surrogatepass") for phrases in found.values()]
                total = len(words) - words.count(END)
                yield pd.DataFrame({
                    "part": [0, *found], "lang": lang, "phrases": [None, *lists], "total": [total, *repeat(0, len(found))],
                })

    def unite(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, set[str]] = defaultdict(set)
        totals: Counter = Counter()
        for batch in batches:
            for lang, phrases, total in zip(batch["lang"], batch["phrases"], batch["total"]):
                totals[lang] += total
                if phrases:
                    found[lang].update(phrases.split("\n"))
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "phrase": ["", *found[lang]], "total": [total, *repeat(0, len(found[lang]))]})

    # Tasks send lists, one for each part of the hashes, rather than a row for each phrase.
    lists = docs.mapInPandas(propose, "part int, lang string, phrases string, total long").repartition("part")
    return lists.mapInPandas(unite, "lang string, phrase string, total long").groupBy("lang", "phrase").agg(
        F.sum("total").alias("total")
    )


class Trie:
    """Double-array trie of phrases.

    The state after a phrase's first word is that word's code. Later words are
    read as digits of their codes: digit d leads from state s to base[s] + d if
    owner[base[s] + d] is s. ``phrase`` is 1 plus the index of the phrase that
    ends in a state, or 0."""

    def __init__(self, phrases: list[tuple[str, str]]) -> None:
        self.codes: dict[str, dict[bytes, int]] = {}
        spelt, n_codes = [], 0
        for lang, phrase in phrases:
            own = self.codes.setdefault(lang, {})
            spelt.append([])
            for word in phrase.encode("utf-8", "surrogatepass").split(b" "):
                if word not in own:
                    n_codes += 1
                    own[word] = n_codes
                spelt[-1].append(own[word])
        self.shifts = range((max(n_codes.bit_length() - 1, 0)) // DIGIT_BITS * DIGIT_BITS, -1, -DIGIT_BITS)
        length = np.array([len(s) for s in spelt], np.int64)
        code = np.zeros((len(spelt), max(length, default=0)), np.int64)
        for row, own in zip(code, spelt):
            row[:len(own)] = own
        self.end = self.floor = n_codes + 1 + (1 << DIGIT_BITS)
        self.base, self.owner, self.phrase = (np.zeros(self.end, np.int32) for _ in range(3))
        state = code[:, 0] if len(spelt) else code
        for size in range(1, code.shape[1] + 1):
            ending = np.flatnonzero(length == size)
            self._grow(self.end + 1)
            self.phrase[state[ending]] = ending + 1
            longer = np.flatnonzero(length > size)
            for shift in self.shifts if len(longer) else ():
                digit = code[longer, size] >> shift & (1 << DIGIT_BITS) - 1
                state[longer] = self._add(state[longer], digit)
        size = self.end + (1 << DIGIT_BITS)  # room for a digit after any base
        self._grow(size)
        self.base, self.owner, self.phrase = (a[:size].copy() for a in (self.base, self.owner, self.phrase))

    def saved(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def load(cls, saved: bytes) -> Trie:
        trie = cls.__new__(cls)
        vars(trie).update(pickle.loads(saved))
        return trie

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = np.zeros(max(size, 2 * len(self.base)) - len(self.base), np.int32)
            self.base, self.owner, self.phrase = (np.concatenate((a, more)) for a in (self.base, self.owner, self.phrase))

    def _add(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """The states that ``digit`` leads to, made where they don't exist."""
        step, back = np.unique(state << DIGIT_BITS | digit, return_inverse=True)
        parent, digit = step >> DIGIT_BITS, step & (1 << DIGIT_BITS) - 1
        starts = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(starts, append=len(parent))
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            own = digit[starts[i]:starts[i] + sizes[i]]
            # The last place tried lies behind all states and is always free.
            tried = np.arange(max(self.floor, self.end - (1 << DIGIT_BITS)), self.end + 1)
            self._grow(self.end + (2 << DIGIT_BITS))
            free = (self.owner[tried[:, None] + own] == 0).all(1)
            base = int(tried[free.argmax()])
            self.base[parent[starts[i]]] = base
            self.owner[base + own] = parent[starts[i]]
            self.end = max(self.end, base + int(own[-1]) + 1)
        alone = starts[sizes == 1]  # these fit into any gap
        self._grow(self.end + len(alone))
        gaps = self.floor + np.flatnonzero(self.owner[self.floor:] == 0)[:len(alone)]
        self.base[parent[alone]] = gaps - digit[alone]
        self.owner[gaps] = parent[alone]
        self.end = max(self.end, int(gaps[-1]) + 1 if len(gaps) else 0)
        return (self.base[parent] + digit)[back]

    def count(self, lang: str, words: list[bytes], longest: int) -> np.ndarray:
        """Occurrences of every phrase among the tokens, at index + 1."""
        codes = self.codes.get(lang, {})
        code = np.fromiter(map(codes.get, words, repeat(0)), np.int64, len(words))
        at = np.flatnonzero(code)
        state = code[at]
        reached = [self.phrase[state]]
        for size in range(1, longest):
            at, state = (a[:np.searchsorted(at, len(code) - size)] for a in (at, state))
            known = code[at + size] > 0
            at, state = at[known], state[known]
            for shift in self.shifts:
                step = self.base[state] + (code[at + size] >> shift & (1 << DIGIT_BITS) - 1)
                known = self.owner[step] == state
                at, state = at[known], step[known]
            reached.append(self.phrase[state])
        return np.bincount(np.concatenate(reached))


def phrase_counts(docs: DataFrame, proposed: DataFrame, longest: int) -> DataFrame:
    """lang, phrase and a, its occurrences within pieces, of all ``proposed``
    phrases (id, lang, phrase)."""
    context = docs.sparkSession.sparkContext
    n_tries = -(-proposed.count() // TRIE_PHRASES)
    number = F.pmod(F.xxhash64("id"), F.lit(n_tries)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        trie = Trie(list(zip(rows["lang"], rows["phrase"])))
        return pd.DataFrame({"trie": [trie.saved()], "ids": [rows["id"].to_numpy(np.int64).tobytes()]})

    tries = proposed.withColumn("number", number).groupBy("number").applyInPandas(build, "trie binary, ids binary")
    counted = []
    for row in stored(tries).toLocalIterator() if n_tries else ():
        trie = context.broadcast((bytes(row["trie"]), bytes(row["ids"])))

        def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, ids = Trie.load(trie.value[0]), np.frombuffer(trie.value[1], np.int64)
            total = np.zeros(len(ids) + 1, np.int64)  # the first for words of no phrase
            for lang, words in chunks(batches):
                found = own.count(lang, words, longest)
                total[:len(found)] += found
            yield sliced(total[1:])

        def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids = np.frombuffer(trie.value[1], np.int64)
            for i, part in sums(batches, np.int64, np.iinfo(np.int64).max).items():
                used = np.flatnonzero(part)
                yield pd.DataFrame({"id": ids[(i << SLICE_BITS) + used], "a": part[used]})

        counted.append(stored(docs.mapInPandas(count, SLICES).repartition("slice").mapInPandas(add, "id long, a long")))
        trie.destroy()
    if not counted:
        return proposed.select("lang", "phrase", F.lit(0).cast("long").alias("a"))
    return proposed.join(reduce(DataFrame.unionByName, counted), "id").select("lang", "phrase", "a")


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS,
    covered_percent: int = COVERED_PERCENT, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each lang in ``docs`` (text, lang): rank, phrase,
    a, l, r, n and score.

    Phrases are runs of 2 to ``longest`` words within a piece, between sentence
    marks or line ends, that occur ``min_count`` times or more (a). Of the ways
    to cut one in two parts with l and r occurrences the worst counts, with the
    score floor(1000 a n / (l r)) for n words of the lang. A phrase goes if a
    longer one around it has ``covered_percent`` % of its occurrences. Ties go
    by a, then by the phrase's bytes.

    A to Z count in lower case. Null texts are empty, and a null lang is
    ``und``. Repeated rows count each; other columns are ignored."""
    docs = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known = frequent_runs(docs, min_count, longest)
    if np.bitwise_count(known).sum() > TRIE_PHRASES:
        listed = stored(listed_counts(docs, known, min_count, longest))
        words = listed.where("phrase = ''").select("lang", F.col("a").alias("n"))
        counts = listed.where("phrase <> ''")
    else:
        proposed = stored(candidates(docs, known, longest).withColumn("id", F.monotonically_increasing_id()))
        words = proposed.where("phrase = ''").select("lang", F.col("total").alias("n"))
        counts = stored(phrase_counts(docs, proposed.where("phrase <> ''"), longest).where(F.col("a") >= min_count))
    spelt = F.split("phrase", " ")
    several = counts.withColumn("words", spelt).where(F.size("words") > 1)
    # A phrase inside a longer one lies in one that is a single word longer and
    # at least as frequent.
    around = (
        several.where(F.size("words") > 2)
        .select("lang", F.col("a").alias("longer"), F.explode(F.array(
            F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("part"))
        .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    )
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cut = several.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
        F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("right"),
    )
    exact = "CAST({} AS DECIMAL(38, 0))".format
    scored = (
        cut.join(part.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
        .join(part.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"])
        .join(words, "lang")
        .withColumn("score", F.expr(f"({exact(1000)} * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("worst"))
        .select("lang", "phrase", "worst.*")
        .join(around, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = top_n_per_group_exact(scored, ["lang"], order, top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_phrases(read_table(spark, root, "documents"))
