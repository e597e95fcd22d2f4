"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that overlap enough differ in few n-grams, so among the first few
elements of each, in one global order, at least one is shared (prefix filter).
What counts as an element depends on how frequent an n-gram can be:

* One that holds a rare word is rare itself and is indexed alone.
* The others are dealt into classes by hash, and all of a document's n-grams of
  one class are indexed together as one combination. Documents that merely
  share a passage agree on hardly any such combination, however many they are.

A differing n-gram changes one element at most, so a prefix one longer than the
allowed difference misses no pair. Rare elements come first, then combinations
of many n-grams before those of few. Candidates are verified on the whole sets.

Documents with equal sets are one node from the start. Within an index entry
every node is first compared with one of them only; what this links is merged,
and only nodes that still lie in different components are compared pairwise,
after bounds on size and difference. No list of an entry's members is ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table, stored
from cityscope.operators.components import connected_components

N = 3
PERCENT = 90
RARE = 8  # occurrences in all texts up to which a word is rare
WORD_BUCKETS = 1 << 20
CLASS_STEP = 1.5
FILTER_BITS = 1 << 23
PARITY_WORDS = 4
WIDE_PARITY_WORDS = 32


NARROW = [f"p{i}" for i in range(PARITY_WORDS)]
WIDE = [f"w{i}" for i in range(WIDE_PARITY_WORDS)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words; A to Z are lower-cased, words end at ASCII
    white space only, as bytes.split has it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngrams(words: np.ndarray, n: int = N) -> np.ndarray:
    """Hash of every run of n words; of the whole text if it has fewer."""
    size = min(n, len(words))
    out = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(out)])
    return out


def index_keys(grams: np.ndarray, rare: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of the prefix of a set. Two sets that are similar enough but not
    equal share a key. ``rare`` marks the n-grams to be indexed alone."""
    n = len(grams)
    largest = 100 * n // percent  # size of the largest similar set
    differing = (n + largest) * (100 - percent) // (100 + percent)
    if not differing:  # only an equal set is similar
        return grams[:0]
    single = grams[rare][:differing + 1]
    keys = [mixed(single ^ np.uint64(1))]
    left = differing + 1 - len(single)
    first = int(np.log(n) / np.log(CLASS_STEP))
    last = int(np.log(largest) / np.log(CLASS_STEP))
    for scale in range(first, last + 1) if left else ():
        # The larger set of a pair decides on the classes, more of them than
        # n-grams can differ at this scale.
        classes = int(1.25 * CLASS_STEP ** (scale + 1) * (100 - percent) / percent) + 3
        rest = grams[~rare]
        place = (rest % np.uint64(classes)).astype(np.int64)
        sizes = np.bincount(place, minlength=classes)
        ends = np.cumsum(sizes)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(rest[np.argsort(place, kind="stable")]), dtype=np.uint64)))
        combined = sums[ends] - sums[ends - sizes]
        chosen = np.argsort(-sizes, kind="stable")[:left].astype(np.uint64)
        keys.append(mixed(mixed(combined[chosen.astype(np.int64)] + chosen) + np.uint64(scale + 2)))
    return np.concatenate(keys)


def parity(grams: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """64 bits for each of ``words``, one for each residue, odd or even. Two sets
    differ in at least as many n-grams as these differ in bits."""
    odd = np.bincount((grams >> np.uint64(8)).astype(np.int64) & 64 * words - 1, minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _texts(docs: DataFrame, scan: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            yield from map(scan, batches)

    return docs.mapInPandas(each, schema)


def set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, the size of its set, the set's id (null: empty), and its parity
    in few and in many bits."""

    def scan(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            grams = np.unique(ngrams(word_hashes(text), n))
            rows.append((doc_id, len(grams), set_id(grams) if len(grams) else None, *parity(grams), *parity(grams, WIDE_PARITY_WORDS)))
        # As objects, since a null would turn a column of 64-bit ids into floats.
        return pd.DataFrame(rows, columns=columns, dtype=object)

    columns = ["doc_id", "n_shingles", "set_id", *NARROW, *WIDE]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, " + ", ".join(f"{c} long" for c in columns[3:])
    return _texts(docs.select("doc_id", "text"), scan, schema)


def word_counts(docs: DataFrame) -> np.ndarray:
    """Upper bounds, capped at 255, of how often each word occurs in all texts,
    by hash bucket: one array of fixed size."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WORD_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (word_hashes(text) % np.uint64(WORD_BUCKETS)).astype(np.int64), 1)
        yield pd.DataFrame({"counts": [np.minimum(total, 255).astype(np.uint8).tobytes()]})

    def add(a: bytes, b: bytes) -> bytes:
        both = np.frombuffer(a, np.uint8).astype(np.uint16) + np.frombuffer(b, np.uint8)
        return np.minimum(both, 255).astype(np.uint8).tobytes()

    parts = docs.select("text").mapInPandas(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    return np.frombuffer(parts.treeReduce(add) if parts.getNumPartitions() else bytes(WORD_BUCKETS), np.uint8)


def index_entries(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(key, set_id) of every set that can have a similar one."""
    counts = docs.sparkSession.sparkContext.broadcast(word_counts(docs))

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        with np.errstate(over="ignore"):
            for batch in batches:
                keys, ids = [np.zeros(0, np.uint64)], []
                for text in batch["text"]:
                    words = word_hashes(text)
                    grams, at = np.unique(ngrams(words, n), return_index=True)
                    own = set_id(grams)
                    if own in seen:
                        continue
                    seen.add(own)
                    rare_word = counts.value[(words % np.uint64(WORD_BUCKETS)).astype(np.int64)] <= RARE
                    rare = np.zeros(len(grams), bool)
                    for k in range(min(n, len(words))):
                        rare |= rare_word[at + k]
                    keys.append(index_keys(grams, rare, percent))
                    ids.append(np.full(len(keys[-1]), own, np.int64))
                yield pd.DataFrame({
                    "key": np.concatenate(keys).view(np.int64),
                    "set_id": np.concatenate(ids) if ids else np.zeros(0, np.int64),
                })

    return docs.select("text").mapInPandas(scan, "key long, set_id long")


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def similar_pairs(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b: set ids) whose whole sets are similar.

    ``nodes`` names one document for each set. Only the texts of those in the
    pairs are read into sets and moved: a bit table of fixed size, filled from
    the pairs, tells the tasks which documents can matter."""
    words = (
        pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        .join(nodes, "set_id").select(_place("doc_id").alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .collect()
    )
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words:
        table[word] = bits
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def collect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        with np.errstate(over="ignore"):
            for batch in batches:
                place = batch["place"].to_numpy()
                rows = []
                for text in batch.loc[wanted.value[place >> 6] >> (place & 63) & 1 == 1, "text"]:
                    grams = np.unique(ngrams(word_hashes(text), n))
                    own = set_id(grams)
                    if own not in seen:
                        seen.add(own)
                        rows.append((own, grams.tobytes()))
                yield pd.DataFrame(rows, columns=["id", "grams"])

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[alike, ["a", "b"]]

    sets = docs.select(_place("doc_id").alias("place"), "text").mapInPandas(collect, "id long, grams binary").dropDuplicates(["id"])
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInPandas(compare, "a long, b long")
    )


def _may_be_similar(percent: int, parities: list[str]) -> Column:
    """Whether sizes and parities of the sets l and r allow it."""
    size = F.col("l.n") + F.col("r.n")
    apart = sum((F.bit_count(F.col(f"l.{p}").bitwiseXOR(F.col(f"r.{p}"))) for p in parities), F.lit(0))
    apart = F.greatest(apart, F.abs(F.col("l.n") - F.col("r.n")))
    return apart * (100 + percent) <= size * (100 - percent)


def joined_components(merged: DataFrame, links: DataFrame) -> DataFrame:
    """``merged`` (set_id and root of every set that is not its own root) after
    further ``links``. Only components that these touch are looked at again."""
    roots = links
    for end in ("a", "b"):
        of_end = merged.select(F.col("set_id").alias(end), "root")
        roots = roots.join(of_end, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    above = connected_components(roots)
    raised = merged.join(above.select(F.col("id").alias("root"), F.col("root").alias("top")), "root", "left")
    return raised.select("set_id", F.coalesce("top", "root").alias("root")).unionByName(
        above.select(F.col("id").alias("set_id"), "root")
    )


def similarity_groups(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id,
    text): the size of its set of word n-grams, and the smallest doc_id that
    links lead to, its own included.

    Two documents are linked when the intersection of their sets has at least
    ``percent`` % of the size of the union. A text of fewer than n words has
    one n-gram, the whole; null texts and texts without words have none and no
    links. Repeated rows are linked like copies; other columns are ignored."""
    sets = stored(document_sets(docs, n))
    nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), *[F.first(p).alias(p) for p in NARROW + WIDE]
    )
    # Dealt by key once, for finding the hubs and for meeting them.
    entries = index_entries(docs, n, percent).repartition("key")
    # Each entry picks its hub by a hash of its own, so that the members of many
    # common entries meet many hubs.
    shared = entries.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("key", "set_id"), "set_id"))["set_id"].alias("hub"),
        F.min("set_id").alias("_lo"), F.max("set_id").alias("_hi"),
    ).where("_lo < _hi")
    entries = stored(entries.join(shared.select("key", "hub"), "key"))

    def sized(side: str, name: str) -> DataFrame:
        return nodes.select(F.col("set_id").alias(name), "n", *NARROW).alias(side)

    spokes = stored(
        entries.where("set_id <> hub")
        .select(F.least("hub", "set_id").alias("a"), F.greatest("hub", "set_id").alias("b")).distinct()
        .join(sized("l", "a"), "a").join(sized("r", "b"), "b")
        .where(_may_be_similar(percent, NARROW)).select("a", "b")
    )
    links = stored(similar_pairs(docs, nodes, spokes, n, percent))
    merged = connected_components(links).withColumnRenamed("id", "set_id")
    # Entries whose members are not all in one component by now.
    placed = entries.join(merged, "set_id", "left").select("key", "set_id", F.coalesce("root", "set_id").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("_lo"), F.max("root").alias("_hi")).where("_lo < _hi").select("key")
    members = placed.join(split, "key").join(nodes.select("set_id", "n", *WIDE), "set_id").repartition("key")
    rest = (
        members.alias("l").join(members.alias("r"), (
            (F.col("l.key") == F.col("r.key")) & (F.col("l.set_id") < F.col("r.set_id"))
            & (F.col("l.root") != F.col("r.root")) & _may_be_similar(percent, WIDE)
        ))
        .select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b")).distinct()
        .join(spokes, ["a", "b"], "left_anti")
    )
    merged = joined_components(merged, similar_pairs(docs, nodes, stored(rest), n, percent))
    grouped = stored(
        sets.select("doc_id", "n_shingles", "set_id").join(merged, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest.where("root IS NOT NULL"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies: of every group of linked
    documents the one with the smallest doc_id stays, a null one only if it has
    no other. Texts that share a doc_id are told apart; a row repeated with the
    same doc_id and text stays once."""
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull())
    keyed = docs.select(key.alias("doc_id"), "text")
    groups = similarity_groups(keyed, n, percent).select(F.col("doc_id").alias("_key"), "component_id")
    first = (
        docs.select("doc_id", key.alias("_key")).join(groups, "_key").groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("_key"))
    )
    kept = docs.withColumn("_key", key).join(first.select("_key"), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its 3-gram set and its group of near copies."""
    return similarity_groups(read_table(spark, root, "documents"))
