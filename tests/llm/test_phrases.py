"""Phrase mining against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cityscope.llm import phrases


def brute_force(rows, min_count, longest, covered_percent, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        count = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if p[i:j] != p and 100 * a >= covered_percent * found[p[i:j]]
        }
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def made_texts():
    draw = random.Random(4)
    words = ["the", "en", "de", "New", "york", "city", "Ünï", " x", "a\x1cb", "漢字", "z" * 300]
    for i in range(400):
        marks = [draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"]) for _ in range(60)]
        text = "".join(draw.choice(words) + mark for mark in marks)
        yield text + (" new YORK city hall the the the" if i % 3 else ""), draw.choice(["en", "de", None, "und"])
    yield from [(None, "en"), ("", "fr"), (" \n.,", "fr"), ("one", None)]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = list(made_texts())
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, a int, phrase string")
    for min_count, covered, top, tries in ((5, 100, 2000, 1 << 19), (20, 60, 7, 50)):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", tries)  # a small one makes several tries
        got = phrases.mine_phrases(docs, min_count, 5, covered, top).collect()
        assert {tuple(row) for row in got} == brute_force(rows, min_count, 5, covered, top)


def test_no_phrases_in_empty_tables(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert phrases.mine_phrases(none).count() == 0


def test_trie_finds_exactly_its_phrases():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(700)]  # more than one digit's worth of codes
    own = {("en", " ".join(draw.choices(words[:30] if i % 2 else words, k=draw.randint(1, 4)))) for i in range(3000)}
    own = sorted(own)
    text = " ".join(draw.choices(words[:30], k=5000)).encode().split()
    count = phrases.Trie.load(phrases.Trie(own).saved()).count("en", text, 4)
    want = Counter(" ".join(w.decode() for w in text[i:i + k]) for k in range(1, 5) for i in range(len(text) - k + 1))
    got = np.pad(count[1:], (0, len(own) + 1 - len(count)))
    assert got.tolist() == [want[phrase] for _, phrase in own]


def test_texts_are_read_equally_often_for_any_number_of_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 50)
    monkeypatch.setattr(phrases, "TASK_PHRASES", 100)
    rows, read = list(made_texts()), spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    docs = spark.createDataFrame(rows, "text string, lang string")
    docs = docs.withColumn("text", F.udf(seen, "string").asNondeterministic()("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # some tasks get no sums
    try:
        got = phrases.mine_phrases(docs, 5).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(row) for row in got} == brute_force(rows, 5, 5, 100, 2000)
    assert read.value <= 5 * len(rows)
