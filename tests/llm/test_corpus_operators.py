"""Corpus operators against brute force, round trips and odd rows.

All texts, credentials and personal data here are made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityscope.llm import licenses, mixing, nearest, ngram_join, personal_data, pieces, quality, secrets, sharding, url_filter
from cityscope.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size string, root int, kept string"
CARD, KEY = "4539 1488 0343 6467", "password=9f8a7b6c5d4e3f2a1b"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefghij") * draw.randint(1, 3) + draw.choice("klmnop") for _ in range(words))


def odd_texts():
    base = prose(1, 80)
    near = base.split()
    near[40] = "changed"
    return [
        None, "", " \n\t", "one", "two words", base, base, " ".join(near), base.upper(), prose(2, 3000),
        f"{base}\n{base}\n\n{base}", "### " * 40, "mail a.b@c.example.org " + CARD + " " + KEY, "x" * 5000, "ünï ▁ 漢字  𝔘 \r\n",
        "Released under the MIT License.", prose(3, 60) + " Licensed under the Apache License, Version 2.0. " + prose(4, 60),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["a", None, "b", "a"][i % 4], "x", 1, "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[5:6], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


@pytest.fixture(scope="module")
def model(spark):
    return secrets.train(secrets.starter_findings(spark, 1400))


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_empty_tables(spark, vocabulary, model):
    none = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        quality.judge_quality(none, labels(spark)), personal_data.personal_spans(none), ngram_join.similarity_groups(none),
        mixing.mix_sources(none), sharding.assign_shards(none), secrets.scan_secrets(none, model),
        pieces.encode_texts(none, vocabulary), licenses.scan_licenses(none), nearest.nearest(vectors, F.lit(True)),
        url_filter.filter_urls(pages, spark.createDataFrame([], "url string, bad boolean")),
    ):
        assert result.count() == 0


def test_text_measures_match_plain_python(docs):
    for row in quality.text_measures(docs.select("doc_id", "text")).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_symbols_and_base_rules_match_plain_python(spark):
    draw = random.Random(7)
    texts = [None, "", "a " * 19, "a " * 20]
    for _ in range(60):  # about 30 % of the words in repeated runs, more or less
        run = [draw.choice(["x#", "*$y", "%&", "<z>|", "plain"]) + str(draw.random()) for _ in range(draw.randint(8, 12))]
        rest = [str(draw.random()) for _ in range(draw.randint(0, 60))]
        texts.append(" ".join(run + rest + run))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality.text_measures(rows).withColumn("base_failed", quality.base_failed()).collect()
    failed = {}
    for row in got:
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        failed[row.doc_id] = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_symbols, row.base_failed) == (sum(map(text.count, "#*$%&|<>")), failed[row.doc_id])
    assert len(got) == len(texts) and 10 < sum(failed.values()) < 55


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(0, 10), (1, 300), (3, 1000), (5, 1000)]
    got = spark.createDataFrame(cases, "k int, n int").select(quality.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), row in zip(cases, got):
        assert row[0] == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k < n * 0.02 else 1)


def test_cutoffs_reject_symbols_and_keep_good_documents(spark):
    good = [(i, prose(i, 40), "en") for i in range(500)]
    bad = [(1000 + i, "### ".join(prose(i, 40).split()), "en") for i in range(50)]
    known = labels(spark, [(i, 1, 0) for i, _, _ in good] + [(i, 0, 0) for i, _, _ in bad])
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(rows, known).collect()} == set(range(500))


def test_personal_data_spans():
    found = personal_data.find_spans(
        f"a@b.co.x_y@z.org 999.1.1.1 10.0.0.1, {CARD} +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32, call 555-010-9999")
    assert [kind for _, _, kind, _ in found] == ["email", "email", "ip", "card", "phone", "iban", "local_phone"]
    assert not personal_data.find_spans("4539 1488 0343 6468 and 1.2.3 and 555-010-9999 " + "a" * 200_000 + "1" * 200_000)


def test_personal_data_with_context_behind_it():
    found = personal_data.find_spans("555-010-9999 (mobile)") + personal_data.find_spans("123-45-6789 is my SSN")
    assert [kind for _, _, kind, _ in found] == ["local_phone", "ssn"]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similarity_groups_match_brute_force(spark, n, percent):
    draw, texts = random.Random(5), []
    for family in range(12):
        base = prose(family, draw.choice([3, 12, 60, 200])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 45))):
                copy[draw.randrange(len(copy))] = "new%d" % draw.randrange(99)
            texts.append(" ".join(copy))
    texts += [None, "", "One two", "one TWO"]
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i in root:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = ngram_join.similarity_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 5 + i % 30), "abcd"[i % 4] if i % 9 else None) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - target) <= 35
        assert target <= 2 * own[0].source_size and all(0 <= r.copies <= 2 for r in own)


def test_mix_takes_documents_as_often_as_their_probability_says(spark):
    texts = {size: prose(size, size) for size in (0, 10, 100, 1000)}
    rows = [(i, texts[(10, 10, 100, 1000, 0)[i % 5]], "big" if i % 4 else "small") for i in range(24000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=5)
    found = {
        (r.source, r["size"]): r for r in mixed.groupBy("source", "size").agg(
            F.count("*").alias("n"), F.avg("copies").alias("copies"), F.min("expected").alias("expected"),
            F.max("expected").alias("most"), F.first("target").alias("target")).collect()
    }
    for source in ("big", "small"):
        own = {size: r for (name, size), r in found.items() if name == source}
        assert sum(r.n * size * r.expected for size, r in own.items()) == pytest.approx(own[0].target)
        for size, r in own.items():
            p = r.expected % 1
            assert r.expected == r.most and abs(r.copies - r.expected) <= 5 * (p * (1 - p) / r.n) ** 0.5 + 0.01, (source, size)
        if own[10].expected % 1:
            assert own[10].expected + 0.1 < own[100].expected < own[1000].expected - 0.1


def checksum_holds(number):
    """Luhn's rule: doubled every second digit from the right, digits add up to tens."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_spans_match_plain_search(spark):
    draw = random.Random(13)
    made_up = ["4539 1488 0343 6467", "4539-1488-0343-6468", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "a.b@c-d.example.org", "x@y",
               "@", "+49 (30) 1234-5678", "+1.2", "+123456789012345678", "é", "\U0001f600", " ", "  ", ", ", "\n", "7", "0", ".", "-", "+", "mail"]
    texts = ["".join(draw.choices(made_up, k=draw.randint(0, 14))) for _ in range(400)]
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span, number: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda span, number: max(map(int, span.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda span, number: 12 <= len(number) <= 19 and checksum_holds(number)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda span, number: 9 <= len(number) <= 15),
    ]
    got = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    found = collections.Counter()
    for row in got:
        want = {
            (kind, m.start(), m.end()) for kind, pattern, holds in rules for m in re.finditer(pattern, texts[row.doc_id])
            if holds(m[0], re.sub("[^0-9]", "", m[0]))
        }
        found.update(kind for kind, _, _ in want)
        assert {(s.kind, s.start, s.end) for s in row.spans if s.kind in personal_data.BASE} == want, texts[row.doc_id]
    assert min(found[kind] for kind, _, _ in rules) > 20


def test_later_links_join_components(spark):
    pairs = [(9, 8), (8, 7), (5, 4), (3, 2)]
    merged = connected_components(spark.createDataFrame(pairs, "a long, b long")).withColumnRenamed("id", "set_id")
    later = spark.createDataFrame([(9, 5), (4, 8), (4, 1), (6, 10)], "a long, b long")
    got = ngram_join.joined_components(merged, later).collect()
    assert sorted(map(tuple, got)) == [(3, 2), (4, 1), (5, 1), (7, 1), (8, 1), (9, 1), (10, 6)]
    unchanged = ngram_join.joined_components(merged, later.limit(0)).collect()
    assert sorted(map(tuple, unchanged)) == [(3, 2), (5, 4), (8, 7), (9, 7)]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(i % 700, 5 + i % 50) for i in range(1500)] + [None, "", "é\U0001f600", None]
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 6).collect()
    loads, places, slots = collections.Counter(), collections.defaultdict(set), collections.defaultdict(list)
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        loads[r.shard] += r.size
        places[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert max(loads.values()) < 1.02 * min(loads.values()) and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_forest_on_held_out_findings(spark, model):
    rows = secrets.starter_findings(spark, 9000).orderBy(F.desc("value")).limit(600)
    scored = model.transform(secrets._vectors(rows))
    assert scored.where(F.col("prediction") == F.col("secret")).count() > 580


def test_secrets_are_masked_and_all_rows_stay(docs, model):
    masked = secrets.mask_secrets(docs, model)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    changed = {r.text for r in masked.collect()} - {r.text for r in docs.collect()}
    assert changed == {"mail a.b@c.example.org " + CARD + " password=" + secrets.MASK}


def test_urls_by_rule_and_reputation(spark):
    urls = ["HTTP://A.org/x", "https://m.example.org/es/1?q", "http://bad.test/1#a", "http://few.test/1", "no url", None, "http://x.com"]
    outcomes = [("http://bad.test/9", True)] * 60 + [("http://few.test/1", True)] + [("http://good.test/", False)] * 300
    got = url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame(outcomes, "url string, bad boolean")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("m.example.org", "/es/1", "example.org/es/", "block"),
        2: ("bad.test", "/1", None, "block"), 3: ("few.test", "/1", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.com", "", None, "allow")}


def test_url_parts_and_rules_match_plain_python(spark):
    draw = random.Random(11)
    hosts = ["org", "example.org", "www.Example.ORG", "notexample.org", "a.com", "com", "com.net", "x.test", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/a", "/de/b", "/DE/b", "/es/://b.com/fr/"]
    urls = [
        draw.choice(["http", "HTTPS", ""]) + draw.choice(["://", "://", "://", ":/"]) + draw.choice(hosts)
        + draw.choice(paths) + draw.choice(["", "?q=/de/", "#/es/", "?a#b"]) for _ in range(400)
    ]
    want = {}
    for number, url in enumerate(urls):
        _, mark, rest = url.partition("://")
        rest = re.split(r"[?#]", rest)[0] if mark else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [
            (len(h + p), h + p, verdict) for verdict, h, p in url_filter.RULES
            if (host == h or host.endswith(f".{h}")) and path.startswith(p)
        ]
        want[number] = (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    got = url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame([], "url string, bad boolean")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == want


def test_encoding_round_trip_and_best_score(docs, vocabulary):
    assert {r.restored for r in pieces.encode_texts(docs, vocabulary).collect()} == {True}
    encoder = pieces.Encoder(vocabulary)
    score = {p.replace(pieces.SPACE, " "): s for p, s in zip(vocabulary.pieces, vocabulary.scores) if isinstance(p, str) and p}
    for text in ("Hello, world. It works", "unbelievably (good)\nthing"):
        whole = f" {text}"
        best = [0.0]  # plain dynamic programming over the whole text
        for end in range(1, len(whole) + 1):
            best.append(max((best[i] + score[whole[i:end]] for i in range(end) if whole[i:end] in score), default=best[-1] + encoder.unknown))
        ids = encoder.encode(text)
        assert sum(vocabulary.scores[i] if isinstance(vocabulary.pieces[i], str) else encoder.unknown for i in ids) == pytest.approx(best[-1])


def test_nearest_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-3, 3, (400, 6)) / 4)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0])]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 5)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:400]}
    want = {(q, rank, i, -s) for q in range(0, 400, 100)
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_licenses_found_at_their_place(docs):
    found = {(r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(15, "MIT notice", 0), (16, "Apache-2.0 notice", 60)}


def test_licenses_found_at_any_offset_and_in_short_texts():
    notice = licenses.TEMPLATES["GPL-3.0 notice"]
    with np.errstate(over="ignore"):
        index = licenses.TemplateIndex(licenses.TEMPLATES)
        for before in range(300):
            text = f"{prose(before, before)} {notice}"
            assert index.find(text) == [("GPL-3.0 notice", 1.0, before, 12)]
        assert index.find(notice.rsplit(" ", 1)[0]) == [("GPL-3.0 notice", 7 / 8, 0, 11)]
        assert index.find(notice.rsplit(" ", 2)[0]) == []


def test_assigned_secrets_of_any_length_and_characters(spark, model):
    # Passwords made up for the test.
    texts = {
        "log in with password=Rabbit!7 now": "Rabbit!7",
        "the db_password: rainbow@bridge": "rainbow@bridge",
        '{"user":"ann","secret":"my blue  garden"}': "my blue  garden",
        "token = 'q8$Zr%1x'": "q8$Zr%1x",
        "passwd=kitchen": "kitchen",
        "password=ab12cd34!ef56ab78@cd90ef12": "ab12cd34!ef56ab78@cd90ef12",
    }
    harmless = ["key: value", "password=${DB_PASSWORD}", "token = None", "the key = index of a kitchen"]
    docs = spark.createDataFrame(list(enumerate([*texts, *harmless])), "doc_id long, text string")
    found = {(r.doc_id, r.secret) for r in secrets.scan_secrets(docs, model).collect()}
    assert found == set(enumerate(texts.values()))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, model).collect()}
    assert masked == dict(enumerate([*[t.replace(s, secrets.MASK) for t, s in texts.items()], *harmless]))


def test_rows_without_or_with_shared_ids(spark, model):
    text = prose(8, 60)
    rows = [(None, text), (4, text), (4, prose(9, 60)), (5, prose(9, 60)), (None, prose(10, 60)), (None, prose(10, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in ngram_join.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[1], rows[2], rows[4]], key=str)
    one = spark.createDataFrame([(None, "password=Rabbit!7 ok")], "doc_id long, text string")  # made up
    assert secrets.mask_secrets(one, model).first().text == f"password={secrets.MASK} ok"


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(1, [0.5, 0.0])] * 4 + [(2, [0.25, 0.0])]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 2)
    assert [tuple(r)[:3] for r in got.orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]


def test_reputation_of_billions_of_pages(spark):
    counts = spark.createDataFrame([(4_000_000_000, 1_000_000), (4_000_000_000, 3_900_000_000)], "n long, bad long")
    assert url_filter.prior_strength(counts).first().strength > 0
