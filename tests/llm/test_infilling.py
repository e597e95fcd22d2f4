"""Fill-in-the-middle texts: exact round trips and even draws. Texts are made up."""

import hashlib
from collections import Counter

from cityscope.llm import infilling

TEXTS = [None, "", " ", "word", " two  words \n", "a <S> b c", "ünï 漢字 𝔘  x\x1cy", "tail \n\n", "long " * 40_000]


def test_round_trip_of_every_form(spark):
    rows = [(i, text, "x", f"n{i}") for i, text in enumerate(TEXTS * 12)] + [(None, "no id at all", "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string")
    made = infilling.fill_in_middle(docs)
    back = {(r.doc_id, r.text) for r in infilling.restored(made).collect()}
    assert back == {(doc_id, text or "") for doc_id, text, _, _ in rows}
    forms = Counter()
    for r in made.collect():
        text = (TEXTS * 12)[r.doc_id] or "" if r.doc_id is not None else "no id at all"
        forms[r.form] += 1
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        prefix, rest = text[:r.prefix_chars], text[r.prefix_chars:]
        middle, suffix = rest[:r.middle_chars], rest[r.middle_chars:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 3


def test_units_and_shares():
    assert infilling.transform(1, " a  b\n", 100, 0, 1)[:2] == (3, "psm")
    forms = Counter(infilling.transform(i, "a b c", 50, 80, 42)[1] for i in range(20_000))
    assert abs(forms["plain"] - 10_000) < 300 and abs(forms["spm"] - 8_000) < 300


def test_pieces_share_their_buffer():
    whole = infilling.Piece("abcdef", 0, 6)
    parts = infilling.cut(whole, 2, 2)
    assert [p.text() for p in parts] == ["ab", "", "cdef"] and all(p.buffer is whole.buffer for p in parts)
    assert infilling.digest(parts) == hashlib.sha256(b"abcdef").hexdigest()


def test_empty_table(spark):
    assert infilling.restored(infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
