"""Personal data: patterns propose spans, checks confirm them, context scores them.

A pattern proposes a span of one kind. A check drops impossible ones: the Luhn
sum of card numbers, the mod-97 remainder of account numbers, the parts of
network addresses. The rest get a score, the kind's own plus a bonus for a
telling word nearby, and are reported from a threshold on. Kinds with a strict
form pass by themselves; loose ones, such as local phone numbers, need context.

Patterns never try a run of characters twice, so long texts take linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table

THRESHOLD = 0.5
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 48


def digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def luhn(number: str) -> bool:
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(span: str) -> bool:
    number = digits(span) if len(span) < 40 else ""
    return 12 <= len(number) <= 19 and luhn(number)


def is_address(span: str) -> bool:
    parts = [part.lstrip("0") for part in span.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_phone(span: str) -> bool:
    return 9 <= len(digits(span)) <= 15


def is_account(span: str) -> bool:
    """Mod-97 of an international bank account number, country code last."""
    code = span.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def is_ssn(span: str) -> bool:
    area, group, serial = span.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    name: str
    hint: str  # texts without a match of this cheap pattern are skipped
    pattern: str  # a match with group 1 is a span; others only skip characters
    check: Callable[[str], bool]
    score: float
    context: str


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", "@", r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++())?",
         bool, 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++())?",
         is_address, 0.6, "address|server|host|ip"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++()",
         is_card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]()",
         is_phone, 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])()",
         is_account, 0.8, "iban|account|bank|konto"),
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}",
         r"(?<![+0-9] )(?<![+0-9().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])()",
         bool, 0.2, "phone|call|tel|mobile|fax"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])()",
         is_ssn, 0.2, "ssn|social security"),
)
BASE = ("email", "ip", "card", "phone")
_RANK = {kind.name: i for i, kind in enumerate(KINDS)}


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) in order of start, then kind; code points."""
    found = []
    if not re.search("[0-9@]", text):  # every kind has one of them
        return found
    for kind in KINDS:
        if not re.search(kind.hint, text):
            continue
        near = re.compile(rf"(?i)\b(?:{kind.context})")
        for match in re.finditer(kind.pattern, text):
            if match[1] is None or not kind.check(match[0]):
                continue
            start, end = match.span()
            before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
            score = kind.score + CONTEXT_BONUS * bool(near.search(before) or near.search(after))
            if score >= THRESHOLD:
                found.append((start, end, kind.name, min(score, 1.0)))
    return sorted(found, key=lambda s: (s[0], _RANK[s[2]]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (array of kind, start, end, score) of every row of
    ``docs`` (doc_id, text), over the whole text. Null and empty texts have an
    empty array; repeated rows are reported each; other columns are ignored."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [dict(kind=k, start=s, end=e, score=x) for s, e, k, x in find_spans(text or "")]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {doc_id}, spans array<struct<kind:string,start:int,end:int,score:double>>"
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_spans(read_table(spark, root, "documents"))
    counts = {f"n_{kind}": F.size(_of_kinds(kind)).cast("long") for kind in BASE}
    return found.select(
        "doc_id", *[c.alias(name) for name, c in counts.items()],
        F.sha2(_listed(_of_kinds(*BASE)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
