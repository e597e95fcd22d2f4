"""Secret scans: patterns find candidates, a random forest removes false alarms.

A candidate is a run of 16 or more key characters with a digit, or any value
assigned to a telling name such as password or key, whatever its length and
characters. Most are commit hashes, checksums, identifiers, parts of paths or
placeholders. A random forest tells them from secrets by length, changes between kinds of characters, common letter
pairs, words of a dictionary within the candidate, the path around it and the
neighbouring words. It learns from labelled findings; ``starter_findings`` are
made from formats and serve until a team has reviewed findings of its own.

All steps are DataFrame operations; only documents with candidates are split
into words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.llm.tables import WORD, read_table

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
NAMED = r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential)s?[0-9]*[\"']?[ \t]*(?:=>|:=|[=:])[ \t]*"
# A name, then a quoted value or one up to white space, without closing marks.
ASSIGNED = (
    rf"({NAMED})"
    r"""("(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|[^\x20\x09-\x0D]*[^\x20\x09-\x0D,;.)\]}>"'])"""
)
MARK = "\ue000"  # put before assigned values while their words are counted
MASK = "[secret]"
MAX_TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 6

LETTER_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le "
    "ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur"
).split()
DICTIONARY = (
    "the and for with from this that have not you all can was one out our are has new get set "
    "add use test user name file data list page index main build image static asset config "
    "default value type class function return import export module version release update "
    "service server client request response content header table column number string"
).split()
COMMON = (
    "sunshine dragon hunter monkey football letmein welcome summer shadow princess orange coffee "
    "purple tiger freedom whatever master winter flower cookie correct horse battery staple"
).split()
TELLING = r"pass(?:word|wd|phrase)?\b|pwd|secret|token|api[ _-]?key|access[ _-]?key|auth|credential|private|bearer"
HARMLESS = r"commit|sha-?[0-9]|md5|checksum|digest|revision|uuid|guid|etag|build|version|invoice|order|isbn"
REFERENCE = (
    r"(?i)^(?:[$<%{(*]|https?:|(?:null|none|nil|true|false|undefined|empty|required|optional|hidden|x+)$)"
    r"|^[a-z_.]+[(\[]|^[a-z_]+(?:\.[a-z_]+)+$"
)
ISSUED = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk_live_|glpat-)"


def is_suspect() -> Column:
    """Whether the text holds a candidate; false for null."""
    return F.coalesce(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(ASSIGNED), F.lit(False))


def findings(docs: DataFrame) -> DataFrame:
    """doc_id, position (of the word), value, word, near (words around it) and
    lead (name before an assigned value, else empty) of every candidate in
    ``docs`` (doc_id, text). An assigned value may hold others."""
    marked = F.regexp_replace(F.translate("text", MARK, "?"), ASSIGNED, f"$1{MARK}$2")

    def plain(word: Column) -> Column:
        return F.replace(word, F.lit(MARK), F.lit(""))

    def placed(word: Column, i: Column) -> Column:
        return F.struct(
            i.alias("position"), plain(word).alias("word"),
            plain(F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.get("words", i + 1))).alias("near"),
            F.regexp_count(word, F.lit(MARK)).alias("marks"),
        )

    def found(at: Column, value: Column, lead: Column) -> Column:
        return F.struct(at["position"].alias("position"), at["word"].alias("word"), at["near"].alias("near"), value.alias("value"), lead.alias("lead"))

    runs = F.flatten(F.transform(F.filter("placed", lambda p: p["word"].rlike(CANDIDATE)), lambda p: F.transform(
        F.regexp_extract_all(p["word"], F.lit(CANDIDATE), F.lit(0)), lambda value: found(p, value, F.lit(""))
    )))
    # One place for each mark, in the order of the assignments.
    places = F.flatten(F.transform(F.filter("placed", lambda p: p["marks"] > 0), lambda p: F.array_repeat(p, p["marks"])))
    assigned = F.transform(F.arrays_zip(
        places.alias("at"),
        F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1)).alias("lead"),
        F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2)).alias("value"),
    ), lambda a: found(a["at"], a["value"], a["lead"]))
    return (
        docs.where(is_suspect())
        .select("doc_id", "text", F.regexp_extract_all(marked, F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", "text", F.transform("words", placed).alias("placed"))
        .select("doc_id", F.explode(F.concat(runs, assigned)).alias("at"))
        .select("doc_id", "at.*")
        .withColumn("quoted", (F.col("lead") != "") & F.col("value").rlike("[\"']$"))
        .withColumn("lead", F.when(F.col("quoted"), F.concat("lead", F.substring("value", 1, 1))).otherwise(F.col("lead")))
        .withColumn("value", F.when(F.col("quoted"), F.expr("substring(value, 2, length(value) - 2)")).otherwise(F.col("value")))
        .drop("quoted")
        # Runs are candidates by themselves.
        .where((F.col("lead") == "") | ~F.col("value").rlike(f"^{CANDIDATE}$"))
    )


def features() -> dict[str, Column]:
    value, length = F.col("value"), F.length("value")

    def share(pattern: str, of: Column = value) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / length

    around = F.lower(F.concat_ws(" ", "near", F.replace("word", value, F.lit(" "))))
    return {
        "length": F.ln(length),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "symbols": share("[+/_=-]"),
        "punctuation": share(r"[^\p{L}\p{N} +/_=-]"),
        "hexadecimal": value.rlike("^[0-9a-f]+$").cast("double"),
        "transitions": share(
            "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
        ),
        "letter_pairs": share(f"(?=(?:{'|'.join(LETTER_PAIRS)}))", F.lower(value)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / length,
        "issued": value.rlike(ISSUED).cast("double"),
        "path": F.regexp_count("word", F.lit("/")).cast("double"),
        "file": F.col("word").rlike(r"://|\.[a-z]{2,4}\b").cast("double"),
        "assigned": F.col("word").rlike("[=:]").cast("double"),
        "named": around.rlike(NAMED).cast("double"),
        "reference": value.rlike(REFERENCE).cast("double"),
        "telling": around.rlike(TELLING).cast("double"),
        "harmless": around.rlike(HARMLESS).cast("double"),
    }


def _vectors(found: DataFrame) -> DataFrame:
    columns = features()
    return VectorAssembler(inputCols=[f"f_{c}" for c in columns], outputCol="features").transform(
        found.withColumns({f"f_{name}": column for name, column in columns.items()})
    ).drop(*[f"f_{c}" for c in columns])


def starter_findings(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """Findings in usual formats (word, near, value, secret 1 or 0), made from
    hashes of the row number and common words: no real credential is among them."""
    def text(salt: str, length: int) -> Column:
        return F.substring(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256), 1, length)

    def base64(salt: str, length: int) -> Column:
        return F.substring(F.regexp_replace(F.base64(F.unhex(text(salt, 64))), "[+/=]", "x"), 1, length)

    def one_of(salt: int, *choices: str) -> Column:
        return F.get(F.array(*[F.lit(c) for c in choices]), F.pmod(F.hash("id", F.lit(salt)), F.lit(len(choices))))

    def common(salt: int) -> Column:
        return one_of(salt, *COMMON)

    symbol = one_of(2, *"!@#$%&*.?~^")
    usual = one_of(3, *DICTIONARY)
    upper = F.substring(F.translate(F.upper(base64("u", 40)), "0189", "2345"), 1, 16)
    plain = F.get(F.array(*[F.lit(w) for w in ("in the", "see also", "of that", "and with")]), F.pmod(F.hash("id"), F.lit(4)))
    name = F.get(F.array(*[F.lit(w) for w in ("password", "secret", "api_key", "auth_token", "passwd")]), F.pmod(F.hash("id", F.lit(1)), F.lit(5)))
    whole = F.concat(text("a", 8), F.lit("-"), text("b", 4), F.lit("-"), text("c", 4), F.lit("-"), text("d", 12))
    number = F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "4")
    # (label, value, what precedes and follows it in its word, words nearby)
    kinds = [
        (1, F.concat(F.lit("AKIA"), upper), "", "", plain),
        (1, text("p", 18), "{name}=", "", plain),
        (1, text("t", 40), '"', '"', F.lit("token =")),
        (1, base64("k", 40), "{name}=", "", plain),
        (1, F.concat(F.lit("ghp_"), base64("g", 36)), "", "", plain),
        (1, base64("s", 32), "", "", F.concat(name, F.lit(":"))),
        (1, F.concat(F.initcap(common(4)), symbol, F.pmod("id", F.lit(97))), "{name}=", "", plain),
        (1, common(5), "{name}=", "", plain),
        (1, F.concat(common(6), symbol, common(7)), "", "", F.concat(name, F.lit(":"))),
        (1, F.concat_ws(" ", common(8), common(9), common(10)), '{name}="', '"', plain),
        (1, F.translate(text("l", 10), "0123456789", "GhkMprTuvW"), '{name}="', '"', plain),
        (1, F.concat(text("v", 7), symbol, base64("w", 9)), "{name}=", "", plain),
        (1, F.concat(base64("y", 6), symbol, text("z", 3)), "key=", "", plain),
        (0, usual, "key=", "", plain),
        (0, usual, "{name}=", "", plain),
        (0, usual, "", "", F.concat(name, F.lit(":"))),
        (0, common(11), "", "", F.lit("key:")),
        (0, F.concat(F.lit("${"), F.upper(usual), F.lit("}")), "{name}=", "", plain),
        (0, F.concat(one_of(12, "os.environ[", "getenv(", "config.get("), usual), "", ")", F.concat(name, F.lit(" ="))),
        (0, one_of(13, "null", "None", "true", "required", "<hidden>", "xxxx", "****"), "{name}=", "", plain),
        (0, text("h", 40), "", "", F.lit("commit by")),
        (0, text("m", 32), "", "", F.lit("md5 checksum")),
        (0, whole, "", "", plain),
        (0, text("n", 40), "", "", plain),
        (0, F.concat(F.lit("/static/assets/main-"), text("f", 8)), "", ".js", plain),
        (0, F.concat(F.lit("default_config_value_"), F.pmod("id", F.lit(90))), "", "", plain),
        (0, F.concat(F.lit("international-conference-"), F.pmod("id", F.lit(90))), "", "", plain),
        (0, F.substring(number, 1, 16), "", "", plain),
    ]
    made = F.array(*[
        F.struct(
            F.lit(label).alias("secret"), value.alias("value"),
            F.concat(F.replace(F.lit(before), F.lit("{name}"), name), value, F.lit(after)).alias("word"),
            near.alias("near"),
        )
        for label, value, before, after, near in kinds
    ])
    return spark.range(rows).select(F.get(made, F.pmod("id", F.lit(len(kinds))).cast("int")).alias("row")).select("row.*")


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RandomForestClassificationModel:
    """A forest fitted to labelled findings (word, near, value, secret), at most
    ``max_rows`` of them, chosen by hash."""
    sample = labelled.where("secret IS NOT NULL").orderBy(F.xxhash64("value", "word")).limit(max_rows)
    forest = RandomForestClassifier(
        labelCol="secret", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=7
    )
    return forest.fit(_vectors(sample))


def _secrets(docs: DataFrame, model: RandomForestClassificationModel, threshold: float) -> DataFrame:
    scored = model.transform(_vectors(findings(docs)))
    return scored.withColumn("score", F.round(vector_to_array("probability")[1], 4)).where(F.col("score") >= threshold)


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, position (of the word where it starts, from 0), secret and score
    of every candidate in ``docs`` (doc_id, text) that the model takes for a
    secret.

    Null and empty texts have none, repeated rows are reported each, and other
    columns are ignored."""
    return _secrets(docs, model, threshold).select("doc_id", "position", F.col("value").alias("secret"), "score")


def mask_secrets(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret in a text replaced by MASK. All rows stay; only
    the texts that hold candidates are joined with what was found in them.

    Assigned values may be common words, so they are masked after their name only.
    Rows with the same doc_id, and those without one, share what is masked."""
    suspects = docs.where(is_suspect())
    secrets = _secrets(suspects, model, threshold).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct(F.concat("lead", "value").alias("whole"), "lead")).alias("_secrets")
    )
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b["whole"]) - F.length(a["whole"]))
    masked = F.aggregate(
        longest_first, F.col("text"), lambda text, s: F.replace(text, s["whole"], F.concat(s["lead"], F.lit(MASK)))
    )
    return docs.where(~is_suspect()).unionByName(
        suspects.join(secrets, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        .withColumn("text", F.coalesce(masked, "text")).select(*docs.columns)
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every secret found in the documents, by the starter model."""
    return scan_secrets(read_table(spark, root, "documents"), train(starter_findings(spark)))
