"""Find credentials in texts and tell them from hashes, long words and numbers with a random forest.

Candidates are long runs of token characters, and values of any length that follow a secret's name or stand as the
password in a URL. The forest looks at a candidate's length, how often its characters change kind and how many of its
letter pairs are common in words, how much of it dictionary words cover, whether it looks like part of a path, and the
words before it. It decides every candidate. It learns from a few built examples of every kind and, besides, from findings
whose label is beyond doubt (see ``label_clear_cases``) or from labels that the caller has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.spans import document_key, located

RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
SECRET_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth(?!ors?(?![a-z])))"
NAMED = SECRET_WORDS + r"[A-Za-z0-9_-]{0,12}\\?[\"']?\s{0,3}[:=]{1,2}>?\s{0,3}(?:(?:bearer|basic|token)\x20{1,3})?"
QUOTE = r"(?:\\?[\"'])?"
IN_URL = r"://[^\s/:@\"'<>]*+:"
# What ends a value without quotes: the next setting in a list, or closing signs before a space.
STOP = r"[&;,]\s?[A-Za-z_][\w\x20.-]{0,40}[=:]|[.,;:)\]}>]++(?:[\s\"']|\z)"
VALUE = (
    r"(?:\\\"(?=\s*[^\s\"\\])[^\"\\\r\n]++(?=\\\")|\"(?=\s*[^\s\"])(?:[^\"\\\r\n]|\\.)++(?=\")|'(?=\s*[^\s'])(?:[^'\\\r\n]|\\.)++(?=')"
    rf"|[\"']?(?![A-Za-z][A-Za-z0-9+.-]*+://)(?:(?!{STOP})[^\s\"'])++)"
)
LABEL = rf"(?:[A-Za-z0-9+/_-]*?{NAMED}{QUOTE}|{IN_URL})"
CANDIDATE = rf"(?:(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*?(?:{NAMED}){VALUE}|{IN_URL}[^\s/\"'<>]+(?=@)|{RUN})"
ASSIGNED = rf"(?:{NAMED}{QUOTE}|{IN_URL})$"
HARMLESS_WORDS = r"(?i)(?:commit|sha-?\d*|md5|checksum|digest|hash|uuid|etag|revision|isbn|doi|example)\W{0,4}$"
# Common word parts; text made of them is prose or an identifier, not a credential.
DICTIONARY = (
    "the and for with that this from tion ing ment able ness ence ance ious ally ght thr "
    "que les des est ent eau eur los las cion con por para una der die und sch ein ung lich keit "
    "test name file path user data value index list page http www html main code line time"
).split()
# Letter pairs that are common in words of several European languages.
PAIRS = "th he in er an re on at en nd ti es or te ed is it al ar st to nt ng se ha as ou io le ve co me de ri ro ic ne ea ra ce li ch ll be ma si om ur".split()
FEATURES = ["length", "changes", "pairs", "digits", "capitals", "letters", "covered", "slashes", "assigned", "colon", "harmless"]
# Built examples: what stands before a value, and values of which all combinations are secrets or are not. None is real.
ASSIGNMENTS = ['password = "', "passwd = '", "pwd: ", "user_token=", 'my_api_key: "', "secret: ", "auth_token = ", "://user:", "access-key => '", 'bearer_secret": "']
QUOTED = [a for a in ASSIGNMENTS if a[-1] in "\"'="] + ["://tom:"]
EXAMPLES = [
    (ASSIGNMENTS, ["Winter1999?", "letmein7", "zq9", "p.4", "T0psecret", "x1y2z3", "9fK2-pQ7_vB4xZ1mN8cR", "5d41402abc4b2a76b9719d911017c592"], 1.0),
    (QUOTED, ["open the door!", "correct horse", "swordfish", "Qwertz", "a b?"], 1.0),
    (["the secret: ", "Password: ", "a token: ", "auth: "], ["everyone", "required", "nothing", "Somebody", "see", "of", "forgotten", "why"], 0.0),
    (["fixed in commit ", "see sha1 ", "md5: ", "checksum ", "uuid=", "hash "], ["5d41402abc4b2a76b9719d911017c592", "aab3238922bcc25a6f606eb525ffdc56a1b2c3d4", "0cc175b9c0f1b6a831c3"], 0.0),
    (["the ", "of a ", ", ", "at "], ["internationalization", "counterrevolutionaries", "1234567890123456", "98765432109876543210", "path/to/some/file/name", "first-second-third-word", "read_file_from_index"], 0.0),
]
EXAMPLE_WEIGHT = 20.0
LABELLED_ROWS = 4000
REPLACEMENT = "[SECRET]"


def find_candidates(documents: DataFrame) -> DataFrame:
    """(document, start, end, value, before) of every candidate in ``documents`` (doc_id, text).

    ``document`` is the ``document_key``; places are code points. A null or empty text has no candidates.
    """
    found = documents.select(document_key().alias("document"), F.explode(located(F.col("text"), CANDIDATE)).alias("hit"))
    label = F.regexp_extract("hit.value", rf"\A{LABEL}", 0)
    value = F.substr("hit.value", F.char_length(label) + 1)
    before = F.concat("hit.before", F.substring(label, -80, 80))
    places = found.select("document", (F.col("hit.start") + F.char_length(label)).alias("start"), "hit.end", value.alias("value"), before.alias("before"))
    return places.where("value != ''")


def with_features(candidates: DataFrame) -> DataFrame:
    """The candidates with the forest's feature columns."""
    value, before = F.col("value"), F.col("before")
    length = F.char_length(value).cast("double")
    kinds = F.regexp_count(value, F.lit(r"[0-9]+|[a-z]+|[A-Z]+"))
    bare = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")

    def flag(text: Column, pattern: str) -> Column:
        return F.regexp_like(text, F.lit(pattern)).cast("double")

    return candidates.withColumns({
        "pairs": F.regexp_count(F.lower(value), F.lit(f"(?={'|'.join(PAIRS)})")) / length, "letters": flag(value, r"\A\p{L}\p{Ll}*\z"),
        "colon": flag(before, r":\s+$"), "length": length, "changes": kinds / length, "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length, "covered": 1 - F.char_length(bare) / length,
        "slashes": F.regexp_count(value, F.lit("[/_-]")) / length, "assigned": flag(before, ASSIGNED),
        "harmless": flag(before, HARMLESS_WORDS),
    })


def clear_label() -> Column:
    """The certain label of a featured candidate, null if in doubt.

    1: a mixed value assigned to a name such as ``token``. 0: numbers, values named as a hash, and plain words, unless
    they are assigned in quotes or by ``=`` and so may be passwords.
    """
    mixed = (F.col("digits") > 0.05) & (F.col("digits") < 0.95) & (F.col("covered") < 0.3)
    prose = F.regexp_like("before", F.lit(r":\s+$")) & F.regexp_like("value", F.lit(r"\A\p{L}\p{Ll}*\z"))
    return (
        F.when((F.col("assigned") == 1) & mixed, 1.0)
        .when((F.col("harmless") == 1) | (F.col("digits") == 1) | ((F.col("digits") == 0) & ((F.col("assigned") == 0) | prose)), 0.0)
    )


def label_clear_cases(featured: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Distinct featured candidates with a certain ``label``, at most ``rows`` / 2 of each, spread over all texts by hash.

    So neither rare secrets nor one candidate's copies leave the forest without examples. Each secret is there a second
    time, cut to the length of a password, so that the forest does not learn that secrets are long.
    """
    clear = featured.withColumn("label", clear_label()).where("label is not null").dropDuplicates(["value", "before"])
    some = lambda label: clear.where(F.col("label") == label).orderBy(F.xxhash64("value", "before"), "value", "before").limit(rows // 2)
    sample = some(0).unionByName(some(1))
    length = (F.pmod(F.xxhash64("value"), F.lit(9)) + 6).cast("int")
    short = with_features(sample.where("label = 1").withColumn("value", F.substring(F.col("value"), F.lit(1), length)))
    return sample.unionByName(short)


def built_examples(spark: SparkSession) -> DataFrame:
    """The built examples as featured rows with a label, so that the forest knows both kinds whatever the texts hold."""
    rows = [(before, value, label) for befores, values, label in EXAMPLES for before in befores for value in values]
    return with_features(spark.createDataFrame(rows, "before string, value string, label double"))


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the forest on featured rows with a 0/1 ``label`` and on the built examples."""
    known = labelled.select(*FEATURES, "label", F.lit(1.0).alias("weight"))
    built = built_examples(labelled.sparkSession).select(*FEATURES, "label", F.lit(EXAMPLE_WEIGHT).alias("weight"))
    labelled = known.union(built).cache()
    try:
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=20, maxDepth=8, seed=seed)
        return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)
    finally:
        labelled.unpersist()


def find_secrets(candidates: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The candidates with a boolean ``secret``.

    ``labelled`` holds featured findings with a ``label``; by default the clear cases among the candidates teach the forest.
    """
    featured = with_features(candidates)
    model = train(labelled if labelled is not None else label_clear_cases(featured))
    return model.transform(featured).select(*candidates.columns, (F.col("prediction") == 1).alias("secret"))


def secrets_by_document(documents: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_candidates, n_secrets and ``spans``, the secrets' places in order.

    Repeated rows and rows without a doc_id are judged like any other.
    """
    place = F.struct("start", "end")
    per_doc = scored.groupBy("document").agg(
        F.size(F.collect_set(place)).cast("long").alias("n_candidates"),
        F.array_sort(F.collect_set(F.when(F.col("secret"), place))).alias("spans"))
    joined = documents.select("doc_id", document_key().alias("document")).join(per_doc, "document", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
    n_candidates = F.coalesce("n_candidates", F.lit(0).cast("long"))
    return joined.select("doc_id", n_candidates.alias("n_candidates"), F.size(spans).cast("long").alias("n_secrets"), spans.alias("spans"))


def cut_out(text: Column, spans: Column, replacement: str = REPLACEMENT) -> Column:
    """The text with every span, given in order and without overlaps, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(
        spans, start,
        lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["out"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit(replacement)).alias("out")),
        lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact(documents: DataFrame, scored: DataFrame) -> DataFrame:
    """``documents`` with all rows and columns, secrets in ``text`` replaced by a marker; a null text stays null."""
    spans = scored.where("secret").groupBy("document").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = documents.select(document_key().alias("document"), F.struct("*").alias("row")).join(spans, "document", "left")
    whole = F.col("row")["text"]
    text = F.when(F.col("spans").isNull(), whole).otherwise(cut_out(whole, F.col("spans")))
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
