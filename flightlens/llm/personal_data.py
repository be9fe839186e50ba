"""Personal data in texts: fixed patterns first, then identifiers that the words around them give away.

The fixed patterns find mail and network addresses, payment cards and phone numbers. All these finds seed a bootstrap:
the word before a find or a number-like token is a pattern, the find or token an instance. Only words that mostly stand
before such instances count: "tel" does, "of" does not, however many numbers follow it. Patterns score by how far
their instances are known personal data, instances by their best pattern, and so on for a few rounds over the whole
corpus. Tokens behind a pattern that ends with high confidence are reported too, under the kind ``id``, but never
what a fixed pattern's check has turned down, such as a card number with a wrong check digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import stored
from flightlens.llm.spans import SPACE, document_key, located

KINDS = ["email", "ip", "card", "phone"]
# Look-behinds and possessive quantifiers find the same matches as the plain patterns, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token with a digit, without a label such as ``id:`` before it, and the groups of digits that follow it after single spaces.
TOKEN = (
    rf"(?<![^{SPACE}:=])[^{SPACE}:=0-9]*+[0-9][^{SPACE}]*+"
    rf"(?:(?<=[0-9)])\x20\(?[0-9][0-9)-]*+(?=[^{SPACE}\p{{L}}\p{{N}}]*+(?:[{SPACE}]|\z)))*+"
)
# Signs before a token's first letter or digit, but not the bracket of an area code.
HEAD = r"\A((?:(?!\([0-9]++\)[\x20-]?[0-9])[^A-Za-z0-9+])*+)"
# The last word that has a letter, without signs around it.
WORD = rf"((?=[^{SPACE}]*\p{{L}})[\p{{L}}\p{{N}}](?:[^{SPACE}]*[\p{{L}}\p{{N}}])?)[^\p{{L}}\p{{N}}]*\z"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_INSTANCES = 5
MIN_LEAD = 0.5  # a pattern stands before a find or number token in at least this share of its occurrences


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _word(before: Column) -> Column:
    return F.lower(F.regexp_extract(before, WORD, 1))


def fixed_matches(text: Column) -> Column:
    """Array of (start, rank, end, value, pattern) of the fixed patterns' matches in order.

    ``rank`` is the kind's place in ``KINDS``, ``pattern`` the word before the match.
    """
    count = lambda x: F.char_length(_digits(x["value"]))
    found = [
        located(text, EMAIL, hint="@"),
        F.filter(located(text, IP, hint="."), lambda x: F.regexp_like(x["value"], F.lit(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"))),
        F.filter(located(F.when(F.regexp_like(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){13}")), text), CARD),
                 lambda x: count(x).between(14, 19) & F.call_function("luhn_check", _digits(x["value"]))),
        F.filter(located(text, PHONE, hint="+"), lambda x: count(x).between(10, 15)),
    ]

    def ranked(hits: Column, rank: int) -> Column:
        return F.transform(hits, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), x["value"].alias("value"), _word(x["before"]).alias("pattern")))

    return F.array_sort(F.concat(*[ranked(hits, rank) for rank, hits in enumerate(found)]))


def number_tokens(text: Column) -> Column:
    """Array of (start, end, value, pattern): tokens with 5 to 13 digits, in one or more groups, and the word before each.

    Longer numbers are cards or nothing, four numbers with dots are a network address or nothing, and a number with a plus
    sign is a phone number or nothing; the fixed patterns judge these.
    """
    judged = F.lit(r"\A[^A-Za-z0-9+]*+(?:\+|[0-9]++(?:\.[0-9]++){3})")
    hits = F.filter(located(text, TOKEN), lambda x: F.char_length(_digits(x["value"])).between(5, 13) & ~F.regexp_like(x["value"], judged))

    def item(x: Column) -> Column:
        head = F.char_length(F.regexp_extract(x["value"], HEAD, 1))
        core = F.regexp_extract(F.substr(x["value"], head + 1), r"(?s)\A(.*[A-Za-z0-9])", 1)
        start = x["start"] + head
        return F.struct(start.alias("start"), (start + F.char_length(core)).alias("end"), core.alias("value"), _word(x["before"]).alias("pattern"))

    return F.transform(hits, item)


def scan(documents: DataFrame) -> DataFrame:
    """``document`` (its key), ``base`` (fixed matches) and ``tokens``: all fixed matches (``known``) and the number tokens that none touches."""
    found = documents.select(document_key().alias("document"), fixed_matches(F.col("text")).alias("fixed"), number_tokens(F.col("text")).alias("numbers"))
    touched = lambda t: F.exists("fixed", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    token = lambda t, known: F.struct(t["start"], t["end"], t["value"], t["pattern"], F.lit(known).alias("known"))
    tokens = F.concat(F.transform("fixed", lambda t: token(t, True)), F.transform(F.filter("numbers", lambda t: ~touched(t)), lambda t: token(t, False)))
    return found.select("document", F.transform("fixed", lambda b: F.struct(b["start"], b["rank"], b["end"])).alias("base"), tokens.alias("tokens"))


def leading_words(tokens: DataFrame, documents: DataFrame, min_lead: float = MIN_LEAD) -> DataFrame:
    """The patterns of ``tokens`` that stand before a token in at least ``min_lead`` of all their occurrences in ``documents``."""
    leads = tokens.where("pattern != ''").groupBy("pattern").agg(F.count("*").alias("leads"))
    written = documents.select(F.explode(F.split(F.lower("text"), f"[{SPACE}]+")).alias("written")).groupBy("written").agg(F.count("*").alias("n"))
    word = F.regexp_extract("written", r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0)
    words = written.select(word.alias("pattern"), "n").groupBy("pattern").agg(F.sum("n").alias("n"))
    # A word joined to its number, as in tel:0123, is not among the words of the text.
    return leads.join(words, "pattern", "left").where(F.col("leads") >= min_lead * F.coalesce("n", F.lit(0))).select("pattern")


def confident_patterns(tokens: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE, min_instances: int = MIN_INSTANCES) -> DataFrame:
    """Patterns that lead to personal data, from (value, pattern, known) rows of the whole corpus.

    Works on distinct pattern-instance pairs, so a pair that occurs in a third of all texts weighs as one row.
    """
    links = tokens.where("pattern != ''").groupBy("pattern", "value").agg(F.max("known").alias("known"))
    scored = links.withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("*").alias("n"))
        good = patterns.where((F.col("n") >= min_instances) & (F.col("confidence") >= min_confidence)).select("pattern", "confidence")
        best = links.join(good, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
        scored = links.join(best, "value", "left").select(
            "pattern", "value", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
    return good


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, ``base`` and ``spans``, arrays of (start, rank, end); rank 4 marks found identifiers.

    A null or empty text has no spans; repeated rows and rows without a doc_id are searched like any other. Other columns
    are ignored.
    """
    scanned = stored(scan(documents), "personal-data")
    tokens = scanned.select("document", F.explode("tokens").alias("t")).select("document", "t.*")
    tokens = tokens.join(stored(leading_words(tokens, documents), "leading-words"), "pattern", "left_semi")
    new = tokens.where("not known").join(confident_patterns(tokens).select("pattern"), "pattern", "left_semi")
    added = new.groupBy("document").agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end")).alias("added"))
    joined = scanned.select("document", "base").join(added, "document", "left")
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return joined.select("document.doc_id", "base", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in [*KINDS, "id"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
