"""Finds personal data, and the terms that give it away, and takes both out of texts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  A text without them may still reveal whom they belong to: a word
that the corpus has almost only together with one address says as much as the
address.  The terms of documents with a protected value are therefore measured
by the information they carry about it: how much likelier the value is in
documents with the term than in any document, against what there is to know
about the value.  All words of the texts with a value are measured, however far
from it they stand.  A term above the first threshold is generalised, and one
above the second is removed, in all documents.

Everything is built from column expressions; texts stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.shared import read, saved

KINDS = ("email", "ip", "card", "phone")
#: Possessive and single-character loops keep matching linear, also on very long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?"
         r"(?=\.?+(?:[^A-Za-z0-9.-]|\z)|\.\.)")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What stands between runs of digits with single spaces or hyphens in them.
BETWEEN_NUMBERS = r"[^0-9]{2,}+|[^0-9\x20-]|\A[^0-9]|[^0-9]\z"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SMALL_PARTS = rf"^{_PART}(?:\.{_PART}){{3}}$"

TERM = r"\p{L}{2,}+"
#: Shares of a value's information that a term may carry before it is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95

#: So many characters on either side of a value count as beside it.
BESIDE = 25
#: Rows, of 64 buckets of term hashes each, that may be sent to all workers.
BUCKET_ROWS = 1 << 20

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the check sum of card numbers."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, n - i + 1, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _valid_card(value: Column) -> Column:
    # A card with a separator after each digit has 37 characters; longer runs need no count.
    digits = _digits(value)
    return F.when(F.length(value).between(14, 37) & F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def _spans(rank: int, kind: str, values: Column, gaps: Column, valid: Callable[[Column], Column]) -> Column:
    """Places of the valid values, each preceded by its gap; together they make up the text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        found = F.when(valid(pair["value"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)),
                       lambda v, g: F.struct(v.alias("value"), F.coalesce(g, F.lit("")).alias("gap")))
    return F.aggregate(pairs, start, add, lambda s: s["found"])


def personal_spans(docs: DataFrame) -> DataFrame:
    """Adds `spans`: personal data in `text` by place, then kind; places count code points, the end exclusive.

    Matches of one kind don't overlap; those of different kinds may.  A null
    text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<string>")

    def found(pattern: str, needs: str) -> Column:
        return F.when(text.contains(needs), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)

    with_values = docs.withColumns({
        "_email": found(EMAIL, "@"), "_ip": found(IP, "."), "_phone": found(PHONE, "+"),
        "_card": F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), F.split(text, BETWEEN_NUMBERS, -1)).otherwise(none)})

    def spans(rank: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
        values = F.col("_" + KINDS[rank])
        gaps = F.split(text, pattern, -1) if KINDS[rank] != "card" else F.concat(
            F.array(F.lit("")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        return F.when(F.size(values) > 0, _spans(rank, KINDS[rank], values, gaps, valid)).otherwise(F.array().cast(SPANS))

    every = F.concat(
        spans(0, EMAIL, lambda v: F.lit(True)), spans(1, IP, lambda v: v.rlike(SMALL_PARTS)),
        spans(2, BETWEEN_NUMBERS, _valid_card), spans(3, PHONE, lambda v: F.length(_digits(v)).between(10, 15)))
    return with_values.withColumn("spans", F.array_sort(every)).drop("_email", "_ip", "_phone", "_card")


def _term(word: Column) -> Column:
    """The 64-bit hash of a word, whatever its case."""
    return F.xxhash64(F.lower(F.translate(word, "\u0130", "I")))  # this letter alone would become two


def _words(text: Column) -> Column:
    """The different terms of a text, as hashes."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), _term))


def _only(terms: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose `term` may be among the wanted ones; the others are dropped before any shuffle.

    What is broadcast are buckets of hashes, a bit each, in `BUCKET_ROWS` rows at most.
    """
    bucket = F.pmod("term", F.lit(64 * BUCKET_ROWS))
    row, bit = F.shiftright(bucket, 6), F.expr(f"shiftleft(1L, cast(pmod(term, {64 * BUCKET_ROWS}) & 63 as int))")
    buckets = wanted.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    return terms.join(F.broadcast(buckets), (row == F.col("_row")) & (bit.bitwiseAND(F.col("_bits")) != 0), "left_semi")


def _beside(valued: DataFrame) -> DataFrame:
    """`value, term`: words that stand beside a value somewhere, or whose letters it shares."""
    text, s = F.col("text"), F.explode("spans").alias("span")
    start, end = F.col("span.start"), F.col("span.end")
    # A word that the window may have cut is left out.
    before = F.regexp_replace(F.substr(text, F.greatest(start - BESIDE, F.lit(0)) + 1, F.least(start, F.lit(BESIDE))), r"\A\p{L}++", " ")
    after = F.regexp_replace(F.substr(text, end + 1, F.lit(BESIDE)), r"\p{L}++\z", " ")
    before = F.when(start <= BESIDE, F.substr(text, F.lit(1), start)).otherwise(before)
    after = F.when(end + BESIDE >= F.length(text), F.substr(text, end + 1, F.lit(BESIDE))).otherwise(after)
    around = F.concat_ws(" ", before, "span.value", after)
    return valued.select("text", s).select(
        F.xxhash64("span.value").alias("value"), F.explode(_words(around)).alias("term")).distinct()


def revealing_terms(rows: DataFrame, found: DataFrame) -> DataFrame:
    """`term, share`: hashes of terms that carry at least `GENERALISE` of the information about a value.

    `share` is the pointwise mutual information of term and value over the
    value's own information, both counted in whole documents of the corpus; the
    largest of all values counts.  Each term is taken to be in one more document,
    which has the value as often as any: so a term seen once is not certain.

    All words of the texts with the value are judged.  More of a word's documents
    must have the value than lack it; as many are enough for a word that stands
    beside the value somewhere, or shares letters with it.  `found` has
    `row, text, spans`.
    """
    n = rows.count()
    valued = found.where(F.size("spans") > 0)
    pairs = valued.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["value"])))).alias("value"))
    # Values with the same documents say the same about every term, so they count as one.
    documents = F.struct(F.sum(F.xxhash64("row").cast("decimal(20,0)")), F.sum(F.crc32("row"))).alias("documents")
    counts = saved(pairs.groupBy("value").agg(F.count("*").alias("n_value"), documents).where(F.col("n_value") < n), "value-counts")
    most = counts.agg(F.max("n_value")).first()[0] or 0
    terms = saved(valued.select("row", F.explode(_words(F.col("text"))).alias("term")), "valued-terms")
    every = rows.select(F.explode(_words(F.col("text"))).alias("term"))
    with_term = saved(_only(every, terms).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") <= 2 * most),
                      "term-counts")
    values = pairs.join(counts, "value").select("row", "documents", "n_value").distinct()
    both = _only(terms, with_term).join(with_term, "term").join(values, "row").where(F.col("n_term") <= 2 * F.col("n_value")).groupBy(
        "documents", "term", "n_term", "n_value").agg(F.count("*").alias("n_both")).where(F.col("n_term") <= 2 * F.col("n_both"))
    beside = _beside(valued).join(counts, "value").select("documents", "term", F.lit(True).alias("beside")).distinct()
    judged = both.join(beside, ["documents", "term"], "left").where((F.col("n_term") < 2 * F.col("n_both")) | F.col("beside"))
    usual = F.col("n_value") / n
    likely = (F.col("n_both") + usual) / (F.col("n_term") + 1)
    share = F.log2(likely / usual) / -F.log2(usual)
    return judged.select("term", share.alias("share")).where(F.col("share") >= GENERALISE).groupBy("term").agg(
        F.max("share").alias("share"))


def _row_key(text: Column) -> Column:
    """128 bits that tell rows apart by id and text."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("-")), text)))


def find_private(docs: DataFrame) -> DataFrame:
    """`doc_id, row, spans, terms`: personal data, and revealing terms, of each document.

    `terms` has the kinds `general` and `removed`, without those inside
    personal data.  `row` is the same for rows equal in id and text, which have
    the same result; rows may repeat.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), _row_key(text).alias("row"))
    found = saved(personal_spans(rows).select("doc_id", "row", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text")),
                  "personal-data")
    terms = _term_spans(rows.select("row", "text"), found)
    inside = lambda t: F.exists("spans", lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"]))
    return found.select("doc_id", "row", "spans").join(terms, "row", "left").select(
        "doc_id", "row", "spans", F.filter(F.coalesce("terms", F.array().cast(SPANS)), lambda t: ~inside(t)).alias("terms"))


def _term_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """`row, terms`: places of the revealing terms in all texts that have any."""
    revealing = saved(revealing_terms(rows, found), "revealing-terms")
    hits = _only(rows.select("row", F.explode(_words(F.col("text"))).alias("term")), revealing).join(revealing, "term").groupBy("row").agg(
        F.collect_set(F.when(F.col("share") < REMOVE, F.col("term"))).alias("general"),
        F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("removed"))

    def places(kind: str) -> Column:
        spans = _spans(len(KINDS), kind, F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.split("text", TERM, -1),
                       lambda v: F.array_contains(kind, _term(v)))
        return F.when(F.size(kind) > 0, spans).otherwise(F.array().cast(SPANS))

    return rows.join(hits, "row").select("row", F.array_sort(F.concat(places("general"), places("removed"))).alias("terms")).dropDuplicates(["row"])


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, and revealing terms generalised or removed.

    A removed term leaves nothing, a generalised one `[term]`; where spans
    overlap, the one that starts first names the whole.  `n_chars`, if there is
    such a column, follows the new text.  Null texts stay null.
    """
    # The document travels as one column, so whatever its columns are called, helpers have names of their own.
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.col("text").cast("string").alias("text"))
    text = F.col("text")
    keyed = whole.select("doc", "text", _row_key(F.coalesce(text, F.lit(""))).alias("row"))
    found = find_private(docs).select("row", F.concat("spans", "terms").alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["row"])
    label = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "general", "[term]").otherwise(
        F.concat(F.lit("["), s["kind"], F.lit("]")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        fresh = F.array(F.substr(text, state["at"] + 1, s["start"] - state["at"]), label(s))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"]).alias("parts"))

    clean = F.aggregate(F.array_sort("spans"), start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))
    out = keyed.join(found, "row", "left").withColumn("clean", F.when(F.col("spans").isNull(), text).otherwise(clean))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("spans").isNull(), F.col("doc").getField("n_chars")).otherwise(
        F.length("clean")) if "n_chars" in docs.columns else None}
    return out.select([(changed[f.name] if f.name in changed else F.col("doc").getField(f.name)).cast(f.dataType).alias(f.name)
                       for f in docs.schema])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_privacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of all documents: `doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`.

    `spans` lists `kind:start:end` by place, revealing terms included; the
    digest is of the same list without the terms.
    """
    found = find_private(read(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("spans", "terms"))).alias("spans"))
