"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  In the documents that hold
one of these protected entities, the other words are counted: a term discloses an entity when
meeting the term tells nearly as much as the entity itself, that is when their pointwise
mutual information comes close to the information content of the entity.  Such terms are
generalised like the entity wherever they stand, also in documents without the entity.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import bound, pieces, running
from marketlens.session import checkpoint_dir

# In the order in which spans are listed.  A search starts where the last match ended or a
# new run of characters begins, and runs are never given back, so long runs cost no more.
MAILBOX = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{MAILBOX})){MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

# A term discloses an entity from this part of the entity's information on, if so many different
# texts hold both.
DISCLOSURE = 0.9
TEXTS = 3

BETWEEN = r"[^\p{L}\p{N}]+"
SPAN = "struct<kind:int,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def weighted(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, twice).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighted(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":

        def small(part: Column) -> Column:
            return bound(F.regexp_replace(part, "^0+", ""), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))

        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return bound(_digits(value), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _places(text: Column, pattern: Column, kind: int) -> Column:
    """All matches with their places, from what lies between them."""

    def spans(gaps: Column, found: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
        ends = bound(lengths, lambda n: F.zip_with(running(n, F.lit(0), lambda a, b: a + b), n, lambda before, own: before + own))
        return F.zip_with(
            ends,
            found,
            lambda end, value: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")),
        )

    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), lambda gaps: spans(gaps, found))))


def _entities(text: Column) -> Column:
    """The spans of all protected entities, by kind, then start."""
    none = F.array().cast(f"array<{SPAN}>")

    def valid(kind: str) -> Column:
        places = _places(text, F.lit(PATTERNS[kind]), KINDS.index(kind))
        return F.coalesce(F.filter(places, lambda s: _valid(kind, s["value"])), none)

    each = [valid(kind) for kind in PATTERNS]
    return F.when(text.rlike("[@0-9]"), F.concat(*each)).otherwise(none)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _replaced(text: Column, spans: Column, names: Column) -> Column:
    """``text`` with each span replaced by the name of its kind; of overlapping spans, the first and longest is named."""

    def put(o: Column, reach: Column, last: Column) -> Column:
        # what lies before a span begins where the spans before it end
        names_of = F.zip_with(o, reach, lambda s, at: F.when(s["start"] >= at, F.get(names, s["kind"])).otherwise(F.lit("")))
        gaps = pieces(text, F.concat(reach, F.array(last)), F.concat(o["start"], F.array(F.length(text))))
        return F.array_join(F.zip_with(gaps, names_of, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), "")

    def sort(found: Column) -> Column:
        return F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["kind"].alias("kind"))))

    def replace(o: Column) -> Column:
        ends = F.transform(o, lambda s: -s["before"])
        reach = bound(ends, lambda e: running(e, F.lit(0), lambda a, b: F.greatest(a, b)))
        return F.when(F.size(o) > 0, bound(reach, lambda r: put(o, r, F.array_max(F.transform(o, lambda s: -s["before"]))))).otherwise(text)

    return bound(sort(spans), replace)


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.split(F.lower(text), BETWEEN))


def disclosing_terms(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """Pairs of a protected entity (``value``) and a ``term`` that discloses it.

    ``found`` has the key columns, text and ``spans`` of the documents with entities.  A term may
    stand anywhere in the text outside the entities.  Copies of a text count once as evidence.
    Document frequencies cover all of ``docs``.
    """
    total = F.lit(float(max(docs.count(), 1)))
    texts = F.count_distinct("row.hash") >= TEXTS
    entities = found.select("row", F.explode(F.array_distinct("spans.value")).alias("value"))
    of_entity = entities.groupBy("value").agg(F.count_distinct("row").alias("with_entity"), texts.alias("enough")).where("enough").drop("enough")
    of_term = docs.select(F.explode(_words(docs[text])).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    blanks = F.array(*[F.lit(" ") for _ in KINDS])
    others = found.select("row", F.explode(_words(_replaced(F.col("text"), F.col("spans"), blanks))).alias("term")).where(F.col("term") != "")
    # A term is together with an entity in no more documents than have the entity, so one that is too
    # frequent even then cannot disclose it; that leaves few terms to each entity of a document.
    most = F.pow("with_entity", F.lit(DISCLOSURE)) * F.pow(total, F.lit(1 - DISCLOSURE)) * 1.000001
    rare = others.join(of_term.where(F.col("with_term") >= TEXTS), "term")
    pairs = (
        entities.join(of_entity, "value")
        .join(rare, "row")
        .where(F.col("with_term") <= most)
        .groupBy("value", "term")
        .agg(F.first("with_entity").alias("with_entity"), F.first("with_term").alias("with_term"), F.count_distinct("row").alias("together"), texts.alias("enough"))
        .where("enough")
    )
    information = F.log2(total / F.col("with_entity"))
    mutual = F.log2(F.col("together") * total / (F.col("with_entity") * F.col("with_term")))
    return pairs.where(mutual >= DISCLOSURE * information).select("value", "term")


def _with_row(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Key and text of each record, and ``row``, which tells different texts with one key apart."""
    value = F.coalesce(docs[text], F.lit(""))
    return docs.select(F.struct(docs[key].alias("key"), F.xxhash64(value).alias("hash")).alias("row"), value.alias("text"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, so that joins are planned by their true size."""
    path = f"{checkpoint_dir(rows.sparkSession)}/terms-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_terms(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The disclosing terms in each text that has some: ``_row`` and ``_terms``."""
    rows = _with_row(docs, text, key)
    found = rows.where(F.col("text").rlike("[@0-9]")).withColumn("spans", _entities(F.col("text"))).where(F.size("spans") > 0)
    terms = _stored(disclosing_terms(docs, found, text).select("term").distinct())
    words = rows.select("row", F.explode(_words(F.col("text"))).alias("term"))
    return _stored(words.join(terms, "term").groupBy(F.col("row").alias("_row")).agg(F.collect_set("term").alias("_terms")))


def _term_spans(text: Column, terms: Column) -> Column:
    """The places of all ``terms``, in order; none if there are no terms."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.coalesce(F.when(terms.isNotNull(), _places(text, pattern, len(PATTERNS))), F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The places of personal data and of disclosing terms in every text.

    Returns ``key``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (hash of the
    entities' spans) and ``spans`` (those and the spans of terms, as kind:start:end joined by
    commas; in code points, the end exclusive).  A null text counts as empty.  Repeated rows get
    a row each; other columns are ignored.
    """
    terms = _with_terms(docs, text, key)
    rows = _with_row(docs, text, key)
    rows = rows.join(terms, rows["row"].eqNullSafe(terms["_row"]), "left")
    rows = rows.select("row", _entities(F.col("text")).alias("spans"), _joined(_term_spans(F.col("text"), F.col("_terms"))).alias("added"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in PATTERNS]
    rows = rows.select("row", *counts, _joined(F.col("spans")).alias("base"), "added")
    return rows.select(
        F.col("row.key").alias(key),
        *[f"n_{kind}" for kind in PATTERNS],
        F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", *[F.when(F.col(c) != "", F.col(c)) for c in ("base", "added")]).alias("spans"),
    )


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with each entity and disclosing term replaced by its kind, such as <EMAIL>.

    All columns and rows are kept; null texts stay null.
    """
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    terms = _with_terms(docs, text, key)
    row = F.struct(docs[key].alias("key"), F.xxhash64(docs[text]).alias("hash"))
    joined = docs.join(terms, row.eqNullSafe(terms["_row"]), "left")
    spans = F.concat(_entities(docs[text]), _term_spans(docs[text], terms["_terms"]))
    clean = F.when(docs[text].isNotNull(), bound(spans, lambda s: F.when(F.size(s) > 0, _replaced(docs[text], s, names)).otherwise(docs[text])))
    return joined.select(*[clean.alias(c) if c == text else docs[c] for c in docs.columns])
