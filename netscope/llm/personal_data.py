"""Personal data in texts, and the words that give it away.

Patterns find addresses and numbers that identify someone. Words can do the same: whoever
reads the only nickname that ever stands beside an address knows whose it is. The corpus
tells how much a word reveals. With N different texts, of which n(t) hold the word t, n(e) a
protected entity e, and n(e, t) the word beside the entity, the word reveals

    log(n(e, t) N / (n(e) n(t))) / log(N / n(e))

of what there is to know about e: pointwise mutual information over the information content
of the entity (Sánchez and Batet, "C-sanitized"). Words that reach the threshold for some
entity are marked wherever they occur. One or two sightings may be chance, so n(e, t) / n(t) is
then smoothed by Laplace's rule of succession. A word seen once, beside an entity seen once,
thus counts in a corpus of thousands of texts, where such words are rare, not among a few.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import tables

# Patterns by kind, in the order in which spans that start together are listed. Each begins
# only where the greedy match of the plain pattern would, and never goes back, so that long
# runs of letters or digits take no longer than others.
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts up to 255
#   card   [0-9]([ -]?[0-9])+, 14 to 19 digits with a right check digit
#   phone  \+[0-9][ ().0-9-]+[0-9], 10 to 15 digits
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}  # without it a text can't match
KINDS = (*PATTERNS, "term")

CONTEXT_WORDS = 8  # on either side of an entity
CONTEXT_CHARACTERS = 2000  # enough for as many very long words
SURE = 3  # texts with a word beside an entity from which on counts are not smoothed
DISCLOSURE = 0.95
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn(value: str) -> str:
    """Every second digit from the right counts double, 9 less if that has two digits."""
    return (f"aggregate(transform(split(reverse({_digits(value)}), ''), (d, i) -> "
            "int(d) * (1 + i % 2) - if(i % 2 = 1 and int(d) > 4, 9, 0)), 0, (a, d) -> a + d) % 10 = 0")


VALID = {
    "email": "true",
    "ip": r"x.value rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    "card": _luhn("x.value"),
    "phone": f"length({_digits('x.value')}) between 10 and 15",
    "term": "true",
}


def _spans(kind: str, text: str, hits: str, pattern: str) -> Column:
    """Where the matches ``hits`` of a pattern lie: after the pieces between them."""
    return F.expr(f"""
        filter(if(size({hits}) = 0, array(), aggregate(
            zip_with({hits}, slice(split({text}, {pattern}, -1), 1, size({hits})), (v, g) -> struct(v as value, g as gap)),
            struct(0 as at, cast(array() as array<{SPAN}>) as found),
            (a, x) -> struct(a.at + length(x.gap) + length(x.value) as at, concat(a.found, array(struct(
                a.at + length(x.gap) as start, {KINDS.index(kind)} as rank, a.at + length(x.gap) + length(x.value) as end,
                '{kind}' as kind, x.value as value))) as found)).found), x -> {VALID[kind]})""")


def with_base_spans(rows: DataFrame) -> DataFrame:
    """Add ``base``, the matches of all patterns in the column ``text`` in order."""
    literal = {kind: "r'" + p + "'" for kind, p in PATTERNS.items()}
    possible = {kind: f"contains(text, '{sign}')" if sign else "text rlike '[0-9]'" for kind, sign in SIGNS.items()}
    possible["ip"] += " and text rlike '[0-9][.][0-9]'"
    found = rows.withColumns({f"_{k}": F.expr(f"if({possible[k]}, regexp_extract_all(text, {p}, 0), array())")
                              for k, p in literal.items()})
    found = found.withColumns({f"_{k}": _spans(k, "text", f"_{k}", p) for k, p in literal.items()})
    return found.withColumn("base", F.array_sort(F.concat(*(f"_{k}" for k in PATTERNS)))).drop(
        *(f"_{k}" for k in PATTERNS))


def _words(text: str) -> str:
    """Lower-case words of three letters or more; what touches a digit or a sign inside is none."""
    return (f"filter(transform(split({text}, '[ \\t-\\r]+'), w -> lower(regexp_replace(w, r'^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', ''))), "
            "w -> w rlike r'^\\p{L}{3,}$')")


def _vocabulary(text: str) -> Column:
    """One row for each different run of letters in a text, in lower case."""
    return F.explode(F.expr(f"array_distinct(split(lower({text}), r'[^\\p{{L}}]+'))"))


def _contexts(texts: DataFrame) -> DataFrame:
    """The words beside every entity of every text: entity, text_hash, words."""
    mention = texts.filter("size(base) > 0").select("text_hash", "text", F.explode("base").alias("x"))
    # A word that the limit of characters cuts is none.
    before = (f"regexp_replace(substring(text, greatest(1, x.start + 1 - {CONTEXT_CHARACTERS}), least(x.start, {CONTEXT_CHARACTERS})), "
              f"if(x.start > {CONTEXT_CHARACTERS}, r'^[^ \t-\r]+', r'^$'), '')")
    after = (f"regexp_replace(substring(text, x.end + 1, {CONTEXT_CHARACTERS}), "
             f"if(length(text) > x.end + {CONTEXT_CHARACTERS}, r'(?<![^ \t-\r])[^ \t-\r]++$', r'^$'), '')")
    left = f"slice(reverse({_words(before)}), 1, {CONTEXT_WORDS})"
    right = f"slice({_words(after)}, 1, {CONTEXT_WORDS})"
    return (mention.select(F.concat_ws(":", "x.kind", F.lower("x.value")).alias("entity"), "text_hash",
                           F.expr(f"concat({left}, {right})").alias("words"))
            .groupBy("entity", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")))


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Words that give an entity away: term and the highest share of information it reveals.
    ``texts`` has a row for each different text, with its hash and base spans."""
    contexts = _contexts(texts)
    known = contexts.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    together = (contexts.select("entity", F.explode("words").alias("term")).groupBy("entity", "term")
                .agg(F.count(F.lit(1)).alias("n_both")))
    corpus = (texts.select(_vocabulary("text").alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    size = texts.agg(F.count(F.lit(1)).alias("n_texts"))
    smoothed = f"if(n_both < {SURE}, (n_both + 1) / (n_term + 2), least(1D, n_both / n_term))"
    share = F.expr(f"ln({smoothed} * n_texts / n_entity) / ln(n_texts / n_entity)")
    return (together.join(known, "entity").join(corpus, "term").crossJoin(F.broadcast(size))  # one row
            .filter("n_texts > n_entity").withColumn("disclosure", share).filter(F.col("disclosure") >= DISCLOSURE)
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def text_hash(text: Column) -> Column:
    """What stands for a text where texts are compared: its SHA-256, as no two texts share one."""
    return F.unhex(F.sha2(text, 256))


def personal_spans(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, base, spans) of every row: the matches of the patterns, and those with
    the disclosing terms added.

    A span has start and end (code points, end not included), kind and value. Spans may
    overlap; each kind's own don't. A null text is an empty one and has no spans. Rows that
    repeat an id and its text have the same spans and keep a row each; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "text_hash", text_hash(F.col("text")))
    texts = tables.bucketed(spark, with_base_spans(rows.select("text_hash", "text").dropDuplicates(["text_hash"])),
                            "different-texts", "text_hash")
    terms = tables.written(spark, disclosing_terms(texts), "disclosing-terms")
    present = (texts.select("text_hash", _vocabulary("text").alias("term"))
               .join(terms, "term").groupBy("text_hash").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    pattern = r"concat(r'(?iu)(?<!\p{L})(?:', array_join(terms, '|'), r')(?!\p{L})')"
    added = (texts.select("text_hash", "text").join(present, "text_hash").withColumn("pattern", F.expr(pattern))
             .withColumn("hits", F.expr("regexp_extract_all(text, pattern, 0)"))
             .select("text_hash", _spans("term", "text", "hits", "pattern").alias("added")))
    found = (texts.select("text_hash", "base").join(added, "text_hash", "left")
             .select("text_hash", "base", F.expr("if(added is null, base, array_sort(concat(base, added)))").alias("spans"))
             .filter("size(spans) > 0"))
    copies = tables.written(spark, rows.select("id", "text_hash"), "text-hashes")
    hot = tables.hot_keys(copies.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")), "text_hash", "n")
    return tables.join_keyed(copies, found, "text_hash", hot, "left").select(
        "id", "text_hash", *(F.coalesce(c, F.array()).alias(c) for c in ("base", "spans")))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def generalised(text: str, spans: str) -> Column:
    """A text with each span replaced by its kind in brackets; overlapping spans become one."""
    return F.expr(f"""
        aggregate(coalesce({spans}, array()), struct(0 as at, cast(array() as array<string>) as parts),
            (a, x) -> if(x.start < a.at, struct(greatest(a.at, x.end) as at, a.parts as parts),
                struct(x.end as at, concat(a.parts, array(substring({text}, a.at + 1, x.start - a.at), concat('[', x.kind, ']'))) as parts)),
            a -> concat(array_join(a.parts, ''), substring({text}, a.at + 1)))""")


def sanitised(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data and disclosing terms of their text generalised."""
    spans = personal_spans(spark, docs, id_col, text_col).filter("size(spans) > 0").select(
        F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).dropDuplicates(["_hash"])
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.withColumn("_hash", text_hash(text)).join(spans, "_hash", "left")
            .withColumn(text_col, F.when(F.col("_spans").isNotNull(), generalised(f"`{text_col}`", "_spans"))
                        .otherwise(F.col(text_col))).select(*docs.columns))
