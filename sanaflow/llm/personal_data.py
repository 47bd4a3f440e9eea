"""Personal data in texts: patterns propose spans, checks confirm them.

Every kind has a pattern. What it finds must pass a validator (Luhn for card
numbers, mod-97 for bank accounts, number ranges for addresses), and words just
before the span raise its score. E-mail addresses, IP addresses, card numbers
and phone numbers stand on their own; bank accounts need their checksum, and
long hexadecimal strings count as secrets only next to a word that says so.

All of it is built from Spark's own functions. Positions come from cutting a
text at the matches: the lengths of gaps and matches add up to the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanaflow.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed. A match is
# found at the leftmost place, as long as possible. Possessive quantifiers and
# the look-behinds only keep the search linear on long runs of one kind of letter.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "secret": r"\b[0-9a-f]{32,}+\b",
}
BASE = ("email", "ip", "card", "phone")
NEEDED = {"email": "@", "ip": ".", "phone": "+"}  # a text without this has no match
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|credit|payment|pay",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|konto",
    "secret": "token|secret|password|key|auth",
}
CONTEXT_CHARS = 40
FOUND_SCORE = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "secret": 0.3}
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
SPAN = "array<struct<start:int,order:int,end:int,kind:string,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the check digit at the end of a digit string is right."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    value = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.element_at(doubled, d + 1)))
    return F.aggregate(value, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.split(F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(F.lit(1), F.lit(4))), "")
    figure = lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(F.coalesce(c.try_cast("int"), F.lit(0)))
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        (rest * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + figure(c)) % 97)) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(14, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return mod97_valid(match)
    return F.lit(True)


def _located(matches: str, gaps: str) -> Column:
    """Start, end, text and preceding words of each match."""
    return F.expr(f"""
        CASE WHEN size({matches}) > 0 THEN aggregate(
          sequence(0, size({matches}) - 1),
          named_struct('at', 0, 'found', CAST(array() AS array<struct<start:int,end:int,text:string,before:string>>)),
          (a, i) -> named_struct(
            'at', a.at + char_length({gaps}[i]) + char_length({matches}[i]),
            'found', concat(a.found, array(named_struct(
              'start', a.at + char_length({gaps}[i]),
              'end', a.at + char_length({gaps}[i]) + char_length({matches}[i]),
              'text', {matches}[i], 'before', lower(right({gaps}[i], {CONTEXT_CHARS})))))),
          a -> a.found) END""")


def _confirmed(kind: str) -> Column:
    """The matches of one kind that pass its check and score high enough."""
    def scored(m: Column) -> Column:
        score = FOUND_SCORE[kind] + F.when(m["before"].rlike(rf"\b(?:{CONTEXT[kind]})"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(m["start"].alias("start"), F.lit([*PATTERNS].index(kind)).alias("order"), m["end"].alias("end"),
                        F.lit(kind).alias("kind"), score.alias("score"))

    valid = F.filter(_located(f"{kind}_matches", f"{kind}_gaps"), lambda m: _valid(kind, m["text"]))
    return F.coalesce(F.filter(F.transform(valid, scored), lambda s: s["score"] >= LEAST_SCORE), F.array().cast(SPAN))


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id, text, spans``. ``spans`` lists ``start, order, end, kind,
    score`` by start and then by kind; offsets count code points and ends are
    exclusive. A null text counts as empty and has no spans. Other columns are
    ignored.
    """
    return _with_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))


def _with_spans(out: DataFrame) -> DataFrame:
    """Add ``spans`` to a table with a ``text`` column."""
    columns = out.columns
    none = F.array().cast("array<string>")
    for kind, pattern in PATTERNS.items():
        possible = F.contains("text", F.lit(NEEDED[kind])) if kind in NEEDED else F.lit(True)
        out = out.withColumn(f"{kind}_matches", F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    for kind, pattern in PATTERNS.items():
        out = out.withColumn(f"{kind}_gaps", F.when(F.size(f"{kind}_matches") > 0, F.split("text", pattern, -1)))
    return out.select(*columns, F.array_sort(F.concat(*map(_confirmed, PATTERNS))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done, span):
        clear = span["start"] >= done["at"]
        piece = F.concat(text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(clear, F.concat(done["out"], piece)).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with personal data in the texts masked and all other columns as they are."""
    found = _with_spans(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    text = F.when(F.col("row.text").isNotNull(), masked(F.col("text"), F.col("spans")))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["order"] < len(BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
