"""Document fingerprints from chains of content words.

Very common words are spread over any prose and rare in menus, lists and other
clutter. Each one is an anchor: it forms a signature with the up to two
content words that follow it. The start of a text is an anchor too, and so is
every place where four content words have passed since the last signature. Thus
each part of a list, or of prose in another language, adds to the fingerprint.
A fingerprint is the set of a text's signatures; two are compared by Jaccard
similarity, and sets of too different a length are told apart without looking at
their members.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that for it as was on with be by at are this from "
    "der die das und ist von zu den mit für auf dem des ein eine nicht sich "
    "le la les de et un une du des est que pour dans sur par au "
    "el los las y en que del por con para no se su"
)
CHAIN = 2
GAP = 4  # content words that may pass without a signature


def _chains() -> str:
    anchor = f"(?:{'|'.join(dict.fromkeys(ANCHORS.split()))})"
    content = f"(?!{anchor}(?: |$))[^ ]++"
    start = f"(?:^|(?<![^ ])(?={anchor} )|\\G(?: {content}){{{GAP}}} )"
    return f"{start}((?:{anchor} )?+{content}(?: {content}){{0,{CHAIN - 1}}}+)"


def signatures(text: Column) -> Column:
    """The distinct signatures of a text as hashes in order.

    Case and signs do not matter. A text of nothing but common words or signs
    has itself as its only signature; a null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))
    found = F.regexp_extract_all(words, F.lit(_chains()), F.lit(1))
    # As an argument of a function, the found chains are computed once for both uses.
    chains = F.transform(F.array(found), lambda c: F.when((F.size(c) == 0) & (text != ""), F.array(text)).otherwise(c))[0]
    return F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures. Two empty sets are alike.

    A search for similar texts can pass the ``least`` likeness that it is after:
    sets whose lengths rule it out are then not compared, and give 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, 1.0).when(shorter < least * longer, 0.0)
            .otherwise(common / (shorter + longer - common)))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id, text, signatures`` of every row of ``docs(doc_id, text, ...)``; null texts count as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), signatures(F.col("text")).alias("signatures"))


def compare_versions(texts: DataFrame) -> DataFrame:
    """How a fingerprint holds when a text is edited, and how it tells the text from another.

    Takes ``texts(doc_id, text, signatures, edited, other_signatures)`` and
    returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty; more columns are ignored.
    """
    marked = texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "signatures",
                          signatures(F.col("edited")).alias("edited_signatures"), "other_signatures")
    return marked.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("signatures")).alias("fingerprint"),
                         fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
                         likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                         likeness(F.col("signatures"), F.col("other_signatures")).alias("near_next"))
