"""I-Match fingerprints: hashes of the telling words of a document.

Words that most documents share, and words that hardly any two share, say little about likeness.
The lexicon keeps the words between: those in a band of inverse document frequency. It is dealt into
random subsets, and each subset's words in a document are sorted and hashed. Where a document has no
lexicon word of a subset, its other words that fall into it are hashed instead, so that short texts and
texts in rare languages are told apart as well. Two documents are as alike as the share of their subset
hashes that agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import let, literal, words

#: Subsets of the lexicon, and hexadecimal digits of each one's hash. Many subsets of few words each outlast an edit better.
SUBSETS, DIGITS = 64, 4
#: Shares of all documents that a lexicon word occurs in, least and most. As a document has a few hundred
#: different words, at most (different words a document) / LEAST words can lie in the band, for any corpus size.
LEAST, MOST = 0.005, 0.2
#: What a subset without words in the document hashes to.
NONE = "0" * DIGITS
#: Hash slots of the lexicon, so that looking up a word takes the same time whatever the lexicon's size.
SLOTS = 1 << 13


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")


def _terms(text: Column) -> Column:
    return F.array_distinct(words(F.lower(text)))


def band_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> list[list[str]]:
    """The words that occur in `least` to `most` of all documents, in hash slots; empty slots for an empty table."""
    total = docs.count()
    found = docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").count()
    band = found.where(F.col("count").between(max(2, least * total), most * total)).select("term", _slot(F.col("term")).alias("slot"))
    slots: list[list[str]] = [[] for _ in range(SLOTS)]
    for row in band.collect():
        slots[row.slot].append(row.term)
    return slots


def fingerprint(text: Column, lexicon: list[list[str]]) -> Column:
    """The fingerprint of a text: DIGITS hexadecimal digits for each subset.

    Depends only on the set of words, so equal texts get equal fingerprints. A subset without any lexicon word
    of the text is hashed by the text's other words in it; null, empty and blank texts have only zeros.
    """
    known = literal(lexicon, "array<array<string>>")

    def dealt(terms: Column) -> Column:
        return F.transform(F.array_sort(terms), lambda t: F.struct(t.alias("term"), F.pmod(F.hash(t), F.lit(SUBSETS)).alias("subset")))

    def telling(terms: Column) -> Column:
        band = F.filter(terms, lambda t: F.array_contains(F.get(known, _slot(t)), t))
        return let(band, lambda b: F.struct(dealt(b).alias("band"), dealt(F.array_except(terms, b)).alias("others")))

    def subset_hashes(found: Column) -> Column:
        def own(kind: str, subset: Column) -> Column:
            return F.transform(F.filter(found[kind], lambda d: d["subset"] == subset), lambda d: d["term"])

        def hashed(subset: Column) -> Column:
            chosen = let(own("band", subset), lambda w: F.when(F.size(w) > 0, w).otherwise(own("others", subset)))
            return let(chosen, lambda w: F.when(F.size(w) == 0, F.lit(NONE)).otherwise(F.substring(F.lpad(F.hex(F.xxhash64(F.array_join(w, " "))), 16, "0"), 17 - DIGITS, DIGITS)))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), hashed), "")

    return let(let(_terms(text), telling), subset_hashes)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes among those where either text has words, from 0 to 1; 1 for two texts without words."""
    pairs = F.transform(F.sequence(F.lit(1), F.lit(DIGITS * SUBSETS), F.lit(DIGITS)), lambda at: F.struct(F.substr(a, at, F.lit(DIGITS)).alias("a"), F.substr(b, at, F.lit(DIGITS)).alias("b")))
    filled = F.filter(pairs, lambda p: (p["a"] != NONE) | (p["b"] != NONE))
    return let(filled, lambda f: F.when(F.size(f) == 0, F.lit(1.0)).otherwise(F.size(F.filter(f, lambda p: p["a"] == p["b"])) / F.size(f)))
