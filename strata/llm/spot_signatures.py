"""Document fingerprints from what follows common words.

A common word, the anchor, starts a chain of the content words after it. Boilerplate has
few such chains and prose has many, so the set of chains identifies the prose. A long
stretch without an anchor gives one chain after another. Texts are as alike as their sets
of chains (Jaccard). Sets of very different size can't be alike: documents are compared
only within a range of set sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.set_join import similar_sets

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has he in is it its of on that the this to was were will with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans du est et la le les par pas pour que qui sur un une "
    "con de del el en las los no por se su y"
).split()
#: Content words in a chain.
CHAIN = 3


def signatures(text: Column) -> Column:
    """The distinct chains of ``text`` as ascending 32-bit hashes. Null and texts without words have none."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    cut = F.regexp_replace(plain, rf"(?<![^ ])(?:{'|'.join(ANCHORS)})(?![^ ])", "|")
    chains = F.regexp_extract_all(cut, F.lit(rf"[^ |]+(?: [^ |]+){{0,{CHAIN - 1}}}"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(chains, F.crc32)))


def fingerprint(chains: Column) -> Column:
    """A set of chains as text: hexadecimal hashes, joined by commas."""
    return F.array_join(F.transform(chains, F.hex), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of chains, 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of different fingerprints in ``docs`` (doc_id, text) at ``threshold`` or more.

    Returns a and b, the smallest doc_id of each fingerprint (a < b), and similarity.
    Documents with equal fingerprints are one; those without words pair with nothing.
    """
    sets = docs.select("doc_id", signatures(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0)
    return similar_sets(sets.groupBy("tokens").agg(F.min("doc_id").alias("id")), threshold)
