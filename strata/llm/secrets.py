"""Find credentials in texts and judge them by who else has them.

Patterns give candidate spans. Over the whole corpus each candidate value, known
only by its hash, is counted by distinct repositories and owners: values that many
owners share are copied examples, a value of a single owner may well be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored

#: kind: pattern, group that holds the value, least length of the value.
#: A run that is too short can't match later within itself, so the last three ask for the length at once.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": (r"((?<![0-9a-f])[0-9a-f]{24,})", 1, 24),
    "opaque": (r"((?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,})", 1, 32),
}
BASE_KINDS = ("assign", "access", "hex")
#: Words in a value that show a placeholder.
PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|dummy|your[_-]|x{6}|0{8}|123456"


def _found(text: Column, kind: str) -> Column:
    """Array of (gap before the match, match length, value) with a last gap, or null without a match."""
    pattern, group, _ = KINDS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), whole.alias("len"), value.alias("value")))


def candidates(docs: DataFrame) -> DataFrame:
    """Spans in ``docs`` (doc_id, repository, owner, text): kind, start and end in
    code points (end exclusive), and the hash and traits of the value."""
    kinds = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(k).alias("kind"), _found(F.col("text"), k).alias("found"))
                      for i, k in enumerate(KINDS)])
    found = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.explode(kinds).alias("k"))
             .select("row", "doc_id", "repository", "owner", "k.rank", "k.kind", F.posexplode("k.found").alias("i", "m")))
    before = Window.partitionBy("row", "rank").orderBy("i")
    reach = F.sum(F.col("m.gap") + F.coalesce("m.len", F.lit(0))).over(before)
    least = F.element_at(F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[2])]), F.col("kind"))
    value = F.col("m.value")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (found.withColumn("end", reach).filter(F.length(value) >= least)
            .filter((F.col("kind") != "opaque") | mixed)
            .select("doc_id", "repository", "owner", "rank", "kind", (F.col("end") - F.col("m.len")).alias("start"), "end",
                    F.sha2(value, 256).alias("value_hash"), value.rlike(PLACEHOLDER).alias("placeholder")))


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value. Distinct triples are formed
    first, so a value that a third of all rows hold is spread over many tasks."""
    return (spans.select("value_hash", "repository", "owner").distinct().groupBy("value_hash")
            .agg(F.countDistinct("repository").alias("n_repositories"), F.countDistinct("owner").alias("n_owners")))


def scan(docs: DataFrame, most_owners: int = 1) -> DataFrame:
    """Secrets of each document of ``docs`` (doc_id, repository, owner, text).

    Returns doc_id and ``secrets``, an array by start of (start, rank, kind, end,
    live). ``live``: at most ``most_owners`` owners have the value and it holds no
    placeholder word. Opaque strings, which follow no known form, count only when
    live. Documents without secrets, null and empty
    texts have an empty array; a null owner or
    repository isn't counted; rows with the same id show their spans together.
    """
    spans = stored(candidates(docs))
    judged = (spans.join(ownership(spans), "value_hash", "left")
              .withColumn("live", (F.col("n_owners") <= most_owners) & ~F.col("placeholder"))
              .filter((F.col("kind") != "opaque") | F.col("live")))
    by_doc = judged.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "rank", "kind", "end", "live"))).alias("secrets"))
    kind = by_doc.schema["secrets"].dataType
    return (docs.select("doc_id").join(by_doc, "doc_id", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(kind)).alias("secrets")))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets per document. A source is an owner, each of its languages a repository."""
    docs = documents(spark, data_dir).select(
        "doc_id", F.concat_ws("/", "source", "lang").alias("repository"), F.col("source").alias("owner"), "text")
    found = scan(docs)
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    text = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
