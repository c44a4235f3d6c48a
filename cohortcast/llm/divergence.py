"""Audit how the wording of sources differs within each language.

Term counts are shuffled as fixed-width digests. The text of a term follows
only where it is needed: the smallest and largest spelling of each frequent
digest tell whether it stands for several terms, which are then counted apart
by spelling, and the terms of the final ranking get their text back.

Divergence is a chi-squared distance between smoothed shares in parts per
billion, in whole numbers throughout, so reruns agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored
from cohortcast.llm.texts import map_texts

#: Documents of a language that a term must occur in, and terms listed per source.
LEAST_DOCUMENTS, LISTED = 3, 200
BILLION = 1_000_000_000
#: What separates terms once A-Z are lower case: ASCII other than letters.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
GROUP, TERM = ["lang", "source"], ["lang", "digest", "spelling"]


def _count(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """The terms of each language and source in a slice of documents, with
    their occurrences and the documents that hold them."""
    split = pc.split_pattern_regex(pc.ascii_lower(part.column("text").cast(pa.large_string())), BETWEEN)
    coded, lang, source = (pc.dictionary_encode(x) for x in (split.flatten(), part.column("lang"), part.column("source")))
    width, sources = max(1, len(coded.dictionary)), max(1, len(source.dictionary))
    text = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(np.asarray(split.offsets)))
    held, n = np.unique(text * width + np.asarray(coded.indices), return_counts=True)
    group = np.asarray(lang.indices).astype(np.int64) * sources + np.asarray(source.indices)
    place, inverse, documents = np.unique(group[held // width] * width + held % width, return_inverse=True, return_counts=True)
    group, term = np.divmod(place, width)
    counts = {
        "lang": lang.dictionary.take(pa.array(group // sources)),
        "source": source.dictionary.take(pa.array(group % sources)),
        "term": coded.dictionary.take(pa.array(term)).cast(pa.string()),
        "n": pa.array(np.bincount(inverse, weights=n, minlength=len(place)).astype(np.int64)),
        "documents": pa.array(documents.astype(np.int64)),
    }
    # Separators at the edges of a text leave an empty piece.
    real = pc.not_equal(counts["term"], "")
    return {name: values.filter(real) for name, values in counts.items()}


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, digest: Callable[[str], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """Count the terms that at least ``least`` documents of a language contain.

    Returns the counts ``n`` per ``lang``, ``source``, ``digest`` and
    ``spelling``, and the text ``low`` of each ``lang`` and ``digest``.
    ``spelling`` is empty unless several terms share a digest.
    """
    fields = "lang STRING, source STRING, term STRING, n BIGINT, documents BIGINT"
    counted = map_texts(docs.select("lang", "source", "text"), _count, fields, carry=[])
    counted = stored(counted.select(*GROUP, digest("term").alias("digest"), "n", "documents", "term"), "terms")
    sums = [F.sum("n").alias("n"), F.sum("documents").alias("documents")]
    total = stored(counted.groupBy(*GROUP, "digest").agg(*sums), "digests")
    frequent = total.groupBy("lang", "digest").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    frequent = stored(frequent.select("lang", "digest"), "frequent")
    spelled = counted.join(frequent, ["lang", "digest"], "left_semi").groupBy("lang", "digest")
    spelled = stored(spelled.agg(F.min("term").alias("low"), F.max("term").alias("high")), "spellings")
    clear = total.join(spelled.where("low = high"), ["lang", "digest"], "left_semi").select(*GROUP, "digest", F.lit("").alias("spelling"), "n")
    shared = counted.join(spelled.where("low < high"), ["lang", "digest"], "left_semi").withColumnRenamed("term", "spelling")
    apart = stored(shared.groupBy(*GROUP, "digest", "spelling").agg(*sums), "apart")
    enough = apart.groupBy(*TERM).agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    apart = apart.join(enough, TERM, "left_semi").select(clear.columns)
    return stored(clear.unionByName(apart), "frequent-terms"), spelled.select("lang", "digest", "low")


def _share(n: Column, total: str, terms: str) -> Column:
    """Smoothed share of ``n`` occurrences, in parts per billion."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * BILLION, F.col(total) + F.col(terms)) + 1


def _distance(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of each source from each other one of its language.

    Terms of one source only are summed per distinct share, terms of neither
    by their number, so only terms that both have are joined.
    """
    a, b = groups.alias("a"), groups.alias("b")
    other = F.col("a.source") != F.col("b.source")
    between = lambda value: ["a.lang", "a.source", F.col("b.source").alias("item"), value.alias("value")]
    rest = F.col("a.terms") - F.col("a.held") - F.col("b.held")
    neither = a.join(b, (F.col("a.lang") == F.col("b.lang")) & other).select(*between(rest * _distance("a.unseen", "b.unseen")))
    levels = stored(shares.groupBy(*GROUP, "p").agg(F.count("*").alias("m")), "shares")
    same = (F.col("l.lang") == F.col("g.lang")) & (F.col("l.source") != F.col("g.source"))
    sided = levels.alias("l").join(groups.alias("g"), same)
    mine = sided.select("l.lang", "l.source", F.col("g.source").alias("item"), (F.col("m") * _distance("l.p", "g.unseen")).alias("value"))
    theirs = sided.select("l.lang", "g.source", F.col("l.source").alias("item"), (F.col("m") * _distance("g.unseen", "l.p")).alias("value"))
    met = shares.alias("a").join(shares.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in TERM] + [other])
    both = met.select(
        *between(_distance("a.p", "b.p") - _distance("a.p", "b.unseen") - _distance("a.unseen", "b.p") + _distance("a.unseen", "b.unseen"))
    )
    parts = neither.unionByName(mine).unionByName(theirs).unionByName(both)
    return parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED, digest: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Compare the wording of all sources (``lang``, ``source``, ``text``) of a language.

    Terms are runs of letters, with A-Z in lower case; those in fewer than
    ``least`` documents of a language are left out. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: for part ``pair``
    the distance from every other source, for part ``term`` the ``listed``
    terms that set the source apart most from its language as a whole. Equal
    values are ranked by item. A null language, source or text counts as empty;
    a source without terms is compared all the same. Repeated rows count as
    often as they occur, other columns are ignored, and no documents give no
    rows. ``digest`` tells terms apart; a weak one costs time, not results.
    """
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts, spelled = frequent_terms(plain, least, digest)
    whole = stored(counts.groupBy(*TERM).agg(F.sum("n").alias("whole")), "languages")
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("whole").alias("lang_total"))
    sums = counts.groupBy(*GROUP).agg(F.count("*").alias("held"), F.sum("n").alias("total"))
    filled = plain.select(*GROUP).distinct().join(sums, GROUP, "left").join(langs, "lang", "left").fillna(0)
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(1)
    groups = stored(filled.withColumn("unseen", unseen), "groups")
    shares = counts.join(groups, GROUP).withColumn("p", _share(F.col("n"), "total", "terms"))
    shares = stored(shares.join(whole, TERM).withColumn("q", _share(F.col("whole"), "lang_total", "terms")).select(*GROUP, "digest", "spelling", "p", "q", "unseen"), "term-shares")

    ranked = lambda rows, *order: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), *order)))
    telling = shares.where("p > q").withColumn("value", _distance("p", "q")).select(*GROUP, "digest", "spelling", "value")
    # The last listed value is found first: terms that tie with it are told apart by their text.
    last = stored(ranked(telling).where(F.col("rank") <= listed).groupBy(*GROUP).agg(F.min("value").alias("last")), "last-values")
    texts = telling.join(last, GROUP).where("value >= last").join(spelled, ["lang", "digest"])
    texts = texts.select(*GROUP, F.when(F.col("spelling") == "", F.col("low")).otherwise(F.col("spelling")).alias("item"), "value")
    terms = ranked(texts, "item").where(F.col("rank") <= listed)
    columns = [*GROUP, F.lit("term").alias("part"), "item", "value", "rank"]
    pairs = ranked(_pairs(groups, shares), "item")
    return pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", "rank").unionByName(terms.select(*columns))
