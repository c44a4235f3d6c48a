"""Group documents whose wording is nearly the same.

A document is a weighted set: its five-word shingles, weighted by how often
they occur. Hashed darts are thrown at the area that each shingle's weight
covers, every dart with an arrival rank and a coordinate. The earliest dart of
each coordinate is the signature, and two signatures agree in a coordinate with
the weighted Jaccard similarity of their documents. Documents that agree in a
whole band of coordinates are compared word for word.

Identical wording is merged before that. In a large bucket documents are first
compared with a few of them, so a large group of copies costs a few comparisons
per member and band. Members that this leaves unconnected are then joined on
their rarest shingles, which finds every pair of them that is similar enough.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.stages import stored
from cohortcast.llm.texts import FOLDED, Words, map_texts, mix, range_hashes, ragged, words_of

SHINGLE, SIMILARITY = 5, 0.8
#: 24 bands of 5 coordinates: a pair at the similarity limit is missed once in 14,000.
BANDS, ROWS = 24, 5
#: Members of a bucket that are all compared with each other.
SMALL_BUCKET = 8
#: Documents with a common shingle that one task pairs with as many others.
BLOCK = 500


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The unit areas of every text's weighted shingles, as (text, hash).

    A shingle that occurs ``w`` times has ``w`` of them. A text of fewer words
    than a shingle has one, made of all its words.
    """
    start, gram = words.grams(SHINGLE)
    text = words.text_of()[start]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    text = np.concatenate([text, short])
    gram = np.concatenate([gram, range_hashes(words.hashes, words.first[short], words.first[short + 1])])
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(fresh)
    unit = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
    return text, mix(gram + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(text: np.ndarray, area: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for texts 0 ... n-1.

    Darts fall on each unit area at a steady rate. Those up to a rank that
    should fill all coordinates are thrown; texts with a gap left get twice the
    rank. Texts without shingles keep zeros.
    """
    found = np.zeros((n, size), dtype=np.uint64)
    weight = np.bincount(text, minlength=n)
    limit = size * (math.log(size) + 3) / np.maximum(weight, 1)
    while len(text):
        at, seed, rank = text, area, np.zeros(len(text))
        keys = []
        while len(at):
            seed = mix(seed + np.uint64(0x632BE59BD9B4E019))
            rank = rank - np.log(((seed >> np.uint64(11)).astype(float) + 1) * 2.0**-53)
            near = rank < limit[at]
            at, seed, rank = at[near], seed[near], rank[near]
            place = at.astype(np.uint64) * np.uint64(size) + mix(seed) % np.uint64(size)
            # Positive floats sort like their bits; 40 of them tell darts apart.
            keys.append(place << np.uint64(40) | rank.view(np.uint64) >> np.uint64(24))
        thrown = np.sort(np.concatenate(keys))
        place = (thrown >> np.uint64(40)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
        found.reshape(-1)[place[first]] = thrown[first] & np.uint64((1 << 40) - 1)
        again = (found == 0).any(axis=1)[text]
        text, area = text[again], area[again]
        limit = limit * 2
    return found


def _sketch(part: pa.RecordBatch) -> dict[str, pa.Array]:
    words = words_of(part.column("text"), FOLDED)
    text, area = weighted_shingles(words)
    n = len(part)
    drawn = signatures(text, area, n).reshape(n, BANDS, ROWS)
    places = np.arange(BANDS * ROWS).reshape(BANDS, ROWS)
    buckets = range_hashes((mix(drawn + np.uint64(1)) + mix(places.astype(np.uint64))).reshape(-1), *(np.arange(n * BANDS + 1)[a:b] * ROWS for a, b in ((0, -1), (1, None))))
    bound = np.searchsorted(text, np.arange(n + 1))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(area))])
    filled = np.diff(bound) > 0
    return {
        "wording": pa.array((total[bound[1:]] - total[bound[:-1]]).view(np.int64), pa.int64(), mask=~filled),
        "weight": pa.array(np.diff(bound), pa.int64()),
        "buckets": ragged(buckets.view(np.int64), np.full(n, BANDS), pa.int64()),
    }


def _similarity(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """Weighted Jaccard similarity of ``text`` and ``other`` in each row."""
    sides = [weighted_shingles(words_of(part.column(c), FOLDED)) for c in ("text", "other")]
    row, area = (np.concatenate(x) for x in zip(*sides, strict=True))
    order = np.lexsort((area, row))
    row, area = row[order], area[order]
    both = np.bincount(row[1:][(row[1:] == row[:-1]) & (area[1:] == area[:-1])], minlength=len(part))
    return {"similarity": pa.array(both / np.maximum(np.bincount(row, minlength=len(part)) - both, 1), pa.float64())}


def _pairs(shared: DataFrame) -> DataFrame:
    """Members of small buckets with each other, of larger ones with the pivots."""
    small = shared.where(F.col("n").between(3, SMALL_BUCKET)).groupBy("bucket").agg(F.collect_list("node").alias("nodes"))
    each = small.select("nodes", F.explode("nodes").alias("a")).select("a", F.explode("nodes").alias("b"))
    pairs = each.unionByName(shared.select(F.explode("pivots").alias("a"), F.col("node").alias("b"))).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs of nodes whose texts are similar enough."""
    sides = texts.select(F.col("node").alias("a"), "text"), texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
    judged = map_texts(pairs.join(sides[0], "a").join(sides[1], "b"), _similarity, "similarity DOUBLE", carry=["a", "b"])
    return judged.where(F.col("similarity") >= similarity).select("a", "b")


def _areas(part: pa.RecordBatch) -> dict[str, pa.Array]:
    text, area = weighted_shingles(words_of(part.column("text"), FOLDED))
    return {"areas": ragged(area.view(np.int64), np.bincount(text, minlength=len(part)), pa.int64())}


def _unconnected(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the members of large buckets that hold
    more than one component."""
    placed = shared.where(F.col("n") > SMALL_BUCKET).select("bucket", "node").join(labels, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(split, "bucket", "left_semi").select("node", "component").distinct()


def _rare_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs from different components that can reach ``similarity``.

    Unit areas are put in one order for all texts: first those that occur in a
    single component, then from rare to frequent. Texts of weights v and w that
    are similar enough share at least s / (1 + s) * (v + w) areas, so the first
    one they share must have that many left in both texts, itself included.
    That leaves only the head of each text to join on, and few pairs to compare.
    """
    areas = map_texts(texts, _areas, "areas ARRAY<BIGINT>", carry=["node", "component"])
    areas = stored(areas.select("node", "component", F.size("areas").alias("weight"), F.explode("areas").alias("area")), "areas")
    spread = areas.groupBy("area").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = areas.join(spread.where("low <> high").select("area", "n"), "area")
    listed = common.groupBy("node", "component", "weight").agg(F.sort_array(F.collect_list(F.struct("n", "area"))).alias("common"))
    # A hair is taken off the bounds, so that rounding cannot lose a pair.
    most = F.floor(F.col("weight") * (1 - similarity) + 1e-6).cast("int") + 1 - F.col("weight") + F.size("common")
    ahead = listed.select("node", "component", "weight", F.size("common").alias("left"), F.posexplode(F.slice("common", 1, F.greatest(most, F.lit(0)))).alias("at", "entry"))
    heads = stored(ahead.select("node", "component", "weight", F.col("entry.area").alias("area"), (F.col("left") - F.col("at")).alias("left")), "heads")

    # The largest component of an area is not compared with itself.
    sizes = heads.groupBy("area", "component").agg(F.count("*").alias("n"))
    held = sizes.groupBy("area").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    held = held.select("area", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("rows"), blocks(F.col("n")).alias("columns"))
    met = stored(heads.join(held, "area"), "met")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    a = met.where("component <> main").withColumn("row", block("rows")).withColumn("column", every("columns")).alias("a")
    b = met.withColumn("column", block("columns")).withColumn("row", every("rows")).alias("b")
    enough = F.least("a.left", "b.left") * (1 + similarity) + 1e-6 >= (F.col("a.weight") + F.col("b.weight")) * similarity
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("area", "row", "column")]
    pairs = a.join(b, [*same, F.col("a.component") != F.col("b.component"), enough])
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Give each document the smallest id among those it is a near copy of.

    Documents are linked if the weighted Jaccard similarity of their five-word
    shingles is ``similarity`` or more; linked documents share a ``class_id``,
    also through others. Case and punctuation don't count. A null text, or one
    without words, is a class of its own; rows with a null id take part, and
    fall into a class with the id null only if all its ids are null. One row
    per input row; other columns are left out.

    A bucket of more than :data:`SMALL_BUCKET` members compares them with three
    pivots: the text that meets most others in all bands, which is the origin
    of a group of copies if there is one, and two drawn by hash, other ones in
    each band. Members that are still in different components are joined
    exactly, so a near copy is missed only if it shares no bucket.
    """
    keyed = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    fields = "wording BIGINT, weight BIGINT, buckets ARRAY<BIGINT>"
    sketched = stored(map_texts(keyed, _sketch, fields, carry=["doc", "key"]), "signatures")
    # One text, told by key and id, stands for all of the same wording.
    speaker = F.min(F.struct("key", "doc"))
    worded = sketched.where("wording IS NOT NULL")
    nodes = stored(worded.groupBy("wording", "weight").agg(speaker.alias("s")).select("wording", "weight", "s.key", "s.doc"), "wordings")
    same = [F.col("n.key") == F.col("t.key"), F.col("n.doc").eqNullSafe(F.col("t.doc"))]
    bands = nodes.alias("n").join(worded.alias("t"), same).select(F.col("n.key").alias("node"), F.posexplode("t.buckets").alias("band", "value"))
    members = stored(bands.select(F.xxhash64("band", "value").alias("bucket"), "node").distinct(), "members")
    crowded = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    met = members.join(crowded, "bucket")
    # The text that most others meet is their common origin, if they have one.
    central = met.groupBy("node").agg(F.sum("n").alias("meets"))
    ranked = stored(met.join(central, "node"), "ranked")
    drawn = F.struct(F.xxhash64("bucket", "node"), "node")
    three = F.array(F.max(F.struct("meets", "node"))["node"], F.min(drawn)["node"], F.max(drawn)["node"])
    pivots = ranked.groupBy("bucket").agg(F.array_distinct(three).alias("pivots"))
    shared = stored(ranked.drop("meets").join(pivots, "bucket"), "shared")

    # Texts that share a bucket are set aside once, for all comparisons.
    spoken = nodes.join(shared.select("node").distinct(), F.col("key") == F.col("node")).select("node", F.col("doc").alias("id"))
    named = keyed.join(spoken, (F.col("key") == F.col("node")) & F.col("doc").eqNullSafe(F.col("id")))
    texts = stored(named.select("node", "text").dropDuplicates(["node"]), "texts")

    links = _links(_pairs(shared), texts, similarity)
    labels = connected_components(links)
    loose = stored(texts.join(_unconnected(shared, labels), "node"), "unconnected")
    if not loose.isEmpty():
        found = stored(_links(_rare_pairs(loose, similarity), loose, similarity), "found")
        if not found.isEmpty():
            labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
    grouped = nodes.join(labels, nodes["key"] == labels["node"], "left")
    grouped = grouped.select("wording", "weight", F.coalesce("component", "key").alias("class"))
    classed = stored(sketched.select("doc", "wording", "weight").join(grouped, ["wording", "weight"], "left"), "classes")
    names = classed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc").alias("class_id"))
    named = classed.join(names, "class", "left")
    return named.select(F.col("doc").alias(doc_id), F.when(F.col("class").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, with all its columns: that of the smallest
    ``doc_id``. Rows that repeat an id, or have none, are told apart."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents")
    classes = near_duplicate_classes(numbered.select("row", "document.text"), "row")
    ids = numbered.select("row", F.col("document.doc_id").alias("doc"))
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row")).alias("first")
    chosen = classes.join(ids, "row").groupBy("class_id").agg(first).select("first.row")
    kept = numbered.join(chosen, "row", "left_semi")
    return kept.select(*(F.col("document").getField(c).alias(c) for c in docs.columns))
