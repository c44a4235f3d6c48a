"""Find credentials in text: known forms, and strings that look random.

Known forms are found by pattern. Other long strings are put through a battery
of randomness tests for the encoding they seem to use: are all characters
equally frequent, do high and low characters alternate as often as by chance,
and is each character independent of the one before? Words and identifiers fail
such tests, keys pass. As short strings fail by chance more easily, strings are
ruled out per length class at a controlled false discovery rate, which bounds
the share of real keys among what is dismissed.

All steps are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.quality_rules import let
from cohortcast.llm.stages import stored

#: Kind, pattern, and the length that the last group (or else the match) needs.
#: Longer fixed minima are part of the pattern where this finds the same.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Character sets in the order they are tried; a string uses the first that holds all of it.
ENCODINGS = (
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)
FALSE_DISCOVERIES = 0.05
_SPAN = "struct<start:int,rank:int,end:int,found:string>"


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals under ``add``, which ignores a null second value.

    Each step adds the total that ends twice as far back, so the work grows with
    the number of values times its logarithm.
    """
    reach = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda d: d < F.size(values))
    return F.aggregate(reach, values, lambda x, d: F.transform(x, lambda v, i: add(v, F.get(x, i - d))))


def _spans(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Matches of ``pattern`` with their positions in characters.

    The pieces between the matches tell where each match starts.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def located(found: Column) -> Column:
        inner = found if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match))
        ends = _running(steps, lambda v, before: v + F.coalesce(before, F.lit(0)))
        rows = F.filter(F.arrays_zip(ends.alias("end"), found.alias("match"), inner.alias("inner")), lambda r: F.length(r["inner"]) >= least)
        span = lambda r: F.struct((r["end"] - F.length(r["match"])).alias("start"), F.lit(rank).alias("rank"), r["end"].alias("end"), r["match"].alias("found"))
        return F.when(F.size(found) == 0, none).otherwise(F.transform(rows, span))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _apart(strings: Column, known: Column) -> Column:
    """The ``strings`` that share no character with a ``known`` span.

    Both are swept in order of position: a string is apart if no span that
    starts before the string's end reaches beyond its start.
    """
    ends = F.transform(strings, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("known"), s["start"].alias("other"), s.alias("span")))
    starts = F.transform(known, lambda k: F.struct(k["start"].alias("at"), F.lit(1).alias("known"), k["end"].alias("other"), k.alias("span")))

    def swept(events: Column) -> Column:
        reached = _running(F.transform(events, lambda e: e["known"] * e["other"]), F.greatest)
        rows = F.arrays_zip(events.alias("event"), reached.alias("reached"))
        free = F.filter(rows, lambda r: (r["event"]["known"] == 0) & (r["reached"] <= r["event"]["other"]))
        return F.transform(free, lambda r: r["event"]["span"])

    return F.when((F.size(strings) == 0) | (F.size(known) == 0), strings).otherwise(let(F.array_sort(F.concat(ends, starts)), swept))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to four decimals."""
    return 1 / (1 + F.exp(F.least(F.lit(300.0), 0.07056 * z * z * z + 1.5976 * z)))


def randomness(text: Column) -> Column:
    """The chance that a random string looks at least as regular as ``text``."""
    alphabet = F.coalesce(*(F.when(F.length(F.translate(text, a, "")) == 0, F.lit(a)) for a in ENCODINGS), F.lit(ENCODINGS[-1]))

    def battery(letters: Column) -> Column:
        size, n = F.length(letters).cast("double"), F.length(text).cast("double")
        squares = F.aggregate(
            F.array_distinct(F.split(text, "")),
            F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)),
        )
        uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        def ordered(x: Column) -> Column:
            add = lambda a, b: a + b
            total = lambda values: F.aggregate(values, F.lit(0.0), add)
            high = F.transform(x, lambda v: (v > size / 2).cast("double"))

            def runs(h: Column) -> Column:
                up = total(h)
                down = n - up
                seen = 1 + total(F.transform(h, lambda v, i: F.when(v != F.get(h, i - 1), 1.0).otherwise(0.0)))
                mean = 2 * up * down / n + 1
                return F.when(up * down < n, 9.0).otherwise(F.abs(seen - mean) / F.sqrt((mean - 1) * (mean - 2) / (n - 1)))

            def serial(mean: Column) -> Column:
                spread = total(F.transform(x, lambda v: (v - mean) * (v - mean)))
                shared = total(F.transform(x, lambda v, i: F.coalesce((v - mean) * (F.get(x, i - 1) - mean), F.lit(0.0))))
                return F.when(spread == 0, 9.0).otherwise(F.abs(shared / spread + 1 / n) * F.sqrt(n))

            return F.least(2 * _tail(let(high, runs)), 2 * _tail(let(total(x) / n, serial)))

        place = F.transform(F.split(text, ""), lambda c: F.instr(letters, c).cast("double"))
        return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), let(place, ordered)))

    return let(alphabet, battery)


def dismissal_limits(candidates: DataFrame) -> dict[int, float]:
    """Per length class, the chance up to which strings are ruled out.

    The Benjamini-Hochberg rule over counts in steps of a quarter power of two;
    a class spans a power of two of length, so there are few of both.
    """
    step = F.least(F.lit(400), F.floor(-4 * F.log2(F.greatest("chance", F.lit(1e-300))))).cast("int")
    counts = candidates.groupBy("length_class", step.alias("step")).agg(F.count("*").alias("n"))
    below = Window.partitionBy("length_class").orderBy(F.desc("step"))
    whole = Window.partitionBy("length_class")
    ranked = counts.select("length_class", F.pow(F.lit(2.0), -F.col("step") / 4).alias("limit"), F.sum("n").over(below).alias("k"), F.sum("n").over(whole).alias("m"))
    safe = ranked.where(F.col("limit") <= FALSE_DISCOVERIES * F.col("k") / F.col("m"))
    return {r.length_class: r.limit for r in safe.groupBy("length_class").agg(F.max("limit").alias("limit")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Locate secrets in every text.

    Returns ``doc_id`` with ``known`` (spans of known forms) and ``random``
    (spans of other strings that pass as random): arrays of ``start``,
    ``rank`` (the position of the kind in :data:`KINDS`, or one more), ``end``
    and the ``found`` string. Positions count characters from 0, ends are
    exclusive. Null counts as empty and gives empty arrays, as does a text
    without secrets. Other columns are left out; repeated rows repeat.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.array_sort(F.concat(*(_spans(body, p, g, least, k) for k, (_, p, g, least) in enumerate(KINDS))))
    rows = docs.select(F.col(doc_id).alias("doc"), known.alias("known"), _spans(body, RANDOM, 0, 20, len(KINDS)).alias("strings"))
    tested = F.transform(
        _apart(F.col("strings"), F.col("known")),
        lambda s: F.struct(s.alias("span"), randomness(s["found"]).alias("chance"), F.floor(F.log2(F.length(s["found"]))).cast("int").alias("length_class")),
    )
    scanned = stored(rows.select("doc", "known", tested.alias("tested")), "spans")
    limits = dismissal_limits(scanned.select(F.inline("tested")))
    passes = lambda t: t["chance"] > F.coalesce(*(F.when(t["length_class"] == c, F.lit(v)) for c, v in limits.items()), F.lit(0.0))
    random = F.transform(F.filter("tested", passes), lambda t: t["span"])
    return scanned.select(F.col("doc").alias(doc_id), "known", random.alias("random"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, a digest of the known forms' spans, and
    all spans as text."""
    names = F.array(*(F.lit(k[0]) for k in KINDS), F.lit("random"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda k: F.size(F.filter("known", lambda s: s["rank"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, (name, *_) in enumerate(KINDS)]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.array_sort(F.concat("known", "random"))).alias("spans")
    )
