"""Quality rules whose cutoffs are certified on labelled documents.

Every document is measured; a rule rejects documents whose measure lies beyond
a cutoff. For each language, labelled good documents tell how many a cutoff
would wrongly reject. The rules are certified together: their cutoffs form one
sequence of ever stricter rule sets, and a set is used only if an exact binomial
test shows that its false rejection rate is below the allowed one. Sets are
tested up to the first failure, which needs no correction; the risk is shared
among languages. A small part of the good documents, which takes no part in the
tests, puts the cutoffs in order, so that harmful ones come last.

Everything runs as column expressions: one pass measures the texts, and the
cutoffs come from counts per language, rule and grid step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.stages import stored

MEASURES = ("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_capitals")
BLANK = r"[ \t\n\x0B\f\r]+"
BLANKS = " \t\n\x0b\x0c\r"
#: Words of a window that counts as repeated when it occurs twice in a text.
WINDOW = 8
#: Good documents that all rules together may reject, and the risk that a
#: language exceeds this.
FALSE_REJECTIONS, RISK = 0.01, 0.05
#: Share of the good documents that put the cutoffs in order.
ORDERING = 0.1
#: Per rule: the measure, high when bad, and its grid of cutoffs from mild to strict.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", [1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05]),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", [0.9, 0.7, 0.5, 0.3, 0.2, 0.1]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.9, 0.7, 0.5, 0.3, 0.2, 0.1]),
    "long_words": ("word_chars / greatest(n_words, 1)", [40, 20, 15, 12, 10, 8]),
    "capitals": ("n_capitals / greatest(word_chars, 1)", [0.9, 0.7, 0.5, 0.3, 0.2, 0.1]),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``use``."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words within windows that occur at least twice."""
    count = F.size(words)

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        beside = lambda s, k, step: F.get(s, k + step)["h"]
        twice = lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == beside(s, k, -1), F.lit(False)) | F.coalesce(x["h"] == beside(s, k, 1), F.lit(False)))
        starts = lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"]))
        # Each window adds what the one before it leaves uncovered.
        new = lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), at - F.coalesce(F.get(p, k - 1), F.lit(-WINDOW)))), F.lit(0), lambda a, b: a + b
        )
        full = let(ordered, lambda s: let(starts(s), new))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(full)

    windows = F.transform(F.sequence(F.lit(1), count - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(count <= WINDOW, 0).otherwise(let(windows, covered))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every text, as named in :data:`MEASURES`.

    Words are runs of anything but white space; a line counts as repeated if it
    has a word and equals an earlier one. Null counts as empty, and all
    measures of an empty text are 0. Input columns called like a measure are
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(BLANKS))
    words = F.when(F.length(inner) > 0, F.split(inner, BLANK)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    of_words = lambda w: [F.size(w), F.length(F.array_join(w, "")), _repeat_words(w)]
    of_lines = lambda x: [F.size(x), F.size(x) - F.size(F.array_distinct(x))]
    count = lambda characters: F.length(body) - F.length(F.regexp_replace(body, characters, ""))
    named = lambda values, names: F.struct(*(v.cast("long").alias(n) for v, n in zip(values, names, strict=True)))
    kept = [F.col(c) for c in docs.columns if c.lower() not in MEASURES]
    parts = docs.select(
        F.struct(*kept).alias("row"),
        let(words, lambda w: named(of_words(w), MEASURES[:3])).alias("words"),
        let(lines, lambda x: named(of_lines(x), MEASURES[3:5])).alias("lines"),
        named([count(r"[#*$%&|<>]+"), count(r"\p{Lu}+")], MEASURES[5:]).alias("characters"),
    )
    return parts.select("row.*", "words.*", "lines.*", "characters.*")


def _at_most(errors: Column, n: Column, rate: float) -> Column:
    """Probability of ``errors`` or fewer among ``n`` at the given error rate,
    summed term by term in logarithms."""
    odds = F.lit(rate / (1 - rate))
    first = F.struct((n * F.log(F.lit(1 - rate))).alias("term"), F.exp(n * F.log(F.lit(1 - rate))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    # At or above the expected number of errors the test cannot pass.
    steps = F.when(errors > 0, F.sequence(F.lit(1), errors.cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.when(errors >= n * rate, 1.0).otherwise(F.aggregate(steps, first, add, lambda s: s["sum"]))


def certified_cutoffs(good: DataFrame, stratum: str = "lang", draw: Column | None = None) -> DataFrame:
    """The cutoffs of the strictest safe rule set, per stratum.

    ``good`` holds measured documents known to be good. ``draw`` is a number
    from 0 to 1 for each that has nothing to do with its text (random by
    default) and tells which of them order the cutoffs. Returns ``stratum`` and
    one column per rule; null means that no cutoff is proven safe, as in strata
    with few labels.
    """
    steps = [(rule, measure, float(c), depth) for rule, (measure, grid) in RULES.items() for depth, c in enumerate(grid)]
    beyond = F.array(*(F.expr(measure) > cutoff for _, measure, cutoff, _ in steps))
    orders = (F.rand(17) if draw is None else draw) < ORDERING
    rows = stored(good.select(F.col(stratum).alias("stratum"), orders.alias("orders"), beyond.alias("beyond")), "good-documents")
    harm = [F.count(F.when(F.col("orders") & F.get("beyond", F.lit(i)), 1)) for i in range(len(steps))]
    order = F.array_sort(F.array(*(F.struct(n.alias("harm"), F.lit(s[3]).alias("depth"), F.lit(i).alias("step")) for i, (n, s) in enumerate(zip(harm, steps, strict=True)))))
    orderings = stored(rows.groupBy("stratum").agg(F.transform(order, lambda s: s["step"]).alias("order")), "orderings")

    # The first set that rejects a document; all later ones do so too.
    first = F.array_position(F.transform("order", lambda i: F.get("beyond", i)), True)
    tested = rows.where("NOT orders").alias("r").join(orderings.alias("o"), F.col("r.stratum").eqNullSafe(F.col("o.stratum")))
    tested = tested.select("o.stratum", "order", first.alias("first"))
    wrong = F.array(*(F.count(F.when(F.col("first").between(1, k + 1), 1)) for k in range(len(steps))))
    counts = stored(tested.groupBy("stratum", "order").agg(F.count("*").alias("n"), wrong.alias("wrong")), "false-rejections")
    level = RISK / max(1, orderings.count())
    failed = F.transform("wrong", lambda errors: _at_most(errors, F.col("n"), FALSE_REJECTIONS) > level)
    passed = F.coalesce(F.nullif(F.array_position(failed, True), F.lit(0)) - 1, F.lit(len(steps))).cast("int")
    safe = counts.select("stratum", F.slice("order", F.lit(1), passed).alias("safe"))

    def strictest(rule: str) -> Column:
        cutoffs = F.array(*(F.lit(c if name == rule else None).cast("double") for name, _, c, _ in steps))
        return F.array_min(F.transform("safe", lambda i: F.get(cutoffs, i))).alias(rule)

    return stored(safe.select("stratum", *map(strictest, RULES)), "cutoffs")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure documents (``doc_id``, ``text`` and ``stratum``) and decide
    which to keep.

    ``labels`` (``doc_id``, ``quality``) certifies the cutoffs with the
    documents of quality 1. ``base_failed`` marks texts of fewer than 20 words
    and those with over 30% of words in repeated windows; ``failed_rules``
    lists the rules that reject a document, ``kept`` is true without either.
    Strata may be null; a document without a label is judged all the same, and
    repeated rows are judged alike.
    """
    too_short, too_repetitive = F.col("n_words") < 20, 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    narrow = measured(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")).drop("text")
    rows = stored(narrow.withColumn("base_failed", too_short | too_repetitive), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    draw = F.pmod(F.xxhash64(F.lit("order"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    cutoffs = certified_cutoffs(rows.where("NOT base_failed").join(good, "doc_id", "left_semi"), "stratum", draw)
    failing = [F.when(F.expr(measure) > F.col(rule), F.lit(rule)) for rule, (measure, _) in RULES.items()]
    judged = rows.alias("r").join(cutoffs.alias("c"), F.col("r.stratum").eqNullSafe(F.col("c.stratum")), "left")
    failed = judged.select("r.*", F.array_compact(F.array(*failing)).alias("failed_rules"))
    return failed.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: measures, and the verdicts of the fixed and certified rules."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    return judge(docs, labels).select(*columns)
