"""Fixed-length sequences from snapshot rows.

An entity's history becomes one row holding its time-ordered steps. Rows are
first counted per entity (a map-side combined count), so entities with more
than ``L`` rows, such as an anonymous bucket holding a large share of the
panel, are removed by a semi join before any list is collected: no group
ever collects more than ``L`` steps.

Padding rules, first match wins:

* more than ``L`` rows: no sequence
* last state active subscriber (outside test): dropped
* exactly ``L`` rows: kept as is
* first state new user: empty steps in front
* at most ``min_length - 1`` rows (outside test): dropped
* otherwise (lapsed): zero numerics in front, copies of the first step's
  categories with the state set inactive at the end, and the entity's fact
  state set inactive
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import q, sql_array
from cohortcast.operators.util import BROADCAST_ROWS, is_broadcast, materialize, small_table
from cohortcast.spec import ACTIVE_SUBSCRIBER, INACTIVE, NEW_USER, PanelSpec


# Entities with more rows than this are treated as hot keys.
HOT_ROWS = 10_000


def eligible_rows(rows: DataFrame, entity: str, max_steps: int, by: Sequence[str] = (),
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows of entities with at most ``max_steps`` rows.

    Rows are counted per entity first (combined map-side). When the kept
    entities are few they are broadcast to a semi join, so rows of other
    entities are dropped where they are read. Otherwise the few hot entities
    (more than ``HOT_ROWS`` rows, all too long anyway) are removed by a
    broadcast anti join before the shuffled semi join, so no single task
    receives a hot entity's rows; the following per-entity grouping reuses
    the semi join's partitioning.
    """
    keys = [*by, entity]
    counts = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "entity-counts")
    ok = small_table(counts.where(F.col("_n") <= max_steps).select(*keys), broadcast_rows)
    if is_broadcast(ok):
        return rows.join(ok, keys, "left_semi")
    hot = small_table(counts.where(F.col("_n") > max(HOT_ROWS, max_steps)).select(*keys), broadcast_rows)
    return rows.join(hot, keys, "left_anti").join(ok, keys, "left_semi")


def value_hash(spec: PanelSpec) -> Column:
    """Hash of the values of a history row with packed ``numerics``.

    Spark's hash passes over nulls, so their places are hashed as well.
    """
    empty = F.concat(F.transform("numerics", lambda v: v.isNull()), F.array(*[F.col(c).isNull() for c in spec.categories]))
    return F.xxhash64(spec.time, spec.loaded, "numerics", *spec.categories, empty)


def short_histories(rows: DataFrame, entity: str, max_steps: int, row_hash: str) -> DataFrame:
    """Entities with at most ``max_steps`` distinct rows, told apart by ``row_hash``.

    Only ids and hashes are shuffled, and an entity's repeats are removed before
    its rows are counted.
    """
    counts = rows.select(entity, row_hash).distinct().groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") <= max_steps).select(entity)


def assemble_sequences(history: DataFrame, spec: PanelSpec) -> DataFrame:
    """One row per entity with 1 to ``L`` history rows: ``n``, ``times``,
    ``numerics`` (value, trials, tenure, counters per step, nulls kept) and
    ``categories`` (the six category values per step), ordered by time and
    then load time. A missing middle date is closed up."""
    step = F.expr(f"struct({q(spec.time)} AS t, {q(spec.loaded)} AS l, {sql_array(spec.numerics, 'DOUBLE')} AS x, "
                  f"{sql_array(spec.categories, 'STRING')} AS c)")
    rows = eligible_rows(history, spec.entity, spec.history)
    seq = rows.groupBy(spec.entity).agg(F.sort_array(F.collect_list(step)).alias("_s"))
    return seq.select(spec.entity, F.size("_s").alias("n"),
                      F.transform("_s", lambda s: s["t"]).alias("times"),
                      F.transform("_s", lambda s: s["x"]).alias("numerics"),
                      F.transform("_s", lambda s: s["c"]).alias("categories"))


def front_pad(steps: Column, n: Column, length: int, fill: Column) -> Column:
    """``length - n`` copies of ``fill`` followed by ``steps``."""
    return F.concat(F.array_repeat(fill, F.greatest(F.lit(length) - n, F.lit(0))), steps)


def back_pad(steps: Column, n: Column, length: int, fill: Column) -> Column:
    return F.concat(steps, F.array_repeat(fill, F.greatest(F.lit(length) - n, F.lit(0))))


def zero_step(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), width)


def with_channel(step: Column, index: int, value: Column) -> Column:
    """A copy of the array ``step`` with element ``index`` (0-based) replaced."""
    return F.transform(step, lambda x, i: F.when(i == index, value).otherwise(x))


def pad_numeric(seq: DataFrame, spec: PanelSpec, col: str = "numerics") -> DataFrame:
    """Left-pad numeric steps with zero vectors to exactly ``L`` steps."""
    width = len(spec.numerics)
    return seq.select(spec.entity, front_pad(F.col(col), F.size(col), spec.history, zero_step(width)).alias(col))


def first_state(col: str, spec: PanelSpec) -> Column:
    return F.element_at(F.element_at(F.col(col), 1), spec.funnel_index + 1)


def last_state(col: str, spec: PanelSpec) -> Column:
    return F.element_at(F.element_at(F.col(col), -1), spec.funnel_index + 1)


def pad_new_users(seq: DataFrame, spec: PanelSpec, col: str = "categories") -> DataFrame:
    """Short histories that start as a new user get ``L - n`` all-null steps
    in front."""
    n = F.size(col)
    empty = F.array_repeat(F.lit(None).cast("string"), len(spec.categories))
    return (seq.where((n < spec.history) & (first_state(col, spec) == NEW_USER))
            .select(spec.entity, front_pad(F.col(col), n, spec.history, empty).alias(col)))


def pad_lapsed_users(seq: DataFrame, spec: PanelSpec, col: str = "categories") -> DataFrame:
    """Other short histories get ``L - n`` copies of their first step, with
    the state set inactive, appended; the observed steps are unchanged and
    the fact state becomes inactive."""
    n = F.size(col)
    first = F.element_at(F.col(col), 1)
    filler = with_channel(first, spec.funnel_index, F.lit(INACTIVE))
    fs = first_state(col, spec)
    return (seq.where((n < spec.history) & (fs.isNull() | (fs != NEW_USER)))
            .select(spec.entity, back_pad(F.col(col), n, spec.history, filler).alias(col),
                    F.lit(INACTIVE).alias("fact_funnel")))


def sequence_outcome(n: Column, first_funnel: Column, last_funnel: Column, is_test: Column,
                     length: int = 12, min_length: int = 10) -> Column:
    """Which padding rule applies to an entity, first match wins."""
    return (F.when(n > length, F.lit("too_long"))
            .when(~is_test & (last_funnel == F.lit(ACTIVE_SUBSCRIBER)), F.lit("dropped_active"))
            .when(n == length, F.lit("full"))
            .when(first_funnel == F.lit(NEW_USER), F.lit("padded_new_user"))
            .when(~is_test & (n < min_length), F.lit("dropped_lapsed"))
            .otherwise(F.lit("padded_lapsed")))


def entity_stats(rows: DataFrame, spec: PanelSpec, by: Sequence[str] = ("cohort", "split")) -> DataFrame:
    """Per entity: ``n`` rows, first and last funnel state (by time, then load
    time). Plain aggregates, combined map-side, so entities of any size are
    summarised without collecting their rows."""
    key = F.struct(F.col(spec.time), F.col(spec.loaded), F.col(spec.funnel))
    return rows.groupBy(*by, spec.entity).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(key).getField(spec.funnel).alias("first_funnel"),
        F.max(key).getField(spec.funnel).alias("last_funnel"))


def sequence_audit(rows: DataFrame, spec: PanelSpec, min_length: int = 10) -> DataFrame:
    """Entities per split, history length and padding outcome."""
    st = entity_stats(rows, spec)
    outcome = sequence_outcome(F.col("n"), F.col("first_funnel"), F.col("last_funnel"),
                               F.col("split") == "test", spec.history, min_length)
    return (st.withColumn("outcome", outcome).groupBy("split", "n", "outcome")
            .agg(F.count(F.lit(1)).alias("entities")))


def drop_short_lapsed(rows: DataFrame, spec: PanelSpec, min_length: int = 10) -> DataFrame:
    """Entities kept by the short-history rule: outside the test split, a
    history shorter than ``min_length`` (and than ``L``) that does not start
    as a new user is dropped."""
    st = entity_stats(rows, spec)
    first_new = F.coalesce(F.col("first_funnel") == NEW_USER, F.lit(False))
    drop = (F.col("split") != "test") & (F.col("n") < spec.history) & (F.col("n") < min_length) & ~first_new
    return st.where(~drop).select(spec.entity, "split", F.col("n").cast("bigint"), "first_funnel")


def build_sequences(rows: DataFrame, spec: PanelSpec, vocab_sizes: DataFrame, inactive_codes: DataFrame,
                    label_col: str = "scaled_labels", min_length: int = 10, align: bool = False,
                    row_hash: str | None = None) -> DataFrame:
    """One fixed ``L``-step sequence per entity from prepared rows.

    Repeated rows count once. ``row_hash`` names a column that tells rows apart
    which scaling and imputing made equal. An entity's distinct rows are gathered,
    so leave out entities with very many of them (see :func:`short_histories`).

    ``rows`` are scaled, imputed rows with ``cohort``, ``split``, a
    ``numerics`` array, codes, raw categories and a label array. ``vocab_sizes`` has per cohort an array
    ``k`` of vocabulary sizes (the code of null and unseen values), and
    ``inactive_codes`` the funnel code of the inactive state. Output per
    entity: ``kind`` (full, new_user, lapsed), ``codes`` ``L x C``,
    ``numerics`` ``L x N``, ``labels`` (the last row's scaled labels) and
    the last row's time and categories as facts. By default a lapsed
    entity's zero numerics go in front while its inactive codes are appended;
    ``align`` appends both, so steps stay aligned.
    """
    L = spec.history
    step = F.expr(f"struct({q(spec.time)} AS t, {q(spec.loaded)} AS l, numerics AS x, "
                  f"{sql_array(spec.codes, 'INT')} AS k, {sql_array(spec.categories)} AS c, "
                  f"{q(label_col)} AS y, {q(row_hash) if row_hash else 'NULL'} AS h)")
    steps = F.sort_array(F.array_distinct(F.collect_set(step)))
    seq = rows.groupBy("cohort", "split", spec.entity).agg(steps.alias("_s"))
    seq = seq.join(vocab_sizes, "cohort", "left").join(inactive_codes, "cohort", "left")
    n = F.size("_s")
    first, last = F.element_at("_s", 1), F.element_at("_s", -1)
    fi = spec.funnel_index
    first_f, last_f = first["c"][fi], last["c"][fi]
    is_test = F.col("split") == "test"
    outcome = sequence_outcome(n, first_f, last_f, is_test, L, min_length)
    seq = seq.withColumn("_o", outcome).where(F.col("_o").isin("full", "padded_new_user", "padded_lapsed"))
    kind = (F.when(F.col("_o") == "full", F.lit("full"))
            .when(F.col("_o") == "padded_new_user", F.lit("new_user")).otherwise(F.lit("lapsed")))
    xs = F.transform("_s", lambda s: s["x"])
    ks = F.transform("_s", lambda s: s["k"])
    zeros = zero_step(len(spec.numerics))
    numerics = front_pad(xs, n, L, zeros)
    if align:
        numerics = F.when(F.col("_o") == "padded_lapsed", back_pad(xs, n, L, zeros)).otherwise(numerics)
    lapsed_fill = with_channel(first["k"], fi, F.col("_inactive"))
    codes = (F.when(F.col("_o") == "full", ks)
             .when(F.col("_o") == "padded_new_user", front_pad(ks, n, L, F.col("_k")))
             .otherwise(back_pad(ks, n, L, lapsed_fill)))
    facts = [last["c"][i].alias(c) for i, c in enumerate(spec.categories)]
    facts[fi] = F.when(F.col("_o") == "padded_lapsed", F.lit(INACTIVE)).otherwise(last_f).alias(spec.funnel)
    return seq.select("cohort", spec.entity, "split", last["t"].alias(spec.time), *facts,
                      kind.alias("kind"), codes.alias("codes"), numerics.alias("numerics"),
                      last["y"].alias("labels"))


def drop_value_channel(seq: DataFrame, col: str = "numerics") -> DataFrame:
    """Remove the first channel (current value) from every step."""
    return seq.withColumn(col, F.transform(col, lambda s: F.slice(s, 2, F.size(s) - 1)))


def filter_last_state(seq: DataFrame, state: str = ACTIVE_SUBSCRIBER, keep: bool = False,
                      funnel: str = "funnel") -> DataFrame:
    """Drop (``keep=False``) or keep only entities whose fact state is
    exactly ``state``."""
    same = F.col(funnel).eqNullSafe(F.lit(state))
    return seq.where(same if keep else ~same)
