"""Additive group-effect models: fit, predict and score.

A model predicts ``mu + b1[k1] + ... + bm[km]``.  Effect ``j`` on key ``kj``
is fitted on the residual left by the effects it depends on:

    b[v] = sum(residual over training rows with key v) / (count + lambda)

A *sequential* effect depends on all effects before it; a *marginal* one
only on the mean.  Lambda 0 gives plain group means of the residual.

Grids of lambda values share one pass over the data: an effect fitted for a
grid of S lambdas carries S columns ``b0 .. b{S-1}``, and residuals and
predictions carry one column per grid slot.  Effects are small tables keyed
by their key column; they are written to shared storage, never collected.

An effect fitted for a grid on a one-column residual (the user effect after
the unshrunk film effect) differs between slots only by its denominator, so
it is stored as ``(key, n, sum)`` and expanded to the slot columns after the
lookup join.  Its key may be as many as the rows (users), so the join
shuffles; this way the shuffle moves three columns instead of one per slot.

Several models can be fitted side by side over one table: with grouping
columns ``by`` (such as a cross-validation fold), every effect is keyed by
``(*by, key)`` and rows only meet the effects of their own group.

Keys listed in ``NULL_SAFE_KEYS`` may be null; a null key forms its own
group and matches the null key on lookup.  An unseen key gives a null
effect, so its prediction is null.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric import workspace

NULL_SAFE_KEYS = frozenset({"genres", "release_year", "title"})

GRID = "grid"


@dataclass(frozen=True)
class Effect:
    """A fitted effect: ``table`` has the key column, ``n`` and ``b0 .. b{slots-1}``.

    ``sums``, when set, holds the same effect as the key column, ``n`` and
    ``_s0``, with ``b{s} = _s0 / (n + lams[s])``.  Both tables also hold the
    grouping columns ``by``.
    """

    eid: tuple
    key: str
    table: DataFrame = field(compare=False, hash=False)
    slots: int = 1
    sums: DataFrame | None = field(default=None, compare=False, hash=False)
    lams: tuple = ()
    by: tuple = ()

    def at_slot(self, s: int) -> "Effect":
        if self.slots == 1:
            return self
        t = self.table.select(*self.by, self.key, "n", F.col(f"b{s}").alias("b0"))
        return Effect(self.eid + (("slot", s),), self.key, t, 1, by=self.by)


@dataclass(frozen=True)
class AdditiveModel:
    """``mu`` is the mean: a number, or the name of a column holding it per row."""

    mu: object
    effects: tuple = ()
    grid: tuple = (0.0,)

    @property
    def slots(self) -> int:
        return len(self.grid)

    def at_slot(self, s: int) -> "AdditiveModel":
        return AdditiveModel(self.mu, tuple(e.at_slot(s) for e in self.effects), (self.grid[s],))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _mu_sql(mu) -> str:
    return _q(mu) if isinstance(mu, str) else f"CAST({float(mu)!r} AS DOUBLE)"


def _mu_cols(mu) -> list[str]:
    return [mu] if isinstance(mu, str) else []


def _join_cond(df: DataFrame, t: DataFrame, e: Effect, tag: str):
    cond = df[e.key].eqNullSafe(t[f"{tag}_k"]) if e.key in NULL_SAFE_KEYS else df[e.key] == t[f"{tag}_k"]
    for j, b in enumerate(e.by):
        cond = (df[b] == t[f"{tag}_g{j}"]) & cond
    return cond


def _join_effect(df: DataFrame, e: Effect, tag: str) -> DataFrame:
    """Left-join the effect columns ``{tag}_0 .. {tag}_{slots-1}`` onto ``df``."""
    group = [f"{_q(b)} AS {tag}_g{j}" for j, b in enumerate(e.by)]
    if e.sums is not None and e.slots > 1:
        t = e.sums.selectExpr(*group, f"{_q(e.key)} AS {tag}_k", f"n AS {tag}_n", f"_s0 AS {tag}_t")
        joined = df.join(t, _join_cond(df, t, e, tag), "left")
        expand = [f"{tag}_t / ({tag}_n + CAST({float(lam)!r} AS DOUBLE)) AS {tag}_{s}" for s, lam in enumerate(e.lams)]
        return joined.selectExpr(*[_q(c) for c in df.columns], *expand)
    cols = [f"b{s} AS {tag}_{s}" for s in range(e.slots)]
    t = e.table.selectExpr(*group, f"{_q(e.key)} AS {tag}_k", *cols)
    joined = df.join(t, _join_cond(df, t, e, tag), "left")
    return joined.drop(f"{tag}_k", *[f"{tag}_g{j}" for j in range(len(e.by))])


def accumulate(df: DataFrame, model: AdditiveModel, start: str, op: str, prefix: str) -> DataFrame:
    """Add columns ``{prefix}{s}`` = start ``op`` (each effect), per slot.

    ``start`` is a SQL expression and ``op`` is ``+`` or ``-``.  The running
    value stays one column while the effects joined so far have one slot,
    so a shuffle join on a large key (users) moves narrow rows; it widens to
    one column per slot at the first grid effect.  After each lookup join
    the running values are projected at once.  Expressions are built as SQL
    text so that a wide grid costs one call per projection.
    """
    S = model.slots
    keep = [_q(c) for c in df.columns]
    width = 1
    out = df.selectExpr(*keep, f"{start} AS {prefix}0")
    for i, e in enumerate(model.effects):
        tag = f"_e{i}"
        out = _join_effect(out, e, tag)
        new_width = S if (e.slots > 1 or width > 1) else 1
        running = [
            f"{prefix}{s if width > 1 else 0} {op} {tag}_{s if e.slots > 1 else 0} AS {prefix}{s}"
            for s in range(new_width)
        ]
        out = out.selectExpr(*keep, *running)
        width = new_width
    if width < S:
        out = out.selectExpr(*keep, *[f"{prefix}0 AS {prefix}{s}" for s in range(S)])
    return out


def residuals(df: DataFrame, model: AdditiveModel, label: str = "rating") -> DataFrame:
    """Columns ``_r{s}`` = label - prediction of ``model`` at slot s."""
    return accumulate(df, model, f"{_q(label)} - {_mu_sql(model.mu)}", "-", "_r")


def predictions(df: DataFrame, model: AdditiveModel, prefix: str = "pred") -> DataFrame:
    """Columns ``{prefix}{s}`` = mu + effects; null when any key is unseen."""
    return accumulate(df, model, _mu_sql(model.mu), "+", prefix)


def predictions_of_any(df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Column ``pred`` = mu + effects, where an unseen key adds 0.

    The struct ``known`` tells for each key whether the model has seen its value.
    """
    out = df
    for i, e in enumerate(model.effects):
        out = _join_effect(out, e, f"_e{i}")
    pred = " + ".join([_mu_sql(model.mu), *[f"coalesce(_e{i}_0, 0D)" for i in range(len(model.effects))]])
    known = ", ".join(f"'{e.key}', _e{i}_0 IS NOT NULL" for i, e in enumerate(model.effects))
    return out.selectExpr(*[_q(c) for c in df.columns], f"{pred} AS pred", f"named_struct({known}) AS known")


@dataclass(frozen=True)
class Spread:
    """Which models each row trains, where a row trains several.

    ``models`` is SQL for an array with a struct of grouping column and mean per
    model, made from ``column``.  Rows are repeated per model within a task only:
    they are shuffled by ``many``, the key with about as many values as rows,
    before that.
    """

    column: str
    models: str
    many: str


def models_sql(group: str, mu: str, means: list[tuple[int, float]], trains: str) -> str:
    """SQL for the models, given with their means, for which ``trains`` holds."""
    structs = ", ".join(f"named_struct('{group}', {g}, '{mu}', {float(m)!r}D)" for g, m in means)
    trains = trains.replace(group, f"m.{group}", 1)
    return f"filter(CAST(array({structs}) AS array<struct<{group}: int, {mu}: double>>), m -> {trains})"


def residual_slots(model: AdditiveModel) -> int:
    return model.slots if any(e.slots > 1 for e in model.effects) else 1


def _lams(lam, grid, slots):
    if lam == GRID:
        return [float(grid[s]) for s in range(slots)]
    return [float(lam)] * slots


@dataclass(frozen=True)
class Remainder:
    """What a model's first ``depth`` effects leave of the label, summed up by the keys still to be fitted.

    ``table`` has one row per value of each of ``keys`` and one per pair of
    values of two of them, with the number of rows ``n`` and the sum ``_rest``.
    An effect kept as ``sums`` comes last; the rows per value are then divided
    by its count ``_n`` and hold the total ``_sum`` of its sums, from which
    ``starts`` gives the residual per slot as SQL.
    """

    table: DataFrame
    depth: int
    starts: tuple
    keys: tuple

    def per(self, *keys: str) -> DataFrame:
        """Sums per value of one key, or counts per pair of values of two."""
        columns = (*self.keys, "_n")
        wanted = {*keys, "_n"} if len(keys) == 1 else set(keys)
        missing = sum(2 ** (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in wanted)
        return self.table.where(F.col("_gid") == F.lit(missing))


def _trained(train: DataFrame, label: str, mu, cols: list, by: tuple, spread: Spread | None) -> DataFrame:
    """The rows with their grouping columns and mean, repeated per model that they train."""
    if spread is None:
        return train.select(label, *_mu_cols(mu), *by, *cols)
    rows = train.select(label, spread.column, *cols)
    if spread.many in cols:
        rows = rows.repartition(spread.many)
    return rows.selectExpr(_q(label), f"inline({spread.models})", *map(_q, cols))


def sum_remainder(
    train: DataFrame, parent: AdditiveModel, keys, label: str = "rating", by: tuple = (), spread: Spread | None = None
) -> Remainder:
    last = parent.effects[-1]
    wide = last.sums is not None and last.slots > 1
    first = AdditiveModel(parent.mu, parent.effects[: -1 if wide else None])
    cols = sorted({*keys, *(e.key for e in parent.effects)} - set(by))
    starts = ("_rest",)
    left, counts = "_r0", ["0L AS _n", "0D AS _sum"]
    if spread and last.key == spread.many:
        # One row per value of the key holds its effect in every model.
        values = F.struct(F.col(by[0]), F.struct("n", F.col("_s0" if wide else "b0").alias("b")))
        lookup = (last.sums if wide else last.table).groupBy(last.key).agg(F.map_from_entries(F.collect_list(values)).alias("_of"))
        rows = train.select(label, spread.column, *cols).join(lookup, last.key, "left")
        cols = [*by, *_mu_cols(parent.mu), *(c for c in cols if c != last.key)]
        rows = rows.selectExpr("*", f"inline({spread.models})").selectExpr(
            *map(_q, (label, *cols)), f"_of[{_q(by[0])}].n AS _u_0", f"_of[{_q(by[0])}].b AS _u_1"
        )
        rest = residuals(rows, AdditiveModel(parent.mu, parent.effects[:-1]), label)
        left = "_r0" if wide else "_r0 - _u_1"
    else:
        rest = residuals(_trained(train, label, parent.mu, cols, by, spread), first, label)
        if wide:
            narrow = last.sums.select(*by, F.col(last.key), F.col("n").alias("b0"), F.col("_s0").alias("b1"))
            rest = _join_effect(rest, Effect(last.eid, last.key, narrow, 2, by=by), "_u")
    if wide:
        counts = ["_u_0 AS _n", "_u_1 AS _sum"]
        starts = tuple(f"_rest - _sum / (_n + CAST({float(lam)!r} AS DOUBLE))" for lam in last.lams)
    rest = rest.selectExpr(*(_q(c) for c in (*by, *keys)), f"{left} AS _rest", *counts)
    single, pairs = [[*by, k, "_n"] for k in keys], list(combinations(keys, 2))
    sets = single if spread else single + [[*by, *pair] for pair in pairs]
    # The grouping columns lead every set, so they never add to grouping_id.
    sums = rest.groupingSets(sets, *by, *keys, "_n").agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("n"), F.sum("_rest").alias("_rest"), F.sum("_sum").alias("_sum")
    )
    if spread and pairs:
        # Rows of a pair of values are counted once, then their number goes to each model.
        shared = train.groupingSets([[spread.column, *pair] for pair in pairs], spread.column, *keys)
        shared = shared.agg(F.grouping_id().alias("_gid"), F.count("*").alias("n"))
        shared = shared.selectExpr(f"inline({spread.models})", *map(_q, keys), "_gid * 2 + 1 AS _gid", "n")
        sums = sums.unionByName(shared.drop(*_mu_cols(parent.mu)), allowMissingColumns=True)
    return Remainder(workspace.materialize(sums, "remainder"), len(parent.effects), starts, tuple(keys))


def fit_remainder(
    remainder: Remainder, parent: AdditiveModel, children: list[tuple[str, object]], parent_eid: tuple, name: str = "effect", by: tuple = ()
) -> list[Effect]:
    """Fit sibling effects from the sums of a remainder, without its rows.

    The rows of a value share its effect, so what an effect takes from the sum of
    another key's value follows from the number of rows that the two values share.
    """
    R = residual_slots(parent)
    starts = remainder.starts if len(remainder.starts) > 1 else remainder.starts * R
    effects = []
    for key, lam in children:
        parts = remainder.per(key).selectExpr(*map(_q, by), _q(key), "n", *[f"{x} AS _s{s}" for s, x in enumerate(starts)])
        for e in parent.effects[remainder.depth :]:
            shared = _join_effect(remainder.per(e.key, key), e, "_e")
            taken = [f"-n * _e_{s if e.slots > 1 else 0} AS _s{s}" for s in range(R)]
            parts = parts.unionByName(shared.selectExpr(*map(_q, by), _q(key), "0L AS n", *taken))
        sums = parts.groupBy(*by, key).agg(F.sum("n").alias("n"), *[F.expr(f"sum(_s{s}) AS _s{s}") for s in range(R)])
        slots = parent.slots if (R > 1 or lam == GRID) else 1
        lams = _lams(lam, parent.grid, slots)
        bs = [f"_s{s if R > 1 else 0} / (n + CAST({lams[s]!r} AS DOUBLE)) AS b{s}" for s in range(slots)]
        table = workspace.materialize(sums.selectExpr(*map(_q, by), _q(key), "n", *bs), f"{name}-{key}")
        effects.append(Effect(parent_eid + ((key, lam),), key, table, slots, by=by))
    return effects


def fit_children(
    train: DataFrame,
    parent: AdditiveModel,
    children: list[tuple[str, object]],
    parent_eid: tuple,
    label: str = "rating",
    name: str = "effect",
    by: tuple = (),
    spread: Spread | None = None,
) -> list[Effect]:
    """Fit sibling effects on the residual of ``parent`` in one pass.

    ``children`` lists ``(key, lam)`` with ``lam`` a number or ``GRID``.  One
    key is a plain grouped aggregate; several share one grouping-sets
    aggregate, so the residual is computed and shuffled once for all.
    Effects are keyed by the grouping columns ``by`` and their key.
    """
    by = tuple(by)
    keys = [k for k, _ in children]
    R = residual_slots(parent)
    cols = sorted((set(keys) | {e.key for e in parent.effects}) - set(by))
    res = residuals(_trained(train, label, parent.mu, cols, by, spread), parent, label)
    sums = [F.expr(f"sum(_r{s}) AS _s{s}") for s in range(R)]
    count = F.expr("count(1) AS n")
    out_slots = [parent.slots if (R > 1 or lam == GRID) else 1 for _, lam in children]

    def finish(tbl: DataFrame, key: str, lam, slots: int) -> DataFrame:
        lams = _lams(lam, parent.grid, slots)
        bs = [f"_s{s if R > 1 else 0} / (n + CAST({lams[s]!r} AS DOUBLE)) AS b{s}" for s in range(slots)]
        return tbl.selectExpr(*[_q(b) for b in by], _q(key), "n", *bs)

    def effect(tbl: DataFrame, key: str, lam, slots: int) -> Effect:
        eid = parent_eid + ((key, lam),)
        if R == 1 and slots > 1:
            compact = tbl.select(*by, key, "n", "_s0")
            lams = tuple(_lams(lam, parent.grid, slots))
            return Effect(eid, key, finish(compact, key, lam, slots), slots, compact, lams, by)
        return Effect(eid, key, finish(tbl, key, lam, slots), slots, by=by)

    if len(children) == 1:
        key, lam = children[0]
        agg = res.groupBy(*by, key).agg(count, *sums)
        if R == 1 and out_slots[0] > 1:
            return [effect(workspace.materialize(agg, f"{name}-{key}"), key, lam, out_slots[0])]
        table = workspace.materialize(finish(agg, key, lam, out_slots[0]), f"{name}-{key}")
        return [Effect(parent_eid + ((key, lam),), key, table, out_slots[0], by=by)]
    m = len(keys)
    # The grouping columns lead every set, so they never add to grouping_id.
    agg = res.groupingSets([[*by, k] for k in keys], *by, *keys).agg(F.grouping_id().alias("_gid"), count, *sums)
    whole = workspace.materialize(agg, f"{name}-sets")
    effects = []
    for i, (key, lam) in enumerate(children):
        gid = (2**m - 1) - 2 ** (m - 1 - i)
        part = whole.where(F.col("_gid") == F.lit(gid))
        effects.append(effect(part, key, lam, out_slots[i]))
    return effects


class Fitter:
    """Fits and remembers effects over one training table.

    Effects are identified by the chain of ``(key, lam)`` steps that produce
    them, so models sharing a prefix (item, then item+user, ...) fit that
    prefix once.
    """

    def __init__(self, train: DataFrame, train_id: str, label: str = "rating", grid=(0.0,), mu=None, by=(), few=(), spread=None):
        """``mu`` may name a column of ``train`` holding each row's mean; by
        default it is the mean of ``label`` over ``train``.  ``by`` names
        grouping columns that key every effect, one model per group.
        ``few`` names keys with few values however many rows there are: once
        only such keys remain to be fitted, the residuals of the others are
        summed up by them, so all rows are read once for all these keys.
        ``spread`` tells which groups a row trains, if not the one it names."""
        self.few = tuple(few)
        self.spread = spread
        self.train = train
        self.train_id = train_id
        self.label = label
        self.by = tuple(by)
        self.grid = tuple(float(g) for g in grid)
        self._mu = mu
        self._effects: dict[tuple, Effect] = {}

    @property
    def mu(self) -> float:
        if self._mu is None:
            spark = self.train.sparkSession

            def build():
                return self.train.agg(F.avg(self.label)).first()[0]

            self._mu = workspace.remembered(spark, ("mu", self.train_id, self.label), build)
        return self._mu

    def _memo_key(self, eid):
        # An effect whose chain holds no grid step is the same for every grid.
        grid = self.grid if any(lam == GRID for _, lam in eid) else None
        return ("effect", self.train_id, self.label, self.by, grid, eid)

    def _known(self, eid):
        if eid in self._effects:
            return self._effects[eid]
        spark = self.train.sparkSession
        hit = workspace.remembered(spark, self._memo_key(eid), lambda: None)
        if hit is not None:
            self._effects[eid] = hit
        return hit

    def _store(self, e: Effect):
        self._effects[e.eid] = e
        spark = self.train.sparkSession
        full = (spark.sparkContext.applicationId,) + self._memo_key(e.eid)
        with workspace._lock:
            workspace._memo[full] = e

    def model_of(self, chain: tuple) -> AdditiveModel:
        """Sequential model of a chain of (key, lam) steps, fitting what is missing."""
        self.ensure([chain[:i] for i in range(1, len(chain) + 1)])
        effects = tuple(self._effects[chain[:i]] for i in range(1, len(chain) + 1))
        return AdditiveModel(self.mu, effects, self.grid)

    def marginal(self, steps: list[tuple[str, object]]) -> AdditiveModel:
        """Model whose effects are each fitted on rating minus the mean."""
        self.ensure([(s,) for s in steps])
        return AdditiveModel(self.mu, tuple(self._effects[(s,)] for s in steps), self.grid)

    def ensure(self, chains: list[tuple]) -> None:
        """Fit every chain and its prefixes, siblings sharing one pass per level."""
        needed = set()
        for c in chains:
            for i in range(1, len(c) + 1):
                needed.add(tuple(c[:i]))
        for depth in range(1, max((len(c) for c in needed), default=0) + 1):
            level = sorted((c for c in needed if len(c) == depth and self._known(c) is None), key=repr)
            by_parent: dict[tuple, list] = {}
            for c in level:
                by_parent.setdefault(c[:-1], []).append(c[-1])
            for parent_chain, steps in by_parent.items():
                parent = AdditiveModel(
                    self.mu, tuple(self._effects[parent_chain[:i]] for i in range(1, len(parent_chain) + 1)), self.grid
                )
                remainder = self._remainder(parent, parent_chain, [k for k, _ in steps])
                if remainder is None:
                    fitted = fit_children(self.train, parent, steps, parent_chain, self.label, by=self.by, spread=self.spread)
                else:
                    fitted = fit_remainder(remainder, parent, steps, parent_chain, by=self.by)
                for e in fitted:
                    self._store(e)

    def _remainder(self, parent: AdditiveModel, chain: tuple, keys: list[str]) -> Remainder | None:
        """Summed residuals to fit ``keys`` on, if they and the last steps of ``chain`` have few values."""
        depth = max((i + 1 for i, (k, _) in enumerate(chain) if k not in self.few), default=0)
        if not depth or not set(keys) <= set(self.few) or any(e.slots > 1 for e in parent.effects[: depth - 1]):
            return None
        first = AdditiveModel(parent.mu, parent.effects[:depth], parent.grid)
        return workspace.remembered(
            self.train.sparkSession,
            ("remainder", self.few) + self._memo_key(chain[:depth]),
            lambda: sum_remainder(self.train, first, self.few, self.label, self.by, self.spread),
        )


def _width_rank(e: Effect) -> int:
    if e.slots == 1:
        return 0
    return 1 if e.sums is not None else 2


def predictions_of_models(df: DataFrame, models: dict, label: str = "rating", by: tuple = ()) -> DataFrame:
    """Predictions of many models side by side: ``_p{m}_{s}`` for model ``m`` (by position) and slot ``s``.

    Each distinct effect is looked up once.  ``label`` and ``by`` are kept.
    """
    by = list(by)
    effects: dict[tuple, Effect] = {}
    for m in models.values():
        for e in m.effects:
            effects.setdefault(e.eid, e)
    # Narrow lookups first: a join that shuffles (a key as many as the rows)
    # then moves rows before they carry one column per slot.
    order = sorted(effects, key=lambda eid: (_width_rank(effects[eid]), effects[eid].key, repr(eid)))
    tags = {eid: f"_x{j}" for j, eid in enumerate(order)}
    keys = sorted({e.key for e in effects.values()} | {b for e in effects.values() for b in e.by})
    mus = sorted({m.mu for m in models.values() if isinstance(m.mu, str)})
    out = df.select(label, *by, *mus, *[k for k in keys if k not in by])
    for eid in order:
        out = _join_effect(out, effects[eid], tags[eid])
    preds = []
    for mi, m in enumerate(models.values()):
        for s in range(m.slots):
            p = " + ".join([_mu_sql(m.mu)] + [f"{tags[e.eid]}_{s if e.slots > 1 else 0}" for e in m.effects])
            preds.append(f"{p} AS _p{mi}_{s}")
    return out.selectExpr(_q(label), *[_q(b) for b in by], *preds)


def sum_errors(
    df: DataFrame,
    models: dict,
    label: str = "rating",
    clamp: dict | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Score many models in one pass over ``df``.

    ``models`` maps a name to an :class:`AdditiveModel`; ``clamp`` maps a
    name to ``(lo, hi)`` bounds applied to its predictions.  Each distinct
    effect is looked up once.  Returns one row per (``by`` values, model,
    slot): ``model, slot, sse, n_scored, n``.
    """
    clamp = clamp or {}
    by = list(by or [])
    single = {name: m for name, m in models.items() if m.slots == 1}
    parts = [_sum_grid_errors(df, name, m, label, clamp.get(name), by) for name, m in models.items() if m.slots > 1]
    if not single:
        return reduce(DataFrame.unionByName, parts)
    # Predictions are projected first (the clamp reuses the sum once), then
    # one aggregate takes the counts and squared errors of every column.
    out = predictions_of_models(df, single, label, by)
    aggs = ["count(1) AS n"]
    structs = []
    for mi, name in enumerate(single):
        q = _clamped_sql(f"_p{mi}_0", clamp.get(name))
        aggs.append(f"count(_p{mi}_0) AS _c{mi}")
        aggs.append(f"sum(power(({q}) - {_q(label)}, 2)) AS _q{mi}")
        structs.append(f"named_struct('model', {_text(name)}, 'slot', 0, 'sse', _q{mi}, 'n_scored', _c{mi}, 'n', n)")
    exprs = [F.expr(a) for a in aggs]
    total = out.groupBy(*by).agg(*exprs) if by else out.agg(*exprs)
    return reduce(DataFrame.unionByName, parts, total.selectExpr(*[_q(b) for b in by], f"inline(array({', '.join(structs)}))"))


def _text(value: str) -> str:
    return "'" + value.replace("'", "\\'") + "'"


def _clamped_sql(value: str, bounds) -> str:
    if bounds is None:
        return value
    lo, hi = (f"CAST({float(v)!r} AS DOUBLE)" for v in bounds)
    return f"CASE WHEN {value} > {hi} THEN {hi} WHEN {value} < {lo} THEN {lo} ELSE {value} END"


def _sum_grid_errors(df: DataFrame, name: str, model: AdditiveModel, label: str, bounds, by: list[str]) -> DataFrame:
    """Errors of one model at every slot of its grid, in the columns of :func:`sum_errors`.

    A row looks up each effect once, as one array over the slots, and is
    repeated per slot only on its way into the sums.  So the expressions stay
    as short for a long grid as for a short one: the JVM runs very long
    generated methods without compiling them, many times slower.
    """
    keys = {e.key: None for e in model.effects} | dict.fromkeys(_mu_cols(model.mu))
    out = df.select(label, *by, *[k for k in keys if k not in by])
    terms = {}
    for i, e in sorted(enumerate(model.effects), key=lambda x: _width_rank(x[1])):
        if e.slots == 1:
            value, terms[i] = "b0", f"_e{i}_0"
        elif e.sums is not None:
            value, terms[i] = "struct(n, _s0 AS s)", f"_e{i}_0.s / (_e{i}_0.n + _lam)"
        else:
            value, terms[i] = f"array({', '.join(f'b{s}' for s in range(e.slots))})", f"_e{i}_0[_slot]"
        table = (e.table if e.sums is None or e.slots == 1 else e.sums).selectExpr(*map(_q, (*e.by, e.key)), f"{value} AS b0")
        out = _join_effect(out, Effect(e.eid, e.key, table, by=e.by), f"_e{i}")
    grid = f"array({', '.join(f'{lam!r}D' for lam in model.grid)})"
    slots = out.selectExpr("*", f"posexplode({grid}) AS (_slot, _lam)")
    pred = " + ".join([_mu_sql(model.mu), *(terms[i] for i in range(len(model.effects)))])
    slots = slots.selectExpr(*map(_q, (label, *by)), "_slot AS slot", f"{pred} AS _p")
    error = F.expr(f"sum(power(({_clamped_sql('_p', bounds)}) - {_q(label)}, 2))")
    sums = slots.groupBy(*by, "slot").agg(error.alias("sse"), F.count("_p").alias("n_scored"), F.count("*").alias("n"))
    if not by:
        # Without any row there is still a result per slot.
        every = df.sparkSession.range(model.slots).select(F.col("id").cast("int").alias("slot"))
        sums = every.join(sums, "slot", "left").fillna(0, ["n_scored", "n"])
    return sums.select(*by, F.lit(name).alias("model"), "slot", "sse", "n_scored", "n")


def rmse_column(strict: bool = True):
    """RMSE from ``sse``, ``n_scored`` and ``n``; strict gives null if any row is unscored."""
    if strict:
        return F.when((F.col("n_scored") == F.col("n")) & (F.col("n") > 0), F.sqrt(F.col("sse") / F.col("n")))
    return F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored")))
