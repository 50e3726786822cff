"""Keyed regression: weighted logistic models and least squares with clustered errors.

Logistic fits run in two steps.  First, rows are collapsed to design cells:
one row per (model key, distinct combination of term values) holding the
positive and negative weight mass, the row count and the squared-weight sum.
That is a single partial-and-final aggregate whose output is bounded by the
number of distinct term combinations, not by the data.  Second, Newton steps
run on the cached cells: each step is one aggregate per model key of the
gradient and the information matrix, and only those k-by-k matrices reach
the driver.  Several models (keys) are fitted in the same passes.

Least squares with unit and period fixed effects builds X'X, X'y and the
per-cluster score sums as Spark aggregates over an exploded index, then
solves the small system on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959964
KEY = "_key"


def design_cells(rows: DataFrame, terms: list[str], key: Column | str | None = None, label: str | None = "y",
                 weight: str | None = "w", pos: str | None = None, neg: str | None = None) -> DataFrame:
    """Collapse rows to (key, term values) cells with pos/neg mass, row count and sum of squared weights.

    Either ``label`` (0/1) with ``weight`` or explicit ``pos`` / ``neg``
    mass columns give each row's contribution.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    if pos is None:
        pw, nw = w * F.col(label).cast("double"), w * (1 - F.col(label).cast("double"))
    else:
        pw, nw = F.col(pos).cast("double"), F.col(neg).cast("double")
    k = (F.col(key) if isinstance(key, str) else key) if key is not None else F.lit("all")
    base = rows.select(k.cast("string").alias(KEY), *[F.col(t).cast("double").alias(t) for t in terms],
                       pw.alias("_pw"), nw.alias("_nw"), w.alias("_w"))
    return base.groupBy(KEY, *terms).agg(F.sum("_pw").alias("_pw"), F.sum("_nw").alias("_nw"),
                                         F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_sw"),
                                         F.sum(F.col("_w") * F.col("_w")).alias("_sw2"))


@dataclass
class LogitFit:
    key: str
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    iterations: int
    converged: bool
    scales: dict = field(default_factory=dict)

    def rows(self):
        se = np.sqrt(np.maximum(np.diag(self.cov), 0.0))
        out = []
        for i, t in enumerate(["intercept"] + self.terms):
            b, s = float(self.coef[i]), float(se[i])
            mean, sd = self.scales.get(t, (None, None))
            out.append({
                "key": self.key, "term": t, "coef": b, "se": s, "or": float(np.exp(b)),
                "lo": float(np.exp(b - Z95 * s)), "hi": float(np.exp(b + Z95 * s)),
                "z": b / s if s > 0 else None, "mean": mean, "sd": sd, "n": self.n,
                "converged": self.converged})
        return out


def standardize_cells(cells: DataFrame, scaled: list[str]) -> tuple[DataFrame, dict]:
    """z-score ``scaled`` terms per key with the unweighted row mean and sample SD.

    Returns the rescaled cells and {key: {term: (mean, sd)}} (small, per key).
    """
    if not scaled:
        return cells, {}
    aggs = []
    for t in scaled:
        aggs += [F.sum(F.col("_n") * F.col(t)).alias(f"s1_{t}"), F.sum(F.col("_n") * F.col(t) * F.col(t)).alias(f"s2_{t}")]
    stats = cells.groupBy(KEY).agg(F.sum("_n").alias("_N"), *aggs).collect()
    scales: dict = {}
    for r in stats:
        n = r["_N"]
        scales[r[KEY]] = {}
        for t in scaled:
            m = r[f"s1_{t}"] / n
            var = (r[f"s2_{t}"] - n * m * m) / (n - 1) if n > 1 else 0.0
            sd = float(np.sqrt(max(var, 0.0)))
            # A constant column (e.g. a term a key's model leaves out) is not rescaled.
            scales[r[KEY]][t] = (m, sd) if sd > 0 else (0.0, 1.0)
    out = cells
    for t in scaled:
        mean_map = F.create_map(*[x for k, v in scales.items() for x in (F.lit(k), F.lit(v[t][0]))])
        sd_map = F.create_map(*[x for k, v in scales.items() for x in (F.lit(k), F.lit(v[t][1]))])
        out = out.withColumn(t, (F.col(t) - F.element_at(mean_map, F.col(KEY))) / F.element_at(sd_map, F.col(KEY)))
    return out, scales


def fit_logistic(cells: DataFrame, terms: list[str], terms_by_key: dict | None = None, weight_scale: str = "none",
                 tol: float = 1e-6, max_iter: int = 100, l2: float = 0.0, scales: dict | None = None) -> dict:
    """Newton-Raphson maximum likelihood per key on design cells.

    ``weight_scale``: 'none' keeps weights, 'n_eff' rescales them to sum to
    the Kish effective size of the key's rows, 'mean1' to mean 1.  Terms not
    listed for a key in ``terms_by_key`` are left out of that key's model.
    Returns {key: LogitFit}.
    """
    cells = cells.persist()
    try:
        totals = {r[KEY]: r for r in cells.groupBy(KEY).agg(
            F.sum("_n").alias("n"), F.sum("_sw").alias("sw"), F.sum("_sw2").alias("sw2")).collect()}
        keys = sorted(totals)
        factor = {}
        for k in keys:
            t = totals[k]
            if weight_scale == "n_eff":
                factor[k] = t["sw"] / t["sw2"]
            elif weight_scale == "mean1":
                factor[k] = t["n"] / t["sw"]
            else:
                factor[k] = 1.0
        active = {k: [i for i, t in enumerate(terms) if terms_by_key is None or t in terms_by_key[k]] for k in keys}
        p = len(terms) + 1
        beta = {k: np.zeros(p) for k in keys}
        done = {k: False for k in keys}
        iters = {k: 0 for k in keys}
        last_info = {}
        for _ in range(max_iter):
            todo = [k for k in keys if not done[k]]
            if not todo:
                break
            res = _newton_partials(cells, terms, {k: beta[k] for k in todo}, factor)
            for k in todo:
                g, H = res[k]
                idx = [0] + [i + 1 for i in active[k]]
                Hs = H[np.ix_(idx, idx)]
                gs = g[idx]
                if l2 > 0:
                    pen = np.eye(len(idx)) * l2
                    pen[0, 0] = 0.0
                    gs = gs - pen @ beta[k][idx]
                    Hs = Hs + pen
                try:
                    step = np.linalg.solve(Hs, gs)
                except np.linalg.LinAlgError:
                    step = np.linalg.lstsq(Hs, gs, rcond=None)[0]
                b = beta[k].copy()
                b[idx] = b[idx] + step
                beta[k] = b
                iters[k] += 1
                last_info[k] = (Hs, idx)
                if np.max(np.abs(step)) < tol:
                    done[k] = True
        fits = {}
        for k in keys:
            Hs, idx = last_info[k]
            cov = np.full((p, p), np.nan)
            try:
                inv = np.linalg.inv(Hs)
            except np.linalg.LinAlgError:
                inv = np.linalg.pinv(Hs)
            cov[np.ix_(idx, idx)] = inv
            act_terms = [terms[i - 1] for i in idx[1:]]
            coef = beta[k][idx]
            fits[k] = LogitFit(k, act_terms, coef, inv, int(totals[k]["n"]), iters[k], done[k],
                               (scales or {}).get(k, {}))
        return fits
    finally:
        cells.unpersist()


def _newton_partials(cells: DataFrame, terms: list[str], beta: dict, factor: dict) -> dict:
    """Gradient and information matrix per key at ``beta``, summed over partitions.

    Each task reduces its cells with NumPy to one (gradient, matrix) pair per
    key; only those k-by-k partials reach the driver, where they are added.
    """
    p = len(terms) + 1
    keys = list(beta)

    def partials(batches):
        import numpy as np_
        import pandas as pd_
        acc = {}
        for pdf in batches:
            pdf = pdf[pdf[KEY].isin(keys)]
            for k, part in pdf.groupby(KEY):
                X = np_.column_stack([np_.ones(len(part))] + [part[t].to_numpy(dtype=float) for t in terms])
                fk = factor[k]
                pw = part["_pw"].to_numpy(dtype=float) * fk
                tot = pw + part["_nw"].to_numpy(dtype=float) * fk
                mu = 1.0 / (1.0 + np_.exp(-(X @ beta[k])))
                g = X.T @ (pw - tot * mu)
                H = (X * (tot * mu * (1 - mu))[:, None]).T @ X
                if k in acc:
                    acc[k] = (acc[k][0] + g, acc[k][1] + H)
                else:
                    acc[k] = (g, H)
        if not acc:
            return
        yield pd_.DataFrame({KEY: list(acc), "_g": [v[0].tolist() for v in acc.values()],
                             "_H": [v[1].ravel().tolist() for v in acc.values()]})

    schema = f"{KEY} string, _g array<double>, _H array<double>"
    out = {k: (np.zeros(p), np.zeros((p, p))) for k in keys}
    for r in cells.select(KEY, *terms, "_pw", "_nw").mapInPandas(partials, schema).collect():
        g, H = out[r[KEY]]
        out[r[KEY]] = (g + np.array(r["_g"]), H + np.array(r["_H"]).reshape(p, p))
    return out


def fits_frame(spark, fits: dict, key_name: str = "key") -> DataFrame:
    """Coefficient table of fitted models (one row per key and term)."""
    rows = [r for k in sorted(fits) for r in fits[k].rows()]
    schema = ("key string, term string, coef double, se double, `or` double, lo double, hi double, z double, "
              "mean double, sd double, n bigint, converged boolean")
    return spark.createDataFrame([tuple(r[c] for c in ["key", "term", "coef", "se", "or", "lo", "hi", "z", "mean",
                                                       "sd", "n", "converged"]) for r in rows], schema) \
        .withColumnRenamed("key", key_name)


def ols_clustered(rows: DataFrame, outcome: str, features: list[str], cluster: str) -> dict:
    """Least squares of ``outcome`` on ``features`` (plus intercept) with cluster-robust SEs.

    X'X, X'y and the per-cluster score sums are Spark aggregates; the small
    system is solved on the driver.  The small-sample factor is
    G/(G-1) * (N-1)/(N-K).
    """
    k = len(features) + 1
    x = F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features])
    base = rows.select(F.col(outcome).cast("double").alias("_y"), x.alias("_x"), F.col(cluster).alias("_g")).persist()
    try:
        pairs = base.select(F.posexplode("_x").alias("i", "xi"), "_x", "_y").select(
            "i", "xi", "_y", F.posexplode("_x").alias("j", "xj"))
        gram = pairs.groupBy("i", "j").agg(F.sum(F.col("xi") * F.col("xj")).alias("v")).collect()
        xy = base.select(F.posexplode("_x").alias("i", "xi"), "_y").groupBy("i").agg(
            F.sum(F.col("xi") * F.col("_y")).alias("v")).collect()
        XtX = np.zeros((k, k))
        for r in gram:
            XtX[r["i"], r["j"]] = r["v"]
        Xty = np.zeros(k)
        for r in xy:
            Xty[r["i"]] = r["v"]
        inv = np.linalg.pinv(XtX)
        beta = inv @ Xty
        blit = F.array(*[F.lit(float(b)) for b in beta])
        resid = F.col("_y") - F.aggregate(F.zip_with("_x", blit, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        scores = base.select("_g", resid.alias("_e"), F.posexplode("_x").alias("i", "xi")) \
            .groupBy("_g", "i").agg(F.sum(F.col("xi") * F.col("_e")).alias("s")).collect()
        n = base.count()
        groups = sorted({r["_g"] for r in scores})
        gi = {g: a for a, g in enumerate(groups)}
        S = np.zeros((len(groups), k))
        for r in scores:
            S[gi[r["_g"]], r["i"]] = r["s"]
        meat = S.T @ S
        G = len(groups)
        adj = (G / (G - 1)) * ((n - 1) / (n - k)) if G > 1 and n > k else float("nan")
        cov = adj * inv @ meat @ inv
        return {"coef": beta, "cov": cov, "n": n, "clusters": G, "terms": ["intercept"] + list(features)}
    finally:
        base.unpersist()


def normal_p(z: float) -> float:
    return 2 * (1 - NormalDist().cdf(abs(z)))
