import numpy as np

from riskframe.operators.shape_boosting import fit_shapes


def sample(n=6000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[rng.random(n) < 0.1, 3] = np.nan
    logit = np.sin(2 * x[:, 0]) * 2 + 2.5 * ((x[:, 1] > 0) ^ (x[:, 2] > 0)) - 1 + np.isnan(x[:, 3])
    return x, (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float), logit


def auc(score, y):
    rank = np.empty(len(y))
    rank[np.argsort(score)] = np.arange(len(y))
    return (rank[y == 1].mean() - (y.sum() - 1) / 2) / (len(y) - y.sum())


def test_recovers_curves_and_pairs_on_unseen_rows():
    x, y, _ = sample()
    new, new_y, truth = sample(seed=2)
    model = fit_shapes(x, y, list("abcd"))
    assert auc(model.logit(new), new_y) > auc(truth, new_y) - 0.02
    assert (1, 2) in [f for f, _ in model.terms]
    plain = fit_shapes(x, y, list("abcd"), pairs=0)
    assert auc(plain.logit(new), new_y) < auc(model.logit(new), new_y) - 0.03


def test_directions_hold():
    x, y, _ = sample()
    model = fit_shapes(x, y, list("abcd"), directions={"a": 1})
    for features, scores in model.terms:
        if 0 in features:
            assert features == (0,) and (np.diff(scores[1:]) >= -1e-12).all()


def test_constant_and_tiny_inputs():
    model = fit_shapes(np.full((5, 2), 3.0), np.array([1.0, 1, 1, 1, 1]), ["a", "b"])
    assert np.isfinite(model.logit(np.array([[3.0, np.nan]]))).all()
