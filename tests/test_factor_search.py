"""Best items by learned factors and popularity, compared with scoring every user against every item."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shoplytics.operators.factor_search import _GroupBounds, best_items


def _made_up(spark, n_users: int, n_items: int):
    random = np.random.default_rng(3)
    user, item = random.gamma(0.4, size=(n_users, 4)), random.gamma(0.4, size=(n_items, 4))
    user[0] = 0.0
    popular = random.random(n_items).round(1)
    owned = [sorted(random.choice(n_items, size=n, replace=False).tolist()) for n in random.integers(0, 30, n_users)]
    users = [(u, user[u].tolist(), owned[u] or None) for u in range(n_users)]
    items = [(i, item[i].tolist(), float(popular[i])) for i in range(n_items)]
    return (
        spark.createDataFrame(users, "_u int, _uf array<float>, _own array<int>"),
        spark.createDataFrame(items, "_i int, _vf array<float>, _p double"),
        user.astype("float32").astype(float), item.astype("float32").astype(float), popular, owned,
    )


def test_best_items_equal_scoring_all(spark):
    users, items, user, item, popular, owned = _made_up(spark, 300, 500)
    weights = (0.0, 0.5, 4.0)
    got = {(r["_u"], r["_weight"]): r for r in best_items(users, items, weights, 10, directions=16).collect()}
    assert len(got) == 300 * len(weights)
    for u in range(300):
        products = user[u] @ item.T
        for w, weight in enumerate(weights):
            scores = products / (products.max() or 1.0) + weight * popular
            scores[owned[u]] = -np.inf
            row = got[u, w]
            assert not set(row["_items"]) & set(owned[u]) and len(set(row["_items"])) == 10
            assert np.allclose(row["_scores"], np.sort(scores)[::-1][:10], atol=1e-5)
            assert np.allclose(row["_scores"], scores[row["_items"]], atol=1e-5)


def test_most_items_are_left_out_for_a_whole_group():
    random = np.random.default_rng(5)
    items = pd.DataFrame({"_i": np.arange(5000), "_vf": list(random.gamma(0.4, size=(5000, 4))), "_p": 0.0})
    groups = [{"_group": 4, "_blocks": 1, "_lo": [0.5, 0.5, 0.4, 0.4], "_hi": [0.6, 0.6, 0.5, 0.5]}]
    bounds = _GroupBounds(groups, [0.0])
    top = next(bounds.highest(iter([items])))
    bounds.set_highest(list(top.itertuples(index=False, name=None)))
    floors = next(bounds.lower_bounds(iter([items])))
    bounds.set_floors([(0, 0, min(floors["_best"][0]))])
    assert 16 <= len(next(bounds.candidates(iter([items])))["_is"][0]) < 250
