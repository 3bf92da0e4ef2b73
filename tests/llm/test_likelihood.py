"""The two-sided language model against slow arithmetic, and what its scores depend on."""

import numpy as np
import pytest

from panelspark.llm import likelihood as model

RANDOM = np.random.default_rng(3)


@pytest.fixture(scope="module")
def network():
    start = model.WindowNetwork.untrained(RANDOM.integers(0, 50, model.CELLS))
    return model.WindowNetwork(start.weights + RANDOM.normal(0, 0.2, len(start.weights)))


def slow_log_probability(network, around, cell):
    """One word at a time, from the definition of a softmax over groups and one over a group's members."""
    table, into, shift, out, inner = (p.astype(float) for p in network.parts)
    hidden = np.append(np.tanh(into @ np.concatenate([table[a] for a in around]) + shift[:, 0]), 1)
    group, member = divmod(cell, model.MEMBERS)
    groups, members = np.exp(out @ hidden), np.exp(inner[group] @ hidden)
    return np.log(groups[group] / groups.sum()) + np.log(members[member] / members.sum())


def test_probabilities_equal_the_slow_ones(network):
    around = RANDOM.integers(0, model.CELLS + 1, (300, 2 * model.SIDE))
    cells = RANDOM.integers(0, model.CELLS, 300)
    slow = [slow_log_probability(network, a, c) for a, c in zip(around, cells)]
    assert np.allclose(network.log_probabilities(around, cells), slow, atol=1e-4)


def test_probabilities_of_all_words_sum_to_one(network):
    around = np.tile(RANDOM.integers(0, model.CELLS, 2 * model.SIDE), (model.CELLS, 1))
    assert np.exp(network.log_probabilities(around, np.arange(model.CELLS))).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_equal_measured_slopes(network):
    around, cells = RANDOM.integers(0, 40, (50, 2 * model.SIDE)), RANDOM.integers(0, 200, 50)
    slopes = np.concatenate([g.ravel() for g in network.gradients(around, cells)])
    cuts = np.cumsum([0, *(np.prod(s) for s in model.SHAPES)])
    steepest = [start + np.abs(slopes[start:end]).argmax() for start, end in zip(cuts, cuts[1:])]

    def loss(at, change):
        moved = network.weights.copy()
        moved[at] += change
        shifted = model.WindowNetwork(moved)
        return -np.mean([slow_log_probability(shifted, a, c) for a, c in zip(around, cells)])

    for at in steepest:
        assert slopes[at] == pytest.approx((loss(at, 1e-2) - loss(at, -1e-2)) / 2e-2, rel=0.01)


def test_swapped_words_of_one_group_change_the_score(spark):
    # made-up texts whose few words all belong to the group of the commonest ones
    table = [(i, " one two three four" * 100) for i in range(50)] + [(90, " two one three four" * 100)]
    found = {r["doc_id"]: r["per_word"] for r in model.pseudo_likelihood(
        spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found[0] > found[90]
