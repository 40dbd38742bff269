"""The genetic algorithm against plain best fit, where best fit leaves room."""

import numpy as np

from tidewater.llm import packing


def test_evolution_needs_fewer_sequences_than_best_fit(monkeypatch):
    random = np.random.default_rng(1)
    lengths = random.integers(1000, 2000, 2000)
    fitted = packing.best_fit(lengths, np.zeros(len(lengths), int), np.arange(len(lengths)), 4096)
    evolved = packing.evolve(lengths, [], 4096, np.random.default_rng(2))
    assert np.bincount(evolved, lengths).max() <= 4096 and len(evolved) == len(lengths)
    assert evolved.max() < fitted.max() - 10
    # Without crossover the first plans are all there is.
    monkeypatch.setattr(packing, "crossover", lambda lengths, plan, *_: plan)
    assert packing.evolve(lengths, [], 4096, np.random.default_rng(2)).max() > evolved.max()
