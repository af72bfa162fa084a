"""Texts as numbers for the hidden Markov model."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash

from pitwall.llm import hmm


def test_each_distinct_word_is_hashed_once(monkeypatch):
    texts = [" The cat\tthe  DOG\n", None, "", "É dog é the", "cat " * 50]
    hashed, plain = [], xxhash.xxh3_64_intdigest
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", lambda word: hashed.append(word) or plain(word))
    got = hmm.Tokens.read(pa.array(texts))
    assert sorted(hashed) == sorted([b"\n", *(w.encode() for w in ("the", "cat", "dog", "É", "é"))])
    words = [w for t in texts for w in [*(t or "").encode().lower().split(), b"\n"]]
    assert got.hashes[got.which].tolist() == [plain(w) for w in words]
    assert got.sizes.tolist() == [5, 1, 1, 5, 51]


def test_a_training_pass_holds_the_states_of_some_texts_at_a_time(monkeypatch):
    random = np.random.default_rng(1)
    sizes = random.integers(1, 60, 2000)
    classes = random.integers(0, hmm.ENDINGS, sizes.sum())
    model = hmm.warm_model(["one two three " * 30], np.zeros(0, np.uint64))

    def learned(held):
        monkeypatch.setattr(hmm, "HELD_TOKENS", held)
        tracemalloc.start()
        found = model.forward(classes, sizes, learn=True)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, peak

    (whole, most), (parts, least) = learned(10**9), learned(2000)
    assert least < most / 4
    for a, b in zip(whole, parts):
        np.testing.assert_allclose(a, b, rtol=1e-9)


def test_texts_are_read_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(hmm, "PIECE_BYTES", 10)
    texts = ["four", None, "seven77", "", "x" * 35, "end"]
    parts = [p.to_pylist() for p in hmm.pieces(pa.array(texts))]
    assert [t for p in parts for t in p] == texts
    assert len(parts) > 2 and all(sum(len(t or "") for t in p[1:]) < 10 for p in parts)
