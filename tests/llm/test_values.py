"""Values of corpus jobs and of the classifiers' updates against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gamelake.llm import linear, queries


def test_updates_follow_the_regularised_leader():
    spec = linear.LinearSpec(grams=((0,),), bits=5, epochs=3, alpha=0.4, beta=1.0, l1=0.3, l2=0.7)
    rng = random.Random(1)
    rows = [(sorted(rng.sample(range(32), 4)), rng.randrange(2)) for _ in range(60)]
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        free = i == 32  # the constant term has no L1 penalty
        if abs(z[i]) <= (0 if free else spec.l1):
            return 0.0
        return -(z[i] - (0 if free else math.copysign(spec.l1, z[i]))) / ((spec.beta + math.sqrt(n[i])) / spec.alpha + spec.l2)

    for _ in range(spec.epochs):
        for features, label in rows:
            own = {i: weight(i) for i in [*features, 32]}
            error = 1 / (1 + math.exp(-sum(own.values()))) - label
            for i, w in own.items():
                rate = (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / spec.alpha
                z[i] += error - rate * w
                n[i] += error**2
    packed = [np.array(f, np.int32).tobytes() for f, _ in rows]
    batch = pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array([y for _, y in rows])], names=["features", "label"])
    found = next(linear._updates(spec)(iter([batch])))
    got = dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist(), strict=True))
    assert got == pytest.approx({i: weight(i) for i in range(33) if weight(i)})
    assert 0 < len(got) < 33


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_benchmark_matches_on_whole_tables(spark, folder, request):
    base = request.getfixturevalue(folder)
    windows = defaultdict(set)
    for item in queries.read(spark, base, "benchmark").collect():
        words = _words(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    want = []
    for doc in queries.read(spark, base, "documents").collect():
        words, hit, items = _words(doc["text"]), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.append((doc["doc_id"], len(words), len(hit), len(items), digest, bool(hit)))
    got = [tuple(r) for r in queries.benchmark_matches(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[5] for w in want)
