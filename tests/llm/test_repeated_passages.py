"""Removal of repeated passages against a search over all windows, on built texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from eventide.llm.full_text_index import FullTextIndex
from eventide.llm.repeated_passages import cut_batch, remove_repeats, repeats_in_shard


def without_repeats(docs, length):
    """doc_id, words left, words and words removed, judged window by window."""
    split = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, words in split:
        for at in range(len(words) - length + 1):
            key = tuple(words[at:at + length])
            first[key] = min(first.get(key, i), i) if i is not None else first.get(key, float("inf"))
    out = []
    for i, words in split:
        gone = {at + j for at in range(len(words) - length + 1) if i is not None and first[tuple(words[at:at + length])] < i for j in range(length)}
        out.append((i, b" ".join(w for j, w in enumerate(words) if j not in gone).decode(), len(words), len(gone)))
    return out


@pytest.mark.parametrize("length", [13, 3])
def test_against_all_windows(spark, length):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(200)] + ["Größe", "価格", "same"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [text(n) for n in (12, 13, 14, 40, 300)]
    docs = []
    for i in range(120):
        parts = [text(rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), text(rng.randrange(20))]
        docs.append((i * 3 - 30, rng.choice(["  ", " ", "\n"]).join(w for part in parts for w in part)))
    docs += [(1001, docs[0][1]), (1002, docs[0][1]), (1003, None), (1004, ""), (1005, "\t \n"), (1006, "same " * 2000), (1007, "same " * 40),
             (1008, "Same " * 40), (1009, " ".join(shared[1])), (1010, " ".join(shared[4]) + " "), (None, docs[0][1])]
    rows = [(i, t, "text", 1) for i, t in docs]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id int, text string, spans string, n_words int").repartition(5)
    got = [tuple(r) for r in remove_repeats(frame, length).collect()]
    assert sorted(got, key=str) == sorted(without_repeats(docs, length), key=str)
    assert sum(r[3] for r in got) > 5000


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    codes = np.concatenate([np.append(rng.integers(1, 9, n), 0) for n in (50, 1, 7, 300, 64)])
    index = FullTextIndex(codes, 4)
    for length in (1, 2, 4):
        starts = np.array([i for i in range(len(codes) - length) if codes[i:i + length].all()])
        runs, low, high = index.find(codes, starts, length)
        found = {int(s): sorted(index.suffixes[a:b].tolist()) for s, a, b in zip(starts[runs], low, high)}
        for s in starts:
            places = [int(t) for t in starts if (codes[t:t + length] == codes[s:s + length]).all()]
            assert found.get(int(s), [int(s)]) == places


def test_a_shard_is_searched_in_parts():
    """Memory depends on the words searched at a time, not on all 800,000 words of the shard."""
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 1 << 30, 2000)) for _ in range(200)]
    texts += [f"{i} {text} {i}" for i, text in enumerate(texts)]
    sent = pd.DataFrame([row for i in (0, 200) for row in cut_batch(pd.DataFrame({"doc_id": range(i, i + 200), "text": texts[i:i + 200]}), 13, 1)])
    tracemalloc.start()
    found = repeats_in_shard(sent[sent["shard"] == 0], 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["doc_id"].nunique() == 200
    assert peak < 80 << 20
