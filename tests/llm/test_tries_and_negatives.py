"""Conversation tries, byte-pair encoding and hard negatives, against plain Python."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from genowatch.llm import conversations as C
from genowatch.llm.bpe import TrieEncoder, decoded, encoded
from genowatch.llm.negatives import Bucket, best_rows, hard_negatives
from genowatch.llm.tokens import read_vocabulary

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_subtree_totals_match_a_walk():
    pick = random.Random(1)
    for n in (1, 2, 7, 60, 400):
        parents = [-1] + [pick.choice([i - 1, pick.randrange(-1, i)]) for i in range(1, n)]
        weights = [[pick.randrange(100) for _ in range(n)] for _ in range(2)]
        want = [list(w) for w in weights]
        for node in reversed(range(n)):
            if parents[node] >= 0:
                for total in want:
                    total[parents[node]] += total[node]
        assert C.subtree_totals(parents, *weights) == want


# Made-up chat turns: shared and equal beginnings, nulls, repeated turns and an empty text.
TURNS = [(c, t, "user", text) for c in range(1, 9) for t, text in enumerate(["hello", "how are you", f"bye {c % 3}"][:c % 4])] + [
    (20, None, None, None), (20, 1, "user", "hello"), (21, 0, "user", "hello"), (21, 0, "user", "hello"), (22, 0, "user", ""), (None, 0, "user", "lost")]


@pytest.mark.parametrize("width, together", [(4096, 10_000), (2, 1)])
def test_prefix_trie_matches_all_prefixes(spark, monkeypatch, width, together):
    monkeypatch.setattr(C, "WIDTH", width)
    monkeypatch.setattr(C, "TURNS_TOGETHER", together)
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, node string")
    begun = C.prefixes(turns, spark.createDataFrame([(30,), (4,)], "conv_id long"))
    full = defaultdict(list, {30: [], 4: []})
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0)):
        if conv_id is not None:
            full[conv_id].append((role or "", text or ""))
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv_id, own in full.items():
        ends[tuple(own)].append(conv_id)
        for d in range(len(own) + 1):
            nodes[tuple(own[:d])].append(conv_id)
    want = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        want.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(m[:-1] == node for m in nodes if m),
                  len(childless), sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)))
    got = C.prefix_trie(begun)
    assert {tuple(r)[1:] for r in got.collect()} == want and got.count() == len(want)
    digests = {r["sha256"] for r in C.id_digests(C.ending_conversations(begun), "node", "conv_id").collect()}
    assert digests == {hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for ids in ends.values()}


def test_empty_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.prefix_trie(C.prefixes(turns)).collect() == []


def test_trie_encoding_equals_the_library():
    pick = random.Random(2)
    letters = "aaab  bcdé'’sStTheinr.,\n\t 1ö2<|>endoftext İKÅ 你好́ ßẞ😀\x00"
    texts = ["".join(pick.choices(letters, k=pick.randrange(80))) for _ in range(3000)]
    texts += [None, "", " ", "<|endoftext|>", "a" * 3000, "the" * 700 + " end", "don't we'll", "word " * 5000]
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    encoder = TrieEncoder(read_vocabulary(WORDS))
    for _ in range(2):  # the second time from what it remembers
        for text, ids in zip(texts, encoder.encode_each(texts)):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
            assert encoder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_encoding_as_columns(spark):
    docs = spark.createDataFrame([(1, "Hello, wörld"), (2, None), (3, "")], "doc_id long, text string")
    rows = docs.withColumn("ids", encoded("text", WORDS)).withColumn("back", decoded("ids", WORDS)).orderBy("doc_id").collect()
    assert rows[0]["back"] == "hello</w> ,</w> w ör ld</w>".encode().decode().replace("ö", "Ã¶")
    assert [(r["ids"], r["back"]) for r in rows[1:]] == [(b"", ""), (b"", "")]
    assert docs.limit(0).withColumn("ids", encoded("text", WORDS)).collect() == []


def _negatives(rows, every):
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])) for i, (_, v) in usable.items()}
    out = set()
    for a in (i for i in usable if i % every == 0):
        scores = {i: int(whole[a] @ whole[i]) for i in usable if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if usable[i][0] == usable[a][0]][:5]:
            near = [i for i in ranked if usable[i][0] != usable[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("bucket_rows", [4096, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr("genowatch.llm.negatives.BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr("genowatch.llm.negatives.BLOCK_ANCHORS", 9)
    make = np.random.default_rng(3)
    centres = make.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] * make.uniform(0.2, 3) + make.normal(scale=0.4, size=8)).tolist(), int(make.integers(3))) for i in range(200)]
    same = [1.0] * 8
    rows += [(200 + i, same, i % 2) for i in range(30)] + [(5, rows[5][1], 0), (400, [0.0] * 8, 1), (401, [2.0, 1.0], 1), (402, [], 0),
             (403, None, 1), (404, same, None), (None, same, 1), (405, [float("nan")] * 8, 1), (406, [1.0, None], 1), (410, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    got = [tuple(r) for r in hard_negatives(frame, anchor_every=10).collect()]
    assert len(got) == len(set(got)) and set(got) == _negatives(rows, 10) and len(got) > 100
    assert hard_negatives(frame.limit(0)).collect() == []


def test_queries_of_one_anchor_look_its_vectors_up_once():
    make = np.random.default_rng(5)
    looked_up = []

    class Counted(Bucket):
        def reaching(self, anchor, length, least):
            looked_up.append(least)
            return super().reaching(anchor, length, least)

    vectors = np.floor(make.normal(size=(90, 6)) * 256)
    vectors[60:, 1:] = 0  # these point along one coordinate, so ranges leave most of them out
    buckets = [Counted(pd.Series(Bucket.build(list(range(i, i + 30)), [0] * 30, vectors[i:i + 30]))) for i in (0, 30, 60)]
    anchors = pd.DataFrame([{"query": k, "anchor_id": a, "vector": vectors[a], "least": low, "most": high}
                            for k, (a, low, high) in enumerate([(3, 5e4, 9e4), (3, 1e4, 6e4), (70, 2e4, 9e9), (3, -1e4, 3e4), (70, 3e4, 5e4), (8, 9e9, 9e9)])])
    found = best_rows(buckets, anchors, lambda bucket, places, anchor: places, 4)
    assert len(looked_up) == 3 * len(buckets)
    want = []
    for q in anchors.itertuples():
        scores = vectors @ q.vector
        want += [(q.query, i, int(scores[i])) for i in sorted(np.flatnonzero((scores >= q.least) & (scores <= q.most)), key=lambda i: (-scores[i], i))[:4]]
    assert [tuple(r) for r in found.itertuples(index=False)] == want and len(want) > 12
    assert best_rows(buckets, anchors[:0], lambda bucket, places, anchor: places, 4).empty
