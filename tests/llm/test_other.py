"""Codes, word splitting, classifiers, embeddings and chats. All data is made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import chat, embedding_links, quality, token_files, tokens, toxicity


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000), min_size=1, max_size=128), max_size=6))
def test_word_packing_round_trip(blocks):
    ids = np.array([i for b in blocks for i in b], np.uint64)
    sizes = np.array([len(b) for b in blocks], np.int64)
    words, counts = token_files.pack(ids, sizes)
    assert (token_files.unpack(words, counts, sizes) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    encode, tokenizer, rnd = tokens.id_encoder(definition), Tokenizer.from_str(definition), random.Random(6)
    plain = [chr(c) for c in range(0x3100) if tokens.PLAIN.fullmatch(chr(c))]
    texts = ["it's we'LL 'S ", " \n  a\t\tb  ", "<|endoftext|> a", "a<|startoftext|>b", "\U0001f600 é", "İΑΣ ας", "½²3"]
    texts += ["".join(rnd.choice([rnd.choice(plain), "'", "s", " ", "re", "\n"]) for _ in range(60)) for _ in range(500)]
    texts += ["".join(rnd.choices([chr(c) for c in range(128)] + ["'s", " ", "ab"] * 30, k=60)) for _ in range(500)]
    texts += ["".join(plain), " ".join(plain), "a".join(plain)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def _labelled(spark, marked: str, label: str):
    rnd = random.Random(8)
    syllables = ["ka", "lo", "mi", "ren", "tas", "vo", "shi", "pe"]
    rows, labels = [], []
    for i in range(1200):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(20, 120))]
        hit = i % 4 == 0
        if hit:
            for _ in range(4):
                words.insert(rnd.randrange(len(words)), marked)
        rows.append((i, " ".join(words)))
        labels.append((i, int(hit)))
    rows += [(5000, None), (5001, ""), (None, "ka lo"), (0, rows[0][1])]
    labels += [(3, None), (None, 1), (0, labels[0][1]), (9999, 1)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, score int")
    return docs, spark.createDataFrame(labels, f"doc_id long, {label} int"), dict(labels)


def test_toxicity_on_held_out_texts(spark):
    docs, labels, truth = _labelled(spark, "blockhead", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    scored = toxicity.with_toxicity(docs, model)
    assert scored.columns == docs.columns and scored.count() == docs.count()
    got = [((r.score >= 0.5) == truth[r.doc_id]) for r in scored.where("doc_id % 5 = 0 and doc_id < 5000").collect()]
    assert np.mean(got) > 0.97
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_quality_on_held_out_texts(spark):
    docs, labels, truth = _labelled(spark, "!!BUY NOW!! " * 10, "bad")
    model = quality.fit_quality(docs, labels.selectExpr("doc_id", "1 - bad AS quality").where("doc_id % 5 != 0"))
    scored = quality.with_quality(docs, model)
    got = [((r.score < 0.5) == truth[r.doc_id]) for r in scored.where("doc_id % 5 = 0 and doc_id < 5000").collect()]
    assert np.mean(got) > 0.97


def test_classifiers_without_labels_or_rows(spark):
    docs, labels, _ = _labelled(spark, "x", "toxic")
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.with_toxicity(docs, none).collect()} == {0.5}
    assert toxicity.with_toxicity(docs.limit(0), none).count() == 0
    empty = quality.fit_quality(docs.limit(0), labels.withColumnRenamed("toxic", "quality"))
    assert {r.score for r in quality.with_quality(docs, empty).collect()} == {0.5}


def test_embedding_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 20)  # so that crowded buckets are split
    rnd = np.random.default_rng(2)
    vectors = list(rnd.normal(size=(150, 16)))
    for centre in vectors[:5]:
        vectors += [centre * rnd.uniform(0.5, 2) + rnd.normal(size=16) * 0.1 for _ in range(30)]
    vectors += [vectors[0]] * 30
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_links.embedding_links(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert {got[i].component_id for i in range(len(vectors) - 30, len(vectors))} == {0}
    assert embedding_links.embedding_links(df.limit(0)).count() == 0


def test_embedding_links_of_vectors_that_share_a_direction(spark):
    rnd = np.random.default_rng(6)
    own, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rnd.normal(size=(2, 1000, 64)))
    vectors = np.concatenate([own, own + 0.65 * other]) * 0.19**0.5
    vectors[1000:] /= np.linalg.norm(vectors[1000:], axis=1, keepdims=True) / 0.19**0.5
    vectors += 0.9 * np.eye(64)[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in embedding_links.embedding_links(df).collect())
    assert links > 1000 and 0.95 * links <= found <= links


def test_embedding_links_within_each_length(spark):
    rnd = np.random.default_rng(8)
    vectors = []
    for size, n in ((16, 400), (24, 300), (8, 3)):
        first = rnd.normal(size=(n, size))
        vectors += [*first, *(first + 0.01), first[0]]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_links.embedding_links(df).collect()}
    start = 0
    for n in (400, 300, 3):
        assert all(got[start + n + i].component_id == got[start + i].component_id for i in range(n))
        assert got[start + 2 * n].component_id == got[start].component_id >= start
        start += 2 * n + 1


def test_chats_become_legal_at_least_cost(spark):
    rnd = random.Random(3)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    rows = [(c, i, rnd.choice(roles), f"t{i}") for c in range(40) for i in range(rnd.randrange(1, 25))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for block in (1000, 6):
        got = chat.formatted_turns(turns, block).toPandas().sort_values(["conv_id", "turn", "place"])
        assert len(got) == len(rows)
        for c, parts in got.groupby("conv_id"):
            source = [r[2] for r in rows if r[0] == c]
            text = "".join(parts.rendered)
            order = " ".join(re.findall(r"<\|im_start\|>(\w+)", text))
            assert re.fullmatch(r"(system )?(user assistant ?)+", order)
            assert re.findall(r"t\d+", text) == [r[3] for r in rows if r[0] == c]
            cost = 0
            for change, role, was in zip(parts.change, parts.role, source):
                cost += chat.INSERT * int(change.partition("+")[2] or 0)
                cost += chat.MERGE * change.startswith("merged") + chat.RELABEL * (role != was)
            assert cost == _least_cost(source)


def _least_cost(roles):
    """Tries every state after every turn."""
    costs = {0: 0}
    for role in roles:
        costs = {t: min(c + chat._step(role, s, t)[0] for s, c in costs.items()) for t in (1, 2, 3)}
    return min(c + chat.END_COSTS[s] for s, c in costs.items())


def test_odd_chats(spark):
    rows = [("a", None, "user", None), ("a", 0, "user", "x<|im_end|>"), ("a", 0, "user", "x<|im_end|>"), (None, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = chat.formatted_turns(turns).collect()
    assert len(got) == 4
    assert sum(r.rendered.count("<|im_end|>") for r in got) == 4
    assert chat.formatted_turns(turns.limit(0)).count() == 0
