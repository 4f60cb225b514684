"""The document operators against plain Python versions, on small made-up rows.

All texts here are invented for the tests, odd ones included.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import decontamination, near_duplicates, packing, passages, token_counts, token_files, tokens
from larder.session import fresh_path

SCHEMA = "doc_id long, text string, n_words int, score string, sequence_id string, n_tokens string"
WORDS = [f"w{i}" for i in range(30)] + ["é", "ß", "X,", "a-b", "don't", "\N{GRINNING FACE}"]


def _texts(seed: int) -> list[str | None]:
    rnd = random.Random(seed)
    passage = " ".join(rnd.choices(WORDS, k=40))
    out = [" ".join(rnd.choices(WORDS, k=rnd.randrange(60))) for _ in range(40)]
    out += [f"{a} {passage}\n{b}" for a, b in itertools.pairwise(out[:12])]
    out += out[:5] + [passage, passage.upper(), f"{passage} {passage}", " ".join(["the"] * 90)]
    return out + [None, "", "  \n\t ", "one", "one", "one two", "<|endoftext|> tail", "z" * 3000, passage.replace(" ", "  ")]


def _docs(spark, seed: int = 1, texts=None):
    """Rows with clashing column names, one repeated id, one missing id and one row given twice."""
    texts = _texts(seed) if texts is None else texts
    rows = [(i * 3, t, 1, "s", "q", None) for i, t in enumerate(texts)]
    if rows:
        rows += [(3, "another text under a used id", None, None, None, None), (None, texts[2], 1, "s", "q", "t"), rows[7]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), [(r[0], r[1]) for r in rows]


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("length", [4, 9, 20])
def test_repeated_passages(spark, length):
    docs, rows = _docs(spark)
    found = [(r.doc_id, r.text, r.n_removed) for r in passages.without_repeats(docs, length).collect()]
    seen, expected, results = set(), [], {}
    for key in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", key[1] or "")
        gone = set()
        for a in range(len(words) - length + 1):
            window = tuple(words[a : a + length])
            gone |= set(range(a, a + length)) if window in seen else set()
            seen.add(window)
        text = " ".join(w for i, w in enumerate(words) if i not in gone) if gone else key[1]
        results[key] = (key[0], text, len(gone))
    expected = [results[r] for r in rows]
    clean = [(i, t or "", n) for i, t, n in found]
    assert sorted(clean, key=_key) == sorted([(i, t or "", n) for i, t, n in expected], key=_key)


def test_neighbouring_repeats_travel_as_one_row(spark):
    """Two texts so long that they are read one at a time share 300 words."""
    passage = " ".join(f"p{i}" for i in range(300))
    texts = spark.createDataFrame([(i, 1, f"{str(i) * 1_100_000} {passage}") for i in range(2)], "_key long, _copy int, text string")
    found = passages.repeated_suffixes(texts, 20).collect()
    assert {r._key for r in found} == {1} and sorted(r.start + i for r in found for i in range(r.repeats)) == list(range(1, 282))
    assert len(found) < 100


def test_a_very_common_prefix_is_split(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUSY", 2)
    test_repeated_passages(spark, 9)


def test_benchmark_windows(spark):
    docs, rows = _docs(spark)
    texts = [t for _, t in rows]
    items = [(1, texts[45]), (2, texts[45]), (3, "w1 W2"), (4, None), (5, ""), (6, " ".join(texts[3].split()[2:14])), (7, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        n = min(len(w), 10)
        for a in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[a : a + n]), set()).add(item)
    expected = []
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for n, a in itertools.product({len(x) for x in windows}, range(len(w))):
            if tuple(w[a : a + n]) in windows and a + n <= len(w):
                hit |= set(range(a, a + n))
                found |= windows[tuple(w[a : a + n])]
        expected.append((doc, len(w), len(hit), tuple(sorted(found))))
    got = decontamination.contamination(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got), key=_key) == sorted(expected, key=_key)
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    left = [row for row, r in zip(rows, expected) if not r[2]]
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=_key) == sorted(left, key=_key)
    assert not decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_near_duplicate_groups(spark):
    rnd = random.Random(9)
    base = [" ".join(rnd.choices(WORDS, k=120)) for _ in range(12)]
    texts = _texts(2)
    for text in base:  # chains of copies with more and more words changed
        for _ in range(8):
            words = text.split()
            words[rnd.randrange(len(words))] = f"new{rnd.random()}"
            text = " ".join(words)
            texts.append(text)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_among_texts_of_one_form(spark):
    rnd = random.Random(4)
    form = [f"form{i}" for i in range(600)]
    texts = []
    for i in range(1200):  # made-up forms: 0.75 similar to all others, 0.83 to one
        own = [f"own{i}x{j}" for j in range(100)]
        texts += [" ".join(form + own), " ".join(form + own[:38] + [f"new{i}x{j}" for j in range(62)])]
    order = rnd.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(order[i], text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, shingle=1).collect()}
    assert got == {order[i]: min(order[i], order[i ^ 1]) for i in range(len(texts))}


def test_near_duplicates_among_texts_that_share_all_their_words_with_many(spark):
    rnd = np.random.default_rng(5)
    ticked = np.zeros((3000, 200), bool)
    for i in range(0, len(ticked), 2):  # made-up forms: half of all boxes ticked, 27 of them otherwise in the copy
        on = rnd.permutation(200)
        ticked[i, on[:100]] = ticked[i + 1, on[27:127]] = True
    shared = ticked.astype(np.float32) @ ticked.T.astype(np.float32) + 150
    linked = np.argwhere(np.triu(100 * shared >= 80 * (500 - shared), 1))
    assert linked.tolist() == [[i, i + 1] for i in range(0, len(ticked), 2)]
    form = " ".join(f"form{i}" for i in range(150))
    texts = [f"{form} {' '.join(f'box{j}' for j in np.flatnonzero(row))}" for row in ticked]
    order = rnd.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(order[i], text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, shingle=1).collect()}
    assert got == {order[i]: min(order[i], order[i ^ 1]) for i in range(len(texts))}


def test_pairs_that_overlap_too_little_do_not_grow_with_a_group(spark, monkeypatch):
    rnd, stored, counts = random.Random(3), near_duplicates._stored, {}

    def counted(df, name):
        out = stored(df, name)
        counts[name] = max(counts.get(name, 0), out.count())
        return out

    monkeypatch.setattr(near_duplicates, "_stored", counted)
    form = [f"form{i}" for i in range(400)]  # made-up forms, all 0.67 similar to each other
    texts = [" ".join(form + [f"own{rnd.random()}" for _ in range(100)]) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs, shingle=1).where("kept").count() == len(texts)
    assert counts["reached"] < len(texts)


def test_one_document_stays_of_each_group(spark):
    docs, rows = _docs(spark)
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert len(found) == len(set(found))
    assert (3, "another text under a used id") in found and None not in {i for i, _ in found}
    ids = [i for i, _ in found]
    firsts = {}
    for i, text in rows:
        if text and text.strip() and i is not None:
            firsts[" ".join(text.split())] = min(i, firsts.get(" ".join(text.split()), i))
    assert not {i for i, t in rows if t and t.strip() and i not in (None, 3) and firsts[" ".join(t.split())] < i} & set(ids)


def test_token_counts(spark):
    docs, rows = _docs(spark)
    name = _tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    got = token_counts.with_token_counts(docs, name)
    assert got.columns == docs.columns
    expected = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(((r.doc_id, r.n_tokens) for r in got.collect()), key=_key) == sorted(expected, key=_key)


def test_packing_keeps_every_id_and_leaves_no_gaps(spark):
    docs, rows = _docs(spark)
    name = _tokenizer("byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(name), 64
    placed = packing.place(packing.token_pieces(docs, name, capacity), capacity).collect()
    whole, sequences = {}, {}
    for r in sorted(placed, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length and 0 < r.length <= capacity
        assert r.length == capacity or r.piece == 0
        whole.setdefault(r.doc_id, []).append(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        if sum(j == i for j, _ in rows) == 1:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert b"".join(whole[i]) == b"".join(x.to_bytes(4, "little") for x in ids)
    for parts in map(sorted, sequences.values()):
        assert [p[0] for p in parts] == [0, *itertools.accumulate(p[1] for p in parts)][:-1]
        assert sum(p[1] for p in parts) <= capacity
    assert len(sequences) <= sum(r.length for r in placed) / capacity * 1.1 + 1


def test_packing_plan_matches_item_by_item_best_fit():
    rnd = random.Random(4)
    lengths = {n: rnd.randrange(1, 40) for n in rnd.sample(range(1, 101), 60)}
    room = []
    for n in sorted(lengths, reverse=True):
        for _ in range(lengths[n]):
            fit = min((r for r in room if r >= n), default=None)
            if fit is not None:
                room.remove(fit)
            room.append((100 if fit is None else fit) - n)
    rows = packing.plan(lengths, 100)
    assert max(r[3] + -(-(r[2] - r[1]) // r[4]) for r in rows) == len(room)


def test_token_files_round_trip(spark):
    docs, rows = _docs(spark)
    name, path = _tokenizer("word_bpe_49k.json"), fresh_path(spark, "ids")
    tokenizer = Tokenizer.from_file(name)
    token_files.write_token_files(docs, name, path, end_id=2)
    got = token_files.read_token_files(spark, path).collect()
    start, expected = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got), key=lambda r: r[1]) == expected


def test_empty_tables(spark):
    docs, _ = _docs(spark, texts=[])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    name = _tokenizer("byte_bpe_50k.json")
    assert passages.without_repeats(docs).count() == 0
    assert decontamination.contamination(docs, benchmark).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert near_duplicates.one_of_each_group(docs).count() == 0
    assert token_counts.with_token_counts(docs, name).count() == 0
    assert packing.place(packing.token_pieces(docs, name)).count() == 0
    path = fresh_path(spark, "ids")
    token_files.write_token_files(docs, name, path, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_frequent_words_stay_known_when_others_fill_the_memory():
    encoded = []
    words = tokens.Words(lambda word: encoded.append(word) or word, remembered=20)
    for i in range(100):
        assert words["the"] == "the" and words[f"w{i}"] == f"w{i}"
    assert encoded.count("the") == 1 and len(words) + len(words.aside) <= 20
