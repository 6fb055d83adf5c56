"""Document operators against plain versions, on small tables that hold odd rows.

All texts here are made up for the tests, personal data included.
"""

import collections
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cabmeter.llm import context_mixing, huffman, mixing, near_duplicates, packing, personal_data, quality
from cabmeter.llm.tokens import TokenEncoder, tokenizer_data
from cabmeter.llm.words import numbered_words, words_of

SCHEMA = "doc_id bigint, text string, source string, sketch string, component string, task int"


def words(rng, n):
    return " ".join(rng.choice(["der", "tree", "river", "stone", "Light", "cloud", "path", "und", "of", "a"]) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


def corpus(n=60):
    """Texts of many lengths, with nulls, empty and repeated ones, a very long one, and other columns."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(n)]
    texts += [None, "", " \n\t", "one", texts[0], texts[0], "x" * 5000, words(rng, 6000), "Größe 漢字 😀 <|endoftext|>\x1c!"]
    changed = texts[5].split() + ["extra"]
    texts.append(" ".join(changed))
    return [(i * 3, t, [None, "a", "b"][i % 3], "clash", "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = TokenEncoder(tokenizer_data()).tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_of_text_give_the_ids_of_the_whole(encode):
    rng = random.Random(1)
    alphabet = "ab Z'sré1²½٣Ⅷ!?_ \t\n\r\x0b\x1c\x85\xa0 　漢😀́"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    few = TokenEncoder(tokenizer_data(), max_pieces=50)
    for text, ids in zip(texts, few.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), repr(text)


def test_token_files_round_trip(spark, docs, empty, encode, scratch):
    huffman.write_token_files(docs, f"{scratch}/files", tokenizer_data(), end_id=2)
    got = huffman.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(got, corpus(), strict=True):
        ids = [*encode(text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    huffman.write_token_files(empty, f"{scratch}/none", tokenizer_data(), end_id=2)
    assert huffman.read_token_files(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(40)])
    lengths = huffman.code_lengths(counts, 8)
    assert lengths.max() <= 8 and sum(2.0**-n for n in lengths) == 1
    assert huffman.code_lengths(np.array([1, 1, 2, 4]), 16).tolist() == [3, 3, 2, 1]


def test_packing_places_every_token_once(docs, empty, encode):
    capacity = 128
    rows = packing.pack_documents(docs, tokenizer_data(), capacity).orderBy("doc_id", "piece").collect()
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for doc_id, text, *_ in corpus():
        ids, at = [*encode(text), 0], 0
        for nth, r in enumerate(by_doc[doc_id]):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (nth, at, zlib.crc32(part))
            at += r.length
        assert at == len(ids) and all(r.length == capacity for r in by_doc[doc_id][1:])
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / capacity + 1
    assert packing.pack_documents(empty, tokenizer_data(), capacity).count() == 0


def test_a_repeated_plan_packs_as_well_as_one_plan():
    counts = np.random.default_rng(0).integers(0, 60, 129)
    counts[[0, 128]] = 0
    for most in (1000, 10**6):  # a plan needs several pieces of each length
        table = packing.plan(counts, 128, most)
        assert (table.groupby("length")["repeats"].sum() == counts[counts > 0]).all()
        bins = int((table["bins"] * table["repeats"]).groupby(table["round"]).first().sum())
        assert bins <= 1.03 * (counts * np.arange(129)).sum() / 128 + 10


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 50)), ["a", "b", "c", None][i % 4]) for i in range(6000)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(many).collect()
    again = {(r.doc_id, r.copies) for r in mixing.mix_sources(many.repartition(3)).collect()}
    assert {(r.doc_id, r.copies) for r in got} == again
    total, weight = sum(r.size for r in got), {"a": 3, "b": 1, "c": 2, None: 3}
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert target["c"] == pytest.approx(2 * target["b"]) or target["c"] == pytest.approx(2 * sum(r.size for r in got if r.source == "c"))
    assert all(abs(taken[s] - target[s]) <= 25 for s in weight)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_mix_keeps_large_ids_beside_missing_ones(spark):
    large = (1 << 60) + 1
    rows = [(large + i, "a b c", "x") for i in range(9)] + [(None, "a b", "x"), (None, "c", None), (large, "other words", "x")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(r[0] for r in rows)


def test_quality_scores_tell_held_out_documents_apart(spark, empty):
    rng = random.Random(5)
    rows = [(i, words(rng, 80) if i % 3 else " | ".join(words(rng, 1).upper() + "&&&" for _ in range(80))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*[(i, int(i % 3 > 0)) for i in range(300)], (1, None), (70000, 1)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert sum(got[i].predicted == int(i % 3 > 0) for i in range(300, 600)) >= 297
    assert got[9000].score == got[9001].score and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty, labels).count() == 0


def test_isotonic_pools_falling_neighbours():
    assert quality.isotonic(np.array([1.0, 0, 2, 3]), np.array([1.0, 1, 2, 3])).tolist() == [0.5, 0.5, 1, 1]


def plain_spans(text):
    """The base patterns as they are written down, one search each."""
    digits, found = lambda s: re.sub("[^0-9]", "", s), []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            d = digits(m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0 if kind == 2 else True
            if kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 2 and 13 <= len(d) <= 19 and luhn or kind == 3 and 9 <= len(d) <= 15:
                found.append((kind, *m.span()))
    return found


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(2)
    parts = ["1", "2", "9", "255", ".", ".", "@", "-", " ", "+", "(", ")", "a", "Z", "%", "_", "é", "²", "٣", "4111111111111111", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert personal_data.base_spans(text) == plain_spans(text), repr(text)


def test_personal_data_is_found_and_masked(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "Write to jo@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, from 10.0.0.7."
    some = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(some).collect()}
    assert [s.kind for s in rows[1].base] == ["email", "ip", "card", "phone"]
    assert set(rows[1].base) <= set(rows[1].spans) and rows[2].spans == rows[3].spans == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(some).collect()}
    assert masked[1] == "Write to <EMAIL> or <PHONE>, card <CARD>, from <IP>." and masked[2] is None
    clean = personal_data.mask_personal_data(docs)
    assert clean.columns == docs.columns and clean.exceptAll(docs).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_numbers_in_another_spelling_are_found(spark):
    """Made-up phone and card numbers, each repeated in a spelling that no pattern covers, beside other numbers."""
    rng = random.Random(4)
    rows, other = [], []
    for i in range(300):
        a, b = f"{rng.randint(200, 999)}", f"{rng.randint(1000000, 9999999)}"
        rows.append((i, f"{words(rng, 9)} +1 {a} {b} {words(rng, 5)} or {a}/{b} {words(rng, 4)} {rng.randint(1, 99)} times"))
        other.append((1000 + i, f"{words(rng, 9)} {a}/{b} in {rng.randint(1900, 2030)} and order {b} {words(rng, 5)} {rng.randint(1, 99)}"))
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows + other, "doc_id bigint, text string")).collect()}
    texts = dict(rows)
    added = {i: [(s.kind, texts[i][s.start : s.end]) for s in got[i].spans if s not in got[i].base] for i in texts}
    assert sum(found == [("phone", re.search(r"\d+/\d+", texts[i])[0])] for i, found in added.items()) >= 290
    assert all(not got[i].spans for i, _ in other)


def test_marginals_match_all_labellings():
    """On a chain, messages give exact marginals."""
    rng = np.random.default_rng(5)
    model = personal_data.LabelModel(np.log(rng.random((personal_data.SHAPES, 5))), *(x + x.T for x in rng.normal(size=(2, 5, 5))))
    graph = personal_data.graph_of("a1 b22 and c333 b22")
    graph.alike = np.array([[1, 3]])
    graph.touching = np.array([[0, 1], [2, 3]])
    total = np.zeros((4, 5))
    for labels in np.ndindex(5, 5, 5, 5):
        log = sum(model.node[s, x] for s, x in zip(graph.shapes, labels)) + model.alike[labels[1], labels[3]]
        total[range(4), labels] += np.exp(log + sum(model.touching[labels[i], labels[j]] for i, j in graph.touching))
    assert np.allclose(model.marginals(graph), total / total.sum(axis=1, keepdims=True), atol=0.02)


def test_repeated_words_share_their_label():
    counts = np.zeros(personal_data._NODE + 2 * personal_data._PAIR)
    card, other = personal_data.graph_of("4111111111111111"), personal_data.graph_of("4111-1111-1111-1111")
    counts[card.shapes[0] * 5 + 2] = 50
    counts[other.shapes[0] * 5 + np.array([2, 4])] = 5
    pairs = np.full((5, 5), 0.0)
    np.fill_diagonal(pairs, 100)
    counts[personal_data._NODE + 25 :] = pairs.ravel()
    model = personal_data.LabelModel.from_counts(counts)
    alone = model.marginals(other)[0, 2]
    together = model.marginals(personal_data.graph_of("4111-1111-1111-1111 was 4111111111111111"))[0, 2]
    assert together > 0.9 > alone


def test_near_duplicate_groups_match_all_pairs(spark, docs, empty):
    rng = random.Random(8)
    base = words(rng, 200).split()
    near = []
    for i in range(80):  # copies with more and more changed words
        copy = list(base)
        for _ in range(i // 10):
            copy[rng.randrange(200)] = f"new{i}"
        near.append((10_000 + i, " ".join(copy)))
    rows = [(r[0], r[1]) for r in corpus()] + near
    sets = {}
    for doc_id, text in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_of_near_copies_are_joined_across_blocks(spark, monkeypatch):
    """A chain, a cluster and pairs, in blocks much smaller than they are."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 15)
    monkeypatch.setattr(near_duplicates, "COMMON", 2)
    rng = random.Random(5)
    long = [f"{w}{i}" for i, w in enumerate(words(rng, 700).split())]
    texts = [long[i * 6 : i * 6 + 100] for i in range(100)]  # each is like its neighbours only
    template = words(rng, 120).split()
    for _ in range(120):
        copy = list(template)
        copy[rng.randrange(120)] = f"w{rng.random()}"
        texts.append(copy)
    for _ in range(30):  # half of the template, so near it, but only like each other
        other = template[:70] + words(rng, 50).split()
        texts += [other, [*other[:-1], "end"]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in (texts[i] for i in order)]
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if want[i] != want[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    rows = [(i, " ".join(texts[t])) for i, t in enumerate(order)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(want))


def test_text_scores_count_and_predict(docs, empty):
    rows = {r.doc_id: r for r in context_mixing.score_texts(docs, "doc_id % 10 = 0").collect()}
    texts = {i: [*words_of(t), b""] for i, t, *_ in corpus()}
    counts = collections.Counter(w for i, t in texts.items() if i % 10 for w in t)
    n, different = sum(counts.values()), len(counts)
    for i, tokens in texts.items():
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (different + 1))) for w in tokens)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert rows[i].score < 0 and rows[i].held_out == (i % 10 == 0)
    assert {r.base_score for r in context_mixing.score_texts(docs, "true").collect()} == {0.0}  # nothing known, nothing ruled out
    assert context_mixing.score_texts(empty, "false").count() == 0


def test_spelling_learns_letters():
    rng = random.Random(4)
    made = lambda: "".join(rng.choice(["tion", "re", "an", "the", "ou"]) for _ in range(4)).encode()
    known = sorted({made() for _ in range(400)})
    model = context_mixing.SpellingModel.fit(context_mixing.spelling_counts(known), known)
    alike, noise = model.logs([b"retheanou"]), model.logs([b"xqzjvkwpy"])
    assert alike[0] > noise[0] + 3
    long = model.logs([b"re" * 40, b"an"])
    assert len(long) == 2 and long[0] < long[1]


def test_partial_spelling_counts_travel_small_and_add_up():
    """Every task sends counts for all slots, so most must take few bytes."""
    few, many = np.arange(context_mixing.CELLS) % 200, np.full(context_mixing.CELLS, 1 << 33)
    parts = [context_mixing._cells({0: few}), context_mixing._cells({0: many, context_mixing.CELLS: few})]
    assert len(parts[0].column(1)[0].as_py()) == context_mixing.CELLS
    (total,) = context_mixing._summed(iter(parts))
    got = {first: context_mixing._from_cells(c) for first, c in zip(*[x.to_pylist() for x in total.columns])}
    assert (got[0] == few + many).all() and (got[context_mixing.CELLS] == few).all()


def test_numbered_words_are_those_of_each_text():
    texts = ["  A b\x0b\x0cB \n", None, "", " \t", "\x1c\u00c4\x85a\xa0b\x00c \u00c9", "b a"]
    words, numbers, sizes = numbered_words(pa.array(texts))
    found = [words[int(i)].as_py() for i in numbers]
    assert found == [w for t in texts for w in words_of(t)]
    assert list(sizes) == [len(words_of(t)) for t in texts] and len(set(words.to_pylist())) == len(words)


def test_every_word_seen_once_corrects_the_spelling_model():
    rng = random.Random(5)
    known = sorted({"".join(rng.choice(["tion", "re", "an", "the", "ou"]) for _ in range(rng.randint(1, 4))).encode() for _ in range(500)})
    start = context_mixing.SpellingModel.fit(context_mixing.spelling_counts(known), known[::50])
    whole = start.slopes(known)
    assert whole == pytest.approx(sum(start.slopes(known[i : i + 90]) for i in range(0, len(known), 90)), abs=1e-6)
    assert not start.slopes([]).any()

    # The same sums, one word and one bit at a time.
    curvature, slope = np.zeros((7, 6, 6)), np.zeros((7, 6))
    for word in known:
        for _, slots, node, bit in context_mixing._bits(context_mixing._letters([word])):
            n = start.counts[slots].copy()
            n[0, :, bit[0]] -= 1
            _, x, gate, mixed, _ = start.predict(np.maximum(n, 0), node)
            curvature[gate[0]] += np.outer(x[0], x[0]) * mixed * (1 - mixed)
            slope[gate[0]] += (bit[0] - mixed[0]) * x[0]
    assert whole[: 7 * 42] == pytest.approx(np.concatenate([curvature.ravel(), slope.ravel()]), rel=1e-3, abs=1e-2)

    def left_out(model):
        return sum(context_mixing.SpellingModel(context_mixing.spelling_counts([w for w in known if w != word]).reshape(-1, 2).astype(np.float32), model.weights, model.refined).logs([word])[0] for word in known[::40])

    assert left_out(start.corrected(whole)) > left_out(start)


def test_classes_come_from_all_training_texts(spark, monkeypatch):
    """Two made-up languages; the search starts from a few texts and ends at the means of all."""
    monkeypatch.setattr(context_mixing, "CLASS_DOCS", 40)
    monkeypatch.setattr(context_mixing, "CLASSES", 2)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["le la un est", "der die ein ist"][i % 2].split()) for _ in range(30)) for i in range(200)]
    centres = context_mixing.text_classes(spark.createDataFrame([*enumerate(texts), (None, None)], "id bigint, text string").repartition(3))
    profiles = np.array([context_mixing._profile(np.bincount(context_mixing._groups(words_of(t)), minlength=context_mixing.HASHED)) for t in texts])
    means = [profiles[i::2].sum(axis=0) for i in (0, 1)]
    likeness = np.array([m / np.linalg.norm(m) for m in means]) @ centres.T
    assert sorted(likeness.max(axis=1)) == pytest.approx([1, 1], abs=1e-4) and set(likeness.argmax(axis=1)) == {0, 1}


def test_seen_words_are_spelled_too(spark):
    """Of two words seen equally often, the one with usual letters is likelier."""
    rng = random.Random(6)
    made = sorted({"".join(rng.choice(["tion", "re", "an", "the", "ou"]) for _ in range(4)) for _ in range(400)})
    rows = [(i, " ".join([*made[i::20], "xqzjvkwpyq"] if i == 7 else made[i::20])) for i in range(20)]
    rows += [(100, made[7]), (101, "xqzjvkwpyq")]
    got = {r.doc_id: r for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id >= 100").collect()}
    assert got[100].n_known == got[101].n_known == 2
    assert got[100].base_score == got[101].base_score
    assert got[100].score > got[101].score + 0.3


def test_chunks_of_words_share_their_counts():
    rng = random.Random(7)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 7))).encode() for _ in range(300)} | {b"a" * 30})
    n = np.array([rng.randint(0, 5) for _ in words])
    in_class = np.column_stack([n // 2, n - n // 2])
    once = [w for w, c in zip(words, n) if c == 1]
    spelling = context_mixing.SpellingModel.fit(context_mixing.spelling_counts(once), once)

    def logs(size):
        cut = {i: (words[i : i + size], n[i : i + size], in_class[i : i + size].ravel()) for i in range(0, len(words), size)}
        edges = {}
        for i, (some, *counts) in cut.items():
            letters, sums = context_mixing._first_letters(some), context_mixing._sums(*counts)
            edges[i] = [(some[row][: context_mixing.LONGEST], context_mixing._edge(letters, sums, row)) for row in (0, len(some) - 1)]
        model = context_mixing.WordModel(spelling, context_mixing.counts_around(edges), context_mixing._START)
        return np.concatenate([model.logs(i, *c) for i, c in cut.items()])

    whole = logs(len(words))
    assert (10.0**whole).sum(axis=0).max() <= 1.0001
    for size in (1, 2, 17):
        assert logs(size) == pytest.approx(whole, abs=1e-4)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    equal = []
    for _ in range(60):
        items = rng.integers(0, 2**63, 120).astype(np.uint64)
        a, b = near_duplicates.sketch(items[:100]), near_duplicates.sketch(items[20:])
        equal.append((a == b).mean())
    assert abs(np.mean(equal) - 80 / 120) < 0.03
    assert len(near_duplicates.sketch(items[:1])) == near_duplicates.SIZE


def test_unlike_documents_with_one_passage_meet_in_small_groups(spark, monkeypatch):
    """A passage makes most of 240 texts, some of which have a near copy; tasks see few of them at a time."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    met = []
    by_key = near_duplicates.by_key
    monkeypatch.setattr(near_duplicates, "by_key", lambda df, key, function: met.append(df) or by_key(df, key, function))
    rng = random.Random(6)
    passage = words(rng, 60).split()
    texts = [passage + [f"{w}{i}" for w in words(rng, 60).split()] for i in range(240)]
    copies = [[*texts[i][:-1], "end"] for i in range(0, 240, 8)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + copies)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: (i - 240) * 8 if i >= 240 else i for i in range(270)}
    # The second meeting has no group of all leaders.
    assert met[1].groupBy("key").count().agg({"count": "max"}).first()[0] < 240


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(7)
    a, b = words(rng, 90), " ".join(f"{w}{i}" for i, w in enumerate(words(rng, 90).split()))
    rows = [(5, a), (5, b), (5, " "), (7, a + " end"), (9, b + " end"), (9, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.n_shingles) == [(5, 5), (5, 5), (7, 5), (9, 5)]
