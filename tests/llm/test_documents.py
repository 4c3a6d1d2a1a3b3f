"""Document operators on small made-up rows, against brute force."""

import bisect
import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import compression, editprints, linededup, mixing, packing, sharding, simhash, toxicity
from tidemark.llm.jobs import vocabulary_file

WORDS = "river stone amber cloud lantern meadow copper violet harbor thistle ember willow granite saffron".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Null and blank texts, a null id, a repeated row, a long text, and one that differs in a word.
DOCS = [(1, prose(1, 60), "b"), (2, None, "a"), (3, "", None), (None, prose(4, 30), "a"), (5, " \t\n", "b"), (1, prose(1, 60), "b"),
        (7, prose(7, 5000), "c"), (8, prose(8, 200), "a"), (9, prose(8, 199) + " end", "a"), (10, "one two", None)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, source string")


def test_packing_keeps_every_token_and_fills_sequences(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, vocabulary_file(), 64), 64).collect()
    whole = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["start"])):
        whole[r["doc_id"]].append(np.frombuffer(r["tokens"], "<u4").tolist())
        assert len(r["tokens"]) == 4 * r["length"] and (r["piece"] == 0 or r["length"] == 64)
    for doc_id, text, _ in DOCS:
        if doc_id != 1:
            assert sum(whole[doc_id], []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), vocabulary_file(), 64), 64).count() == 0


def test_special_tokens_inside_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "one end  <|endoftext|> and<|endoftext|><|endoftext|>\n another <|end"
    row = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary_file()).first()
    assert np.frombuffer(row["tokens"], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_long_runs_of_blanks_are_packed(spark):
    from tokenizers import Tokenizer

    text = "before" + " " * 2_000_000 + "after"
    rows = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary_file()).orderBy("piece").collect()
    tokenizer = Tokenizer.from_file(os.path.splitext(vocabulary_file())[0] + ".json")
    ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in rows])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_places_each_piece_once(seed):
    counts = Counter(random.Random(seed).choices(range(1, 101), k=3000))
    used, full = defaultdict(list), Counter()
    for length, first, until, sequence, offset in packing.packing_plan(counts, 100):
        used[length] += range(first, until)
        for s in range(sequence, sequence + until - first):
            full[s] += length
    assert {k: sorted(v) for k, v in used.items()} == {k: list(range(n)) for k, n in counts.items()}
    gaps, bins = [], 0  # plain best fit, longest first
    for length in sorted(counts.elements(), reverse=True):
        at = bisect.bisect_left(gaps, length)
        bins += at == len(gaps)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 100) - length)
    assert max(full.values()) <= 100 and len(full) <= 1.01 * bins


def test_mix_meets_its_targets(spark, docs):
    sized = docs.selectExpr("doc_id", "source", "size(filter(split(coalesce(text, ''), '[ \\t\\n]+'), x -> x != '')) as size")
    rows = mixing.taken_words(sized).collect()
    sizes = Counter()
    for _, text, source in DOCS:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):  # the level at which the capped shares use up the budget
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], level * weight[s]) for s in order)
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    targets = sorted(min(2 * sizes[s], low * weight[s]) for s in order)
    assert sorted({round(r["target"], 3) for r in rows}) == pytest.approx(sorted({round(t, 3) for t in targets}), abs=0.01)
    assert len(rows) == len(DOCS) and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(targets), abs=len(order))
    mixed = mixing.mix(docs.withColumnRenamed("doc_id", "doc_id").selectExpr("*", "7 as size", "'x' as target")).collect()
    assert sum(len((r["text"] or "").split()) for r in mixed) == sum(r["taken"] for r in rows)
    assert {r["size"] for r in mixed} == {7}
    assert mixing.taken_words(sized.limit(0)).count() == 0


def test_shards_keep_copies_together(spark):
    rows = [(i, f"text {i % 90}", 10 + i % 90, 1 + i % 7) for i in range(400)]
    out = sharding.shard(spark.createDataFrame(rows, "doc_id long, group string, size long, words long"), 4).collect()
    homes, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in out:
        homes[r["group"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(out) == 400 and all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_large_group_is_split(spark):
    rows = [(i, "same", 10, 2) for i in range(300)] + [(i, f"text {i}", 10, 2) for i in range(300, 400)]
    out = sharding.shard(spark.createDataFrame(rows, "doc_id long, group string, size long, words long"), 4)
    assert out.count() == 400 and out.where("group = 'same'").select("shard").distinct().count() >= 3


def test_simhash_groups_match_all_pairs(spark):
    base = [prose(i, 120).split() for i in range(12)]
    texts = [" ".join(w if i != k else "changed" for i, w in enumerate(words)) for words in base for k in (-1, 5, 50, 100)]
    rows = [*enumerate(texts), (90, None), (91, ""), (92, texts[0])]
    marked = simhash.component_ids(simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    prints = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in marked}
    assert prints == {i: simhash.fingerprint((t or "").encode()) for i, t in rows}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in marked} == label


def test_few_position_sets_cover_every_choice():
    sets = simhash.position_sets(4)
    assert len(sets) <= 24
    assert all(any(set(s) <= set(x) for s in sets) for x in combinations(range(8), 4))


def test_links_are_found_wherever_the_bits_differ(spark):
    places = list(combinations(range(8), 4))
    prints = [(n * 0x9E3779B97F4A7C15) % (1 << 62) for n in range(1, 71)]
    near = [p ^ sum(1 << (8 * k + 3) for k in at) for p, at in zip(prints, places)]
    frame = spark.createDataFrame([(p,) for p in prints + near], "fingerprint long")
    found = {frozenset(r) for r in simhash.near_fingerprints(frame).collect()}
    assert found >= {frozenset(pair) for pair in zip(prints, near)}


def test_blocks_of_long_lists_connect_everything(spark):
    prints = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.near_fingerprints(frame, block=8).collect()
    reached = {prints[0]}
    for _ in prints:
        reached |= {x for a, b in links if {a, b} & reached for x in (a, b)}
    assert reached == set(prints)


def test_first_of_each_keeps_columns_and_one_copy(spark, docs):
    kept = simhash.first_of_each(docs.selectExpr("*", "1 as fingerprint", "2 as component")).collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == sorted({r["doc_id"] or 0 for r in kept})
    assert {r["fingerprint"] for r in kept} == {1} and 1 in {r["doc_id"] for r in kept}


def test_edit_threshold_matches_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pick = random.Random(3)
    for _ in range(4000):
        a, b = ("".join(pick.choices("xyé", k=pick.randrange(9))) for _ in range(2))
        for most in range(4):
            assert linededup.within(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_repeated_lines_go_from_later_documents(spark):
    licence = "All rights in this made-up text are reserved by nobody."
    rows = [(1, f"first own line of the first text\n{licence}\nshort"), (2, f"{licence[:20]}X{licence[20:]}\nshort\nsecond text, its own line"),
            (3, f" {licence} "), (4, None), (5, ""), (6, "twice in one document, this\ntwice in one document, this"),
            (None, f"{licence[:-2]}\nno number, but a line")]
    out = {r["doc_id"]: (r["text"], r["_removed"]) for r in linededup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("short\nsecond text, its own line", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0),
                   6: ("twice in one document, this", 1), None: ("no number, but a line", 1)}


def test_lines_go_only_if_one_like_them_stays(spark):
    # Numbered and chained lines, made up for the test: each is like the next, but the ends are not alike.
    row = "entry {:04d} of the long made-up table"
    texts = {i: "\n".join([row.format(i * 7 % 600), "x" * (2 * i) + "a chain of lines that grows by two"]) for i in range(90)}
    docs = spark.createDataFrame([(i, text, "mine") for i, text in texts.items()], "doc_id long, text string, lines string")
    kept = {r["doc_id"]: r["text"].split("\n") for r in linededup.deduplicate(docs).collect()}
    stay = {line for lines in kept.values() for line in lines if line}
    gone = [line for i, text in texts.items() for line in text.split("\n") if line not in kept[i]]
    assert gone and all(any(linededup.within(line, other, 2) for other in stay) for line in gone)
    assert not any(linededup.within(a, b, 2) for a in stay for b in stay if a < b)


def test_language_model_is_a_distribution_and_base_matches(spark, docs):
    model = compression.fit(docs)
    for context in (b"iver ", b"zzzzz", b"\xff" * 5):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** model[0].log10(grams)).sum() == pytest.approx(1)
    tokens = [[*(text or "").split(), None] for _, text, _ in DOCS]
    counts = Counter(t for ts in tokens for t in ts)
    n, v = sum(counts.values()), len(counts)
    want = sorted(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts) for ts in tokens)
    for words in (1 << 20, 4):  # all words sent, and most of them joined
        got = compression.score(docs, model, words=words).collect()
        assert sorted(r["base_score"] for r in got) == pytest.approx(want)
        assert all(r["n_known"] == r["n_tokens"] and r["train_tokens"] == n and r["score"] < 0 for r in got)
    assert compression.score(docs, compression.fit(docs.limit(0))).where("n_known > 0").count() == 0


def test_language_scores_use_all_sequences_of_a_large_corpus(spark, docs, monkeypatch):
    learnt = docs.where("doc_id <= 8")
    want = sorted(r["score"] for r in compression.score(docs, compression.fit(learnt)).collect())
    for nodes in (300, 1):  # some sequences sent, and all joined
        monkeypatch.setattr(compression, "NODES", nodes)
        assert sorted(r["score"] for r in compression.score(docs, compression.fit(learnt)).collect()) == pytest.approx(want)


def test_learnt_sequences_are_looked_up_once(monkeypatch):
    texts = [prose(seed, 200).encode() for seed in range(3)]
    key, count = np.unique(np.concatenate([grams for _, _, grams in compression.segments(texts)]).view(np.int64), return_counts=True)
    trie = compression.Trie([compression._merged([key & ((1 << 8 * n) - 1)], [count]) for n in range(1, compression.ORDER + 2)])
    find, asked = compression.Trie._find, []
    monkeypatch.setattr(compression.Trie, "_find", staticmethod(lambda keys, values, wanted: (asked.append(len(wanted)), find(keys, values, wanted))[1]))
    context = np.array([count[key >> 8 == k >> 8].sum() for k in key])
    assert trie.log10(key) == pytest.approx(np.log10((count - 0.5) / context))
    assert sum(asked) == len(key)


def test_words_are_split_at_ascii_white_space():
    texts = ["  A b\tc\x0b\x0cd\x1cE\x85f\xa0g  ", None, "", " \n", "É é b", "b"]  # made up for the test
    doc, each, words = compression.split_words(compression.lowered(pa.array(["cut off", *texts]).slice(1)))
    want = [(i, w) for i, text in enumerate(texts) for w in (text or "").encode().lower().split()]
    assert [(i, words[k]) for i, k in zip(doc, each)] == want and len(set(words)) == len(words)


def test_fingerprints_follow_edits(spark, docs):
    text = prose(5, 400)
    own = editprints.fingerprint(text)
    near, far = (editprints.likeness(own, editprints.fingerprint(t)) for t in (text[:900] + text[905:], prose(6, 400)))
    assert own == editprints.fingerprint(text) and near > 0.8 > 0.5 > far
    backwards = " ".join(text.split()[::-1])
    assert editprints.likeness(own, editprints.fingerprint(backwards)) < near
    rows = editprints.edited_likeness(docs).collect()
    assert len(rows) == len(DOCS) and all(0 <= r["near_next"] <= 1 for r in rows)
    import hashlib
    by_id = {r["doc_id"]: r["edited_sha256"] for r in rows}
    assert by_id[8] == hashlib.sha256(editprints.edit(DOCS[7][1], DOCS[8][1]).encode()).hexdigest()
    assert by_id[10] == hashlib.sha256(editprints.edit("one two", DOCS[3][1]).encode()).hexdigest()


def test_toxicity_catches_unseen_spellings(spark):
    # Made up: "grumfle" and its kin stand for insults.
    rows = [(i, f"{prose(i, 30)} {('grumfle', 'grumfler', 'grumfles')[i % 3] if i % 4 == 0 else 'harbor'} {prose(-i, 9)}") for i in range(1, 401)]
    docs = spark.createDataFrame([*rows, (500, f"{prose(3, 25)} grumfling"), (501, prose(4, 25)), (502, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (501, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert scores[500] > 0.5 > scores[501] and 0 <= scores[502] < 0.5
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).select("toxicity").distinct().count() == 1


def test_toxicity_learns_from_one_row_of_a_doc_id(spark, monkeypatch):
    docs = spark.createDataFrame([(1, prose(i, 5)) for i in range(300)] + [(2, "one two"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda bags, labels: (len(bags.texts), sorted(labels)))
    assert toxicity.fit(docs, labels) == (3, [0, 0, 1])
