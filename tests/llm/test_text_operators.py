"""Operators on texts against plain versions of the same rules, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cradle.llm import language, near_duplicates, packing, quality, repeats, sentencepieces, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node string, spans int, n string"


def documents(spark, texts, rows=None):
    """Documents made up for the test, with extra columns whose names clash with inner ones."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "k", "x", 1, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Invented sentences with copies, shared passages, odd characters, nulls and a long text."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéöñß日", k=pick.randint(1, 9))) for _ in range(400)] + ["the", "of", "and"]
    line = lambda n: " ".join(pick.choices(vocabulary, k=n))
    shared = line(20)
    out = [None, "", " \n\t", "a", "the", "x" * 300, "x" * 200, "ab" * 100, "\x00" * 60 + "tail", "\x00" * 60 + "tale"]
    out += [line(pick.randint(5, 120)) + pick.choice(["", "\n" + shared, "\n" + shared + "\n" + line(8)]) for _ in range(60)]
    for _ in range(40):
        words = pick.choice(out[10:70]).split(" ")
        words[pick.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return out + out[20:30] + [line(6000)] + ["Same, TEXT here now ok!", "same text here now ok"]


@pytest.mark.parametrize("group_bytes,partitions", [(8 << 20, 8), (4000, 1), (4000, 2)])
def test_repeats_against_brute_force(spark, texts, monkeypatch, group_bytes, partitions):
    """Small groups make one task compare several of them next to copies already settled."""
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        check_repeats(spark, texts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def check_repeats(spark, texts):
    seen, want = {}, {}
    for doc, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i:i + 50], doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[doc] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeats(documents(spark, texts), with_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_near_duplicates_against_brute_force(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7e]+|[\x00]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    docs = documents(spark, texts)
    for most in (1000, 4):  # the second splits nodes and deals large ones into blocks
        got = near_duplicates.near_duplicates(docs, most=most).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (root[i], links[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_documents_without_id(spark):
    """Made-up texts; copies without id neither name a class nor get lost."""
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(100))
    rows = [(None, text), (5, text), (3, text), (7, text + " more"), (None, "alone " * 20), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) AS n_chars")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == {3: 3, 5: 3, 7: 3}
    left = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert sorted(r.text for r in left if r.doc_id is None) == sorted([text, "alone " * 20])
    assert [r.text for r in left if r.doc_id == 3] == [text]


def test_sifting_keeps_every_likely_text(spark):
    rows = spark.range(-3000, 3000).selectExpr("id AS doc_id", "'x' AS text")
    kept = near_duplicates._sift(rows, rows.filter("doc_id % 7 = 0").select("doc_id"))
    ids = {r.doc_id for r in kept.collect()}
    wanted = {i for i in range(-3000, 3000) if i % 7 == 0}
    assert wanted <= ids and len(ids) < len(wanted) + 10


def test_quality_counts_against_plain_rules(spark, texts):
    space = r"[^\x20\x09-\x0D]+"
    for r in quality.judge(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(space, text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        again = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(space, x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge(documents(spark, [])).count() == 0


def test_jensen_shannon_distance(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([([2.0, 0.0],), ([1.0, 1.0],), ([0.0, 5.0],)], "a array<double>")
    got = [r[0] for r in df.select(quality.distance(F.col("a"), [1.0, 0.0])).collect()]
    middle = math.sqrt((1 * math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)) / 2)
    assert got == pytest.approx([0.0, middle, 1.0])


def test_shards_keep_equal_texts_and_have_the_least_capacity(spark, texts):
    got = sharding.assign_shards(documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, where, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0


def test_capacity_search_against_all_cuts():
    pick = random.Random(1)
    for _ in range(200):
        sizes = [pick.randint(1, 20) for _ in range(pick.randint(1, 9))]
        shards = pick.randint(1, 4)
        ends = [0]
        for n in sizes:
            ends.append(ends[-1] + n)

        def best(first, left):
            if left == 1:
                return ends[-1] - ends[first]
            return min(max(ends[i] - ends[first], best(i, left - 1)) for i in range(first, len(ends)))

        whole = [True] * len(sizes)
        cuts = sharding.greedy_cuts(ends, whole, sharding.least_capacity(ends, whole, shards, False), shards, False)
        marks = [0, *cuts, ends[-1]]
        assert len(cuts) < shards and set(marks) <= set(ends) and max(b - a for a, b in zip(marks, marks[1:])) == best(0, shards)


@pytest.mark.parametrize("copies", [[], [1500], [1500, 300, 100]])
def test_large_groups_leave_the_other_shards_even(spark, copies):
    """Texts made up for the test; copies of the first ones hold up to two thirds of all bytes."""
    texts = [f"text {i} " * (i % 17 + 1) for i in range(2000)]
    common = [f"common {i} " * 9 for i in range(len(copies))]
    rows = texts + [t for t, n in zip(common, copies) for _ in range(n)]
    got = sharding.assign_shards(documents(spark, rows), 16).collect()
    sizes, where = Counter(), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        where[rows[r.doc_id]].add(r.shard)
    assert len(sizes) == 16 and all(len(s) == 1 for s in where.values())
    full = {next(iter(where[t])) for t, n in zip(common, copies) if n * (len(t) + 1) > sum(sizes.values()) / 16}
    rest = sorted(n for s, n in sizes.items() if s not in full)
    # Beside a large group, a shard may end early; all others are near equal.
    assert rest[len(full) + 1] > 0.9 * rest[-1]


def word_tokenizer():
    """The given tokenizer, the encoder made from its file, and a function that encodes texts by words."""
    import numpy as np
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing._encoders.pop(path, None)
    encoder = packing.word_encoder(path)

    def by_words(some):
        found = []
        for _, _, raw, ends in packing.steps(pa.array(some)):
            ids, counts = packing.word_ids(encoder, raw, ends)
            found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        return found

    return Tokenizer.from_file(path), encoder[0], by_words


def test_words_give_the_ids_of_whole_texts():
    """Texts made up for the test: capitals before accents, signs after letters, special tokens in any case."""
    pick = random.Random(8)
    parts = ["a", "E", "H", "T", "I", "the", "The", "é", "É", "ñ", "ß", "İ", "Σ", "ς", "×", "÷", "Ж", "日", "ǰ", "\u0301", "\u0331", "\u0307",
             "\u030c", "’", "'s", "'T", "$", "$$$", "#", "%", "&&&", "***", ".", ",", ";", "!", "(", ")", "|", "<", ">", "7", "12", "½", "🙂", " ", " ", "\n"]
    for special in ([], ["<|endoftext|>"], ["<|EndOfText|>", "x<|startoftext|>y"]):
        texts = ["".join(pick.choices(parts + special, k=pick.randint(0, 25))) for _ in range(3000)]
        full, _, by_words = word_tokenizer()
        assert by_words(texts) == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_alike_words_are_encoded_once():
    full, memory, by_words = word_tokenizer()
    texts = ["Größe größe größe$$$ größe, GRößE***", "word Word WORD word### word&&&"]
    assert by_words(texts) == [full.encode(t, add_special_tokens=False).ids for t in texts]
    assert len([w for w in memory.at if w[:1].isalpha()]) <= 3


def test_packing_round_trip_and_proportions(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, "Don't <|endoftext|> İstanbul éa ﬁ 12.5", " wide space\x1cX", "OK\x85next"]
    rows = packing.pack(documents(spark, odd), path, size=256, with_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id][r.offset] = r
    for doc, text in enumerate(odd):
        ids = b"".join(pieces[doc][i] for i in sorted(pieces[doc]))
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(memoryview(ids).cast("I")) == want
    total = Counter()
    for number, parts in sequences.items():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset].length
        assert at == 256 or number == 0
    source = lambda doc: f"s{doc % 4}" if doc % 5 else None
    for r in rows:
        total[source(r.doc_id)] += r.length
    for number, parts in sequences.items():
        held = Counter()
        for r in parts.values():
            held[source(r.doc_id)] += r.length
        size = sum(held.values())
        assert all(abs(held[s] - size * n / total.total()) <= 2 for s, n in total.items())
    assert packing.pack(documents(spark, []), path).count() == 0


@pytest.mark.parametrize("hot,group", [(0, 1 << 22), (300, 1 << 22), (20000, 500)])
def test_packing_spreads_small_sources(spark, monkeypatch, hot, group):
    """Made-up words from 80 small sources, in order of source, with or without a large one."""
    monkeypatch.setattr(packing, "GROUP_TOKENS", group)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = lambda doc: f"s{doc // 5}" if doc < 400 else "hot"
    rows = [(i, "the " * (10 + i % 7), source(i)) for i in range(400)] + [(400 + i, "of " * 50, "hot") for i in range(hot // 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    got = packing.pack(docs, path, size=128, with_ids=True).collect()
    tokens, places, total = defaultdict(int), defaultdict(int), Counter()
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        tokens[r.doc_id] += r.length
        places[r.sequence_id] += r.length
        total[source(r.doc_id)] += r.length
    assert tokens == {i: len(t.split()) + 1 for i, t, _ in rows}
    assert sorted(places) == list(range(len(places))) and all(n == 128 for s, n in places.items() if s)
    taken = {(r.sequence_id, r.offset + i) for r in got for i in range(r.length)}
    assert len(taken) == total.total() and max(at for _, at in taken) < 128
    held, done = Counter(), 0
    for number in range(len(places)):
        for r in got:
            if r.sequence_id == number:
                held[source(r.doc_id)] += r.length
        done += places[number]
        assert all(abs(held[s] - done * n / total.total()) <= 8 for s, n in total.items())


@pytest.mark.parametrize("targets", [{"s0": 0.5, "s1": 0.25}, {None: 0.1, "s2": 0.9}, {"s3": 1.0, "absent": 0.0}, {"s0": 0.7, "absent": 0.3}])
def test_packing_to_target_proportions(spark, targets):
    """Made-up words from four sources and an unnamed one. A sequence keeps the targets until a source runs out."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = lambda doc: f"s{doc % 5}" if doc % 5 < 4 else None
    rows = [(i, "the " * (20 + 40 * (i % 5) + i % 7), source(i)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    if 0.0 in targets.values():
        with pytest.raises(ValueError):
            packing.pack(docs, path, size=128, targets=targets)
        return
    got = packing.pack(docs, path, size=128, with_ids=True, targets=targets).collect()
    tokens, held = defaultdict(set), defaultdict(Counter)
    places = Counter((r.sequence_id, r.offset + i) for r in got for i in range(r.length))
    left = Counter()
    for r in got:
        tokens[r.doc_id] |= set(range(r.start, r.start + r.length))
        held[r.sequence_id][source(r.doc_id)] += r.length
        left[source(r.doc_id)] += r.length
    assert {d: len(t) for d, t in tokens.items()} == {i: len(t.split()) + 1 for i, t, _ in rows}
    total = Counter(left)
    assert max(places.values()) == 1 and len(places) == total.total()
    assert sorted(held) == list(range(len(held))) and all(h.total() == 128 for s, h in held.items() if s)
    rest, others = 1 - sum(targets.values()), sum(n for s, n in total.items() if s not in targets)
    weight = {s: targets.get(s, rest * n / others if others else 0) for s, n in total.items()}
    mixed = 0
    for number in range(len(held)):
        size, going = held[number].total(), {s for s in total if left[s] > 0}
        left -= held[number]
        # Sources that nothing was left for follow in their own proportions.
        due = weight if any(weight[s] > 1e-9 for s in going) else total
        share = sum(due[s] for s in going)
        # Sequences in which a source runs out hold two mixtures.
        if all(left[s] > 2 for s in going if due[s] > 1e-9):
            mixed += 1
            assert all(abs(held[number][s] - size * due[s] / share) <= 2 for s in going)
    assert mixed > len(held) / 3


def test_sentencepiece_parity(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [*(t for t in texts if t is None or "\x00" not in t), "  two  spaces ", "a\n\n b\t", "emoji 🙂 and ▁ mark", "ends "]
    for r in sentencepieces.encode_texts(documents(spark, odd), path).collect():
        text = odd[r.doc_id] or ""
        assert r.ids == own.encode(text) and r.n_tokens == len(r.ids)
        assert r.restored == ("▁" not in text)
    assert sentencepieces.encode_texts(documents(spark, []), path).count() == 0


def piece_model(pieces: list[tuple[str, float, int]], fallback: bool) -> bytes:
    """A small unigram model file: fields are a number shifted by three bits, a kind, and the value."""
    def field(number: int, value: bytes | int) -> bytes:
        if isinstance(value, int):
            return bytes([number << 3, value]) if number < 16 else bytes([number << 3 & 127 | 128, number >> 4, value])
        return bytes([number << 3 | 2, *([len(value)] if len(value) < 128 else [len(value) & 127 | 128, len(value) >> 7])]) + value

    rows = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", score) + field(3, kind)) for p, score, kind in pieces)
    return rows + field(2, field(3, 1) + field(35, int(fallback))) + field(3, field(3, 1) + field(4, 0) + field(5, 1))


@pytest.mark.parametrize("fallback", [False, True])
def test_unigram_parity(tmp_path, fallback):
    """A vocabulary made up for the test."""
    import pyarrow as pa
    import sentencepiece

    pick = random.Random(8)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", 0.0, 6) for i in range(256) if fallback]
    known = {"▁": -4.0} | {c: -5.0 - pick.random() for c in "abcdé\n"}
    while len(known) < 90:
        known["▁" * pick.randint(0, 1) + "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 4)))] = -3 - 4 * pick.random()
    data = piece_model(pieces + [(p, s, 1) for p, s in known.items()], fallback)
    own = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ["".join(pick.choice("aabbccddéé  \n" + "xž🙂" * (i % 3 == 0)) for _ in range(pick.randint(0, 60))) for i in range(400)]
    codec = sentencepieces.Codec(data)
    ids, counts = codec.encode(pa.array(texts))
    ends = [0, *counts.cumsum().tolist()]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [own.encode(t) for t in texts]
    if fallback:
        assert [codec.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])] == texts


def test_remembered_parts_stay_below_their_limit():
    import numpy as np
    import pyarrow as pa

    from cradle.llm.vocabulary import PartIds

    def encode(parts):
        sizes = np.array([len(p) % 3 for p in parts])
        return np.repeat([len(p) for p in parts], sizes), sizes

    memory = PartIds(encode, limit=100_000)
    for i in range(50):
        words = [b"x" * (j % 7) + b"%d" % (j * i) for j in range(300)] * 2
        ids, sizes, _ = memory(pa.array(words, pa.large_binary()))
        assert ids.tolist() == [len(w) for w in words for _ in range(len(w) % 3)] and sizes.tolist() == [len(w) % 3 for w in words]
        assert memory.held < 200_000


def test_language_spans_and_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs.filter("doc_id % 5 != 0"))
    found = language.label_languages(docs.filter("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    by = {r.lang: r.text for r in docs.filter("length(text) > 800 and doc_id < 200").collect()}
    mixed = by["en"][:400] + " " + by["de"][:400]
    odd = [None, "", "12 34 --", mixed, "日本語"]
    got = {r.doc_id: r for r in language.label_languages(documents(spark, odd), model).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[4].lang_pred in model.languages
    assert [s.lang for s in got[3].spans] == ["en", "de"]
    empty = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(docs, empty).collect()} == {"und"}
    assert language.label_languages(documents(spark, []), model).count() == 0


def test_label_search_against_all_paths():
    import itertools

    import numpy as np

    scores = np.random.default_rng(3).normal(size=(7, 3)).astype(np.float32)
    for first, last in ((0, 4), (4, 7)):
        value = lambda path: sum(scores[first + i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=last - first), key=value)
        got = language.best_labels(scores, np.array([0, 4, 4, 7]), 0.7)[first:last]
        assert tuple(got) == best
