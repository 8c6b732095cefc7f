"""Text operators against plain Python versions. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from replika.llm import (
    benchmark_overlap,
    language,
    line_templates,
    piece_sampling,
    repeated_passages,
    shard_tree,
    simhash_links,
    token_files,
)
from replika.session import work_root

SCHEMA = "doc_id long, text string, lang string, size string, row string"


def _texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    passage = " ".join(pick.choices(words, k=60))
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(40)]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(6)]
    texts += [texts[3], texts[3], texts[4] + " end", passage + "\n" + passage, "x y " * 50]
    return [*texts, None, "", "  \t\n", "a\n\nb  c   d", "1234 !?", "Ünï" * 3000, "word " * 20000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    codes = {i: simhash_links.fingerprint((t or "").encode()) for i, t in texts.items()}
    want = _groups(list(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_links.simhash_groups(docs).collect()}
    assert got == {i: (codes[i], want[i]) for i in codes}
    assert simhash_links.drop_near_copies(docs).count() == len(set(want.values()))
    assert simhash_links.simhash_groups(empty).count() == 0


def test_common_blocks_of_bits_are_split_without_losing_links(spark):
    codes = [(i, (i * 37) % 1024 << 20) for i in range(300)]
    found = simhash_links.near_groups(spark.createDataFrame(codes, "doc_id long, code long"), block_codes=50)
    want = _groups([c for _, c in codes], lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for i, c in codes:
        smallest.setdefault(want[c], i)
    assert {r.code: r.component for r in found.collect()} == {c: smallest[want[c]] for _, c in codes}


def test_gray_index_finds_every_near_code():
    pick = np.random.default_rng(1)
    codes = np.unique(pick.integers(0, 1 << 12, 900).astype(np.uint64))
    a, b = simhash_links.GrayIndex(codes).near(codes, 2)
    want = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(want))))


@pytest.mark.parametrize("reference_stretches", [1000, 3, 0])
def test_repeated_windows_match_plain_count(docs, texts, empty, reference_stretches):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = repeated_passages.remove_repeats(docs, reference_stretches=reference_stretches)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == want
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("reference_stretches", [1000, 2])
def test_repeats_in_rows_without_an_id_of_their_own(spark, reference_stretches):
    word = [f"w{i}" for i in range(400)]
    passage = word[:50]
    texts = [word[i : i + 20] + passage + word[i + 20 : i + 40] for i in range(60, 360, 40)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, word[60:90]), (8, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows] + [(None, None), (7, None)], "doc_id long, text string")
    found = repeated_passages.remove_repeats(docs, reference_stretches=reference_stretches).collect()
    want = [(i, len(t), 90 if i == 8 else 50 if len(t) == 90 else 0) for i, t in rows] + [(None, 0, 0), (7, 0, 0)]
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in found) == Counter(want)


def test_automaton_gives_the_longest_match_elsewhere():
    symbols = [99, *random.Random(3).choices([1, 2, 3], k=300)]
    matches = repeated_passages.SuffixAutomaton(symbols).matches()

    def elsewhere(end, n):
        return any(symbols[e - n : e] == symbols[end - n : end] for e in range(n, len(symbols) + 1) if e != end)

    for end, n in enumerate(matches.tolist(), 1):
        assert (n == 0 or elsewhere(end, n)) and not elsewhere(end, n + 1)


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_windows_match_plain_search(spark, docs, texts, block_bytes):
    long = [t for t in texts.values() if t and 30 < len(t.split()) < 200]
    items = [(1, " ".join(long[0].upper().split()[3:20])), (2, " ".join(long[1].split()[:4])), (3, None), (4, "?!"),
             (None, " ".join(long[2].split()[:12])), (12, " ".join(long[0].split()[3:20])), (5, "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(t):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    windows = defaultdict(set)
    for item, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    want = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        want[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    found = benchmark_overlap.find_overlaps(docs, benchmark, block_bytes=block_bytes)
    found = found.select("row.doc_id", "n_words", benchmark_overlap.n_hit("hits").alias("hit"), "items")
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.collect()} == want
    assert benchmark_overlap.drop_contaminated(docs, benchmark).count() == sum(not x[1] for x in want.values())


def test_an_item_of_one_repeated_word_takes_no_more_than_its_length(spark):
    rows = [(1, "0 " * 20_000), (2, "0 0 0"), (3, "1 " * 9)]
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for name in ("doc_id", "item_id"))
    found = benchmark_overlap.find_overlaps(docs, items).collect()
    got = {r.row.doc_id: ([tuple(h) for h in r.hits], r["items"]) for r in found}
    assert got == {1: ([(0, 20_000)], ["1", "2"]), 2: ([(0, 3)], ["2"]), 3: ([(0, 9)], ["3"])}


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_root(spark, "token-files")
    repeated = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 6").selectExpr(
        "cast(null as long) AS doc_id", "text", "lang", "size", "row"))
    token_files.write_token_files(repeated, path, model)
    tokenizer, at = Tokenizer.from_file(model), 0
    want = []
    for i in [None, *sorted([*texts, 3])]:
        ids = [*tokenizer.encode(texts[6 if i is None else i] or "", add_special_tokens=False).ids, 2]
        want.append((i, at, ids))
        at += len(ids)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()]
    assert sorted(got, key=lambda x: x[1]) == want
    for part in spark.read.parquet(f"{path}/manifest").collect():
        file = token_files.TokenFile(path, part["name"], part["width"])
        assert file.get(10**12) is None


def test_token_files_encode_each_word_once(tmp_path, monkeypatch):
    real, seen = tokenizers.Tokenizer, Counter()

    class Counting:
        def __init__(self, inner):
            self.inner, self.model = inner, self

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            seen.update(word for t in texts for word in re.findall("[a-z]+", t))
            return self.inner.encode_batch_fast(texts, **options)

        def tokenize(self, text):
            seen.update(re.findall("[a-z]+", text))
            return self.inner.model.tokenize(text)

    model = tmp_path / "model.json"
    model.symlink_to(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_file=lambda path: Counting(real.from_file(path))))
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [f"- {a}, {b}. {a}!\u00a0? {b}; {a}" for a in ("red", "green") for b in ("house", "tree")] * 3
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    (file,) = token_files._write(iter([batch]), f"file://{tmp_path}", str(model), 2)
    whole = real.from_file(str(model)).encode_batch(texts, add_special_tokens=False)
    stored = np.fromfile(tmp_path / f"{file.column('name')[0]}.ids", "<u2").tolist()
    assert stored == [i for x in whole for i in (*x.ids, 2)]
    assert seen == {"red": 1, "green": 1, "house": 1, "tree": 1}


def test_shards_take_rows_only_when_added(docs, texts, empty):
    tree = shard_tree.even_tree(7, per_rack=2, racks=2)
    rows = shard_tree.place(docs, tree).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 7)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    grown = shard_tree.place(docs, [*tree, shard_tree.in_new_region(tree)])
    assert {r.doc_id: r.shard for r in grown.collect()} == {r.doc_id: r.grown_shard for r in rows}
    assert shard_tree.place(empty, tree).count() == 0


def test_changed_weights_move_rows_only_in_their_subtrees(spark):
    tree = shard_tree.even_tree(8, per_rack=2, racks=2)
    keys = spark.range(20_000).withColumnRenamed("id", "key")

    def ways(shards):
        return {r.key: (r.region_draw.child, r.rack, r.shard) for r in shard_tree.descend(keys, "key", shards).collect()}

    def with_shard(number, **change):
        return [replace(s, **change) if s.number == number else s for s in tree]

    old, heavier = ways(tree), ways(with_shard(0, weight=3.0))
    share = Counter(shard for _, _, shard in heavier.values())
    assert abs(share[0] / 20_000 - 0.3) < 0.015 and all(abs(share[i] / 20_000 - 0.1) < 0.01 for i in range(1, 8))
    for before, after in zip(old.values(), heavier.values()):
        assert before == after or after[0] == 0
        assert before[0] != after[0] or before[1] == after[1] or after[1] == 0
    moved = ways(with_shard(1, rack=1))
    assert {k for k in old if old[k][0] != moved[k][0]} == set()
    assert {k for k in old if old[k][2] != moved[k][2]} and all(old[k] == moved[k] for k in old if old[k][0] == 1)


def test_piece_samples_are_distinct_and_decode(spark, docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = piece_sampling.sample_pieces(docs, model, k=3, decoded=True).persist()
    seen = defaultdict(set)
    for r in samples.collect():
        seen[r.row.doc_id].add(tuple(r.ids))
        assert r.log_prob <= 0 and r.log_inclusion <= 0 and r.text == (texts[r.row.doc_id] or "")
    assert all(len(s) == 3 for i, s in seen.items() if len((texts[i] or "").split()) > 8)
    assert seen.keys() == texts.keys()
    decoded = piece_sampling.decode_pieces(samples.drop("text"), model).select("row.row.doc_id", "text").collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded)


def test_decoding_of_odd_ids(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0, 99999, None]), (4, [3 + 0xC3])], "n int, ids array<int>")
    got = {r.row.n: r.text for r in piece_sampling.decode_pieces(rows, model).collect()}
    assert got[1] == got[2] == "" and set(got[3] + got[4]) <= {"\ufffd"}


def test_lattices_take_up_memory_only_for_what_they_hold_and_keep_it_when_they_grow(monkeypatch):
    monkeypatch.setattr(piece_sampling, "ROOM", 1 << 22)
    lattices = piece_sampling.Lattices(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    lattices._store("upto", 0, np.ones(1 << 22))
    before = resident()
    lattices._store("upto", 1 << 22, np.full(10, 2.0))
    assert len(lattices.upto) == 1 << 23 and resident() - before < 16 << 20
    assert (lattices.upto[: 1 << 22] == 1).all() and (lattices.upto[1 << 22 :][:10] == 2).all()


def test_first_sample_follows_the_lattice_probabilities(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the' AS text")
    rows = piece_sampling.sample_pieces(docs, model, k=1).select("ids", "log_prob").collect()
    share = Counter(tuple(r.ids) for r in rows)
    for ids, log_prob in {(tuple(r.ids), r.log_prob) for r in rows}:
        assert abs(share[ids] / 4000 - np.exp(log_prob)) < 0.04


def test_recurring_lines_leave_from_all_but_the_first_document(spark, empty):
    own = [f"document {'abcdefghijklmnop'[i]} tells its very own story number" for i in range(14)]
    rows = [(i, f"{t}\nPage {i} of 99 printed by the archive\nlast {t}") for i, t in enumerate(own)] + [(99, None), (98, "")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.row.doc_id: (r.text, r.n_dropped) for r in found.collect()}
    assert got[0] == (rows[0][1], 0) and got[99] == (None, 0) and got[98] == ("", 0)
    assert all("archive" not in got[i][0] and got[i][1] >= 1 for i in range(1, 14))
    copies = spark.createDataFrame([(i, "one line here\nand another line") for i in range(30)], "doc_id long, text string")
    assert line_templates.without_recurring_lines(copies).count() == 30
    assert line_templates.without_recurring_lines(empty).count() == 0


def _without_recurring(spark, lines):
    """The texts of 36 made-up documents, each with a line of its own and one of ``lines`` in turn."""
    rows = [(i, f"{chr(97 + i % 26) * (i + 1)} stands only here\n{lines[i % len(lines)]}") for i in range(36)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    return [r.text for r in found.orderBy("row.doc_id").collect()]


def test_lines_with_equal_beginnings_have_templates_of_their_own(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Licensed under the terms of our shop.",
             "Licensed under the rules your club made."]
    got = _without_recurring(spark, lines)
    assert [sum(line in text for text in got) for line in lines] == [1, 1, 1]


def test_template_is_found_beside_commoner_lines_that_share_a_part(spark):
    ending = [f"We thank all the {w} people who came here" for w in ("kind", "good", "many", "old", "young", "nice")]
    other = "We thank all the kind people for great support"
    got = _without_recurring(spark, [*ending, other, other, other, other, other, other])
    assert sum("who came here" in text for text in got) == sum("great support" in text for text in got) == 1


def test_long_line_recurs_from_two_documents_on(spark):
    long = " ".join(f"word{chr(97 + i)}" for i in range(25))
    rows = [(1, f"first\n{long}"), (2, f"{long}\nsecond"), (3, "a short line\nthird"), (4, "a short line\nfourth")]
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {**dict(rows), 2: "second"}


def test_lines_that_agree_only_at_the_beginning_or_in_having_numbers_stay(spark):
    lines = [f"1 cup of {what}" for what in ("sugar", "milk", "flour", "water")]
    lines += [" ".join(str(i * k) for k in range(7, 16)) for i in range(1, 6)]
    got = _without_recurring(spark, lines)
    assert all(lines[i % len(lines)] in text for i, text in enumerate(got))


def _plain_language(rows, text):
    """Scores by the method itself, with dictionaries: known words, else the longest n-grams known."""
    counts = defaultdict(Counter)
    for words, lang in {(tuple(re.findall(r"[^\W\d_]+", t.lower())), lang) for t, lang in rows}:
        for word in words:
            counts[lang, 0][word] += 1
            for n in range(1, 5):
                marked = f"^{word}$"
                counts[lang, n].update(marked[i : i + n] for i in range(max(1, len(marked) - n + 1)))
    langs = sorted({lang for _, lang in rows})

    def score(n, term):
        if any(term in counts[lang, n] for lang in langs):
            return [np.log((counts[lang, n][term] or 0.5) / (counts[lang, n].total() + 1)) for lang in langs]

    total = np.zeros(len(langs))
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        found = [s] if (s := score(0, word)) else []
        for n in range(4, 0, -1):
            marked = f"^{word}$"
            found = found or [s for i in range(len(marked) - n + 1) if (s := score(n, marked[i : i + n]))]
        total += np.mean(found, axis=0) if found else 0
    share = np.exp(total - total.max())
    return langs[share.argmax()], share.max() / share.sum()


def test_language_scores_match_a_plain_version(spark):
    pick = random.Random(7)
    rows = [(" ".join("".join(pick.choices(letters, k=pick.randint(1, 6))) for _ in range(8)), lang)
            for lang, letters in (("de", "aeinßü"), ("en", "aeinth"), ("fr", "aeinéê")) for _ in range(20)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["".join(pick.choices("aeinßüthéê ,1", k=40)) for _ in range(200)] + ["", "ß", "a" * 3000]
    langs, scores = model.predict(texts)
    for text, lang, score in zip(texts, langs, scores):
        if text:
            assert (lang, pytest.approx(score, abs=1e-3)) == _plain_language(rows, text)


def test_language_stage_corrects_labels_and_drops_texts_without_letters(spark, empty):
    rows = [(i, "the house and the garden are green", "en") for i in range(5)]
    rows += [(9 + i, "das haus und der garten sind grün", "de") for i in range(5)]
    odd = [(20, "das haus und der garten sind sehr grün", "en"), (21, "the green garden", None), (22, "12 ²!", "en"), (23, None, "de")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in language.settle_language(docs, sure=0.9).collect()}
    assert got == {**{r[0]: r[2] for r in rows}, 20: "de", 21: "en"}
    assert language.settle_language(empty).count() == 0


def test_language_with_many_copies_of_few_texts_is_learned(spark):
    rows = [(text, "de") for text in ("das haus ist grün", "der garten ist groß") for _ in range(500)]
    rows += [("the house is green", "en")]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), sample=5)
    assert model.languages == ["de", "en"] and model.predict(["der garten"])[0] == ["de"]
