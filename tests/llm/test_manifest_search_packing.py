"""Merkle proofs, ranked search and packing against plain Python versions. All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replika.llm import encoding, lexical_search, merkle_log, retrieval_packing

SCHEMA = "doc_id long, text string, lang string, digest string, rank string"


def _texts():
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdEé", k=pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 150))) for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", " \n", "...", "Ünï " * 4000, "word " * 9000, "a<|endoftext|>b  c"]


@pytest.fixture(scope="module")
def rows():
    langs = ["en", "de", None, ""]
    out = [(i * 3, t, langs[i % 4 if i % 7 else 0], "clash", "clash") for i, t in enumerate(_texts())]
    return [*out, out[5], (None, "no key", "en", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


# -- Merkle proofs -----------------------------------------------------------------------------

def _hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """(root, each leaf's siblings as (left, right) lists), level by level with eight children a node."""
    paths = [[] for _ in leaves]
    nodes = [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for low in range(0, len(nodes), 8):
            run = [x for x, _ in nodes[low : low + 8]]
            for k, (_, below) in enumerate(nodes[low : low + 8]):
                for i in below:
                    paths[i].append((run[:k], run[k + 1 :]))
            above.append((_hex(*run), [i for _, below in nodes[low : low + 8] for i in below]))
        nodes = above
    return nodes[0][0], paths


def _proofs(rows):
    """rows: (doc_id, group, digest, claim) with digests as hex text."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = [sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in order]
    trees = [_tree([r[2] for r in part]) for part in own]
    root, above = _tree([t[0] for t in trees])
    for part, (subroot, paths), up in zip(own, trees, above):
        for (doc, _, digest, claim), path in zip(part, paths):
            folded = claim
            for left, right in path + up:
                folded = _hex(*left, folded, *right)
            siblings = [x for left, right in path + up for x in left + right]
            yield doc, digest, subroot, root, _hex(*siblings), folded


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


def _proved(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, grp string, digest string, claim string").repartition(5)
    return merkle_log.prove_rows(frame.withColumns({c: F.unhex(c) for c in ("digest", "claim")})).collect()


def test_proofs_match_a_plain_tree(spark, rows):
    nodes = [(r[0], r[2], _hex(str(r)), _hex(str(r), "x" * (i % 3 == 0))) for i, r in enumerate(rows)]
    assert _sorted(_proved(spark, nodes)) == _sorted(_proofs(nodes))


def test_proofs_over_several_tiers_of_blocks(spark):
    nodes = [(i, "one", _hex(str(i)), _hex(str(i))) for i in range(2 * merkle_log.BLOCK_NODES + 9)]
    nodes += [(i, "two", _hex(str(-i)), _hex("changed")) for i in range(8)]
    got = _proved(spark, nodes)
    assert _sorted(got) == _sorted(_proofs(nodes))
    assert Counter(r["folded_root"] == r["root"] for r in got) == {True: len(nodes) - 8, False: 8}


def test_log_places_follow_from_subtree_sizes():
    for n, levels in ((1, 0), (8, 1), (9, 2), (65, 3), (4096, 4), (700, 4)):
        log = merkle_log.append_log([i.to_bytes(32, "big") for i in range(n)], levels)
        places = [merkle_log.places(k, n) for k in range(levels + 1)]
        assert sorted(np.concatenate(places).tolist()) == list(range(len(log) // 32))
        assert [int.from_bytes(log[32 * p : 32 * p + 32], "big") for p in places[0]] == list(range(n))


def test_record_digest_tells_null_from_text(spark):
    frame = spark.createDataFrame([(1, None), (1, "-"), (1, ""), (12, "é")], "a long, b string")
    got = [r[0] for r in frame.select(F.lower(F.hex(merkle_log.record_digest(F.col("a"), F.col("b"))))).collect()]
    assert got == [_hex("1:1-"), _hex("1:11:-"), _hex("1:10:"), _hex("2:122:é")]


def test_no_rows_give_no_proofs(spark):
    assert _proved(spark, []) == []


# -- ranked search -----------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranking(docs, items, best):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    for item, terms in wanted.items():
        scores = []
        for doc, count in counts:
            longer = 10 + 90 * count.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * longer)) for t in terms if count[t])
            scores += [(-score, doc is not None, doc)] if score else []
        for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best]):
            yield item, rank + 1, doc, -score


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_search_matches_a_plain_ranking(spark, docs, rows, block_bytes):
    texts = _texts()
    items = [(i, texts[i * 3][:200]) for i in range(12)] + [(1, "word"), (20, None), (21, ""), (22, "zzzz"), (None, texts[4])]
    frame = spark.createDataFrame(items, "item_id int, text string")
    got = lexical_search.search(docs, frame, best=4, block_bytes=block_bytes).collect()
    assert _sorted(got) == _sorted(_ranking([r[:2] for r in rows], items, 4))


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


# -- encoding and packing ----------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_batch_encoding_equals_whole_texts(tokenizer):
    pick = random.Random(2)
    parts = ["a", "Be", "é", "日", " ", "  ", "\n", "\r\n", " ", " ", "\x1c", "'s", "'", "1", "!?", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(4000)] + _texts()
    ids, bounds = encoding.BatchEncoder(tokenizer).encode(pa.array(texts))
    whole = Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[s:e].tolist() for s, e in zip(bounds, bounds[1:])] == [x.ids for x in whole]


def test_packing_keeps_every_id_once_in_full_sequences(docs, rows, tokenizer):
    size = 256
    pieces = retrieval_packing.pack_documents(docs, tokenizer, size=size).collect()
    plain = Tokenizer.from_file(tokenizer)
    whole = Counter((r[0], tuple(plain.encode(r[1] or "", add_special_tokens=False).ids + [1])) for r in rows)
    at, found = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        ids = tuple(np.frombuffer(p["ids"], "<u4").tolist())
        assert p["offset"] == at.get(p["sequence_id"], 0)
        at[p["sequence_id"]] = p["offset"] + len(ids)
        found[p["doc_id"], p["start"], ids] += 1
    assert sum(len(ids) * n for (_, _, ids), n in found.items()) == sum(len(ids) * n for (_, ids), n in whole.items())
    once = Counter(r[0] for r in rows)
    alone = {doc: ids for doc, ids in whole if once[doc] == 1}
    for doc, ids in alone.items():
        parts = sorted((s, part) for d, s, part in found if d == doc)
        assert tuple(x for _, part in parts for x in part) == ids
    tasks = {s >> 40 for s in at}
    assert max(at.values()) == size and sum(n < size for n in at.values()) <= len(tasks)


def test_packing_puts_related_documents_together(spark, tokenizer):
    pick = random.Random(4)
    topics = [["".join(pick.choices("abcdefgh", k=7)) for _ in range(30)] for _ in range(8)]
    texts = [(i, " ".join(pick.choices(topics[i % 8], k=20))) for i in range(400)]
    pieces = retrieval_packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer, size=512)
    together = defaultdict(list)
    for p in pieces.collect():
        together[p["sequence_id"]].append(p["doc_id"] % 8)
    same = sum(max(Counter(topic).values()) for topic in together.values()) / sum(map(len, together.values()))
    assert same > 0.7


def test_packing_of_an_empty_table(docs, tokenizer):
    assert retrieval_packing.pack_documents(docs.limit(0), tokenizer).count() == 0
