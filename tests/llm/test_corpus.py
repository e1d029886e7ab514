"""The training-data operators against plain Python versions, over small documents with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.llm import (chat, licenses, mixing, near_vectors, packing, quality, secret_scan, set_join,
                          sharding, token_counts)
from churnkit.operators import components
from churnkit.session import new_run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank int"


def make_documents():
    """Invented documents: prose, copies with few changes, nulls, empty, very long and control characters."""
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 300))) for _ in range(60)]
    base = rng.choices(pool, k=200)
    for edits in range(60):
        words = list(base)
        for _ in range(edits % 6):
            words[rng.randrange(200)] = rng.choice(pool)
        texts.append("  ".join(words).upper() if edits % 7 == 0 else "\n".join(words))
    texts += [None, "", " \t\n", "one", "One  ", "a b c d", "x y z " * 100, "line one\nline one\n\n\nline one", "é" * 5000,
              " ".join(rng.choices(pool, k=12000)), "\x01\x02 password: '\x03abc' PassWord=hunter2hunter2 token=abc 😀 secret:abcdefg",
              "AKIA" + "B" * 20 + " AKIASHORT " + "0af" * 9 + " api_key = \"zzzzzzzz\"", "-----BEGIN RSA PRIVATE KEY-----",
              "Licensed under the MIT License. Under the MIT license", "Apache License, Version 2.0; CC-BY-NC 4.0", "a <|endoftext|> b"]
    sources = ["s0", "s0", "s1", "é", None, "s3"]
    return [(k, text, ["en", None][k % 9 == 0], sources[k % 6], None, k) for k, text in enumerate(texts)]


DOCS = make_documents()
TEXTS = {k: text or "" for k, text, *_ in DOCS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def roots(ids, linked):
    root = {k: k for k in ids}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {k: top(k) for k in ids}


def similar_by_force(texts):
    """Number of shingles, least connected id and number of links of each text, from all pairs."""
    sets = {}
    for k, text in texts.items():
        words = WORDS.findall(lower(text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    links, connected = Counter(k for pair in pairs for k in pair), roots(sets, pairs)
    return {k: (len(sets[k]), connected[k], links[k]) for k in sets}


def similar_by_join(spark, docs):
    found = by_id(set_join.join_similar(docs, new_run_dir(spark, "t")))
    return {k: (r["n_shingles"], r["component_id"], r["n_links"]) for k, r in found.items()}


def test_similar_sets_link(spark, docs, no_docs):
    assert similar_by_join(spark, docs) == similar_by_force(TEXTS)
    assert set_join.join_similar(no_docs, new_run_dir(spark, "t")).count() == 0


def test_links_between_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 5)
    assert similar_by_join(spark, docs) == similar_by_force(TEXTS)


def test_pages_built_from_shared_passages(spark, monkeypatch):
    """Such pages form one large family, which is compared by common passage instead of as a whole."""
    rng = random.Random(8)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(40)]
    pages = [rng.sample(passages, 12) for _ in range(150)]
    pages += [page[:-1] + [rng.choice(passages)] for page in pages[:40]] + [page[:-1] for page in pages[:20]]
    texts = {k: "\n".join(page) for k, page in enumerate(pages)}
    expected = similar_by_force(texts)
    assert sum(links > 0 for _, _, links in expected.values()) > 60
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    table = table.union(table.where("doc_id = 0").selectExpr("doc_id + 1000", "text")).cache()
    expected = similar_by_force(texts | {1000: texts[0]})
    for sets in (1024, 8):
        monkeypatch.setattr(set_join, "BLOCK_SETS", sets)
        assert similar_by_join(spark, table) == expected


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 200)] + [(7, 7), (300, 300)]
    found = components.connect(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert dict(found) == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 200)}


def test_quality_measures(spark, docs, no_docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = by_id(quality.judge_documents(docs, vocabulary, new_run_dir(spark, "t")))
    for k, text in TEXTS.items():
        words, seen, again = WORDS.findall(text), set(), 0
        times, repeated = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if times[tuple(words[i : i + 3])] > 1:
                repeated |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if WORDS.search(line):
                again += line in seen
                seen.add(line)
        row = found[k]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == (
            len(words), sum(map(len, words)), again, len(repeated)), k
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert all(found[k]["kept"] for k in range(120) if not found[k]["base_failed"])
    assert quality.judge_documents(no_docs, vocabulary, new_run_dir(spark, "t")).count() == 0


def test_each_band_rejects_what_differs_from_its_peers(spark):
    # Invented prose, and three texts deliberately spoiled for the test: split words, rare characters, few different words.
    rng = random.Random(8)
    syllables = ["con", "ter", "ment", "ing", "pre", "sta", "lo", "ver", "and", "ri"]
    pool = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(600)]
    texts = [" ".join(rng.choices(pool, k=200) + ["\U0001F9FF"] * (k % 2)) for k in range(200)]
    split = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)) for _ in range(270))
    rare = " ".join(rng.choices(pool, k=170) + ["government"] * 20 + ["\U0001F9FF" + word for word in rng.choices(pool, k=9)])
    few = " ".join(rng.choices(pool[:12], k=230))
    table = spark.createDataFrame([(k, text, "en") for k, text in enumerate([*texts, split, rare, few])], "doc_id bigint, text string, lang string")
    found = by_id(quality.judge_documents(table, quality.default_vocabulary(), new_run_dir(spark, "t")))
    assert not any(row["base_failed"] for row in found.values())
    assert sorted(k for k, row in found.items() if not row["kept"]) == [200, 201, 202]


def test_shards_are_equal_and_gapless(docs, no_docs):
    found = sharding.shuffle_into_shards(docs, 7).collect()
    assert sorted(r["doc"]["doc_id"] for r in found) == sorted(TEXTS)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(no_docs, 7).count() == 0


def test_hypergeometric_draws_follow_their_distribution():
    rng = random.Random(1)
    drawn = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20000)]
    assert abs(sum(drawn) / 20000 - 6) < 0.05
    assert abs(sum((d - 6) ** 2 for d in drawn) / 20000 - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    matrix = sharding.draw_transfer_matrix([5, 0, 12], [6, 6, 5], 3)
    assert [sum(line) for line in matrix] == [5, 0, 12] and [sum(c) for c in zip(*matrix)] == [6, 6, 5]


def test_phrases_and_notices_are_found(spark, docs):
    found = by_id(licenses.scan_licenses(docs))
    for k, text in TEXTS.items():
        words, places, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), [], set()
        for phrase, label in licenses.PHRASES.items():
            for i in range(len(words)):
                if words[i : i + len(phrase.split())] == phrase.split():
                    places.append(i)
                    labels.add(label)
        row = found[k]
        assert tuple(row)[1:6] == (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))), k
    notice = licenses.NOTICES[0][1].replace("copy", "duplicate")
    one = spark.createDataFrame([(1, "x " + notice), (2, notice[:60])], "doc_id bigint, text string")
    assert [r["labels"] for r in licenses.scan_licenses(one).orderBy("doc_id").collect()] == ["mit", ""]


def test_short_grants_and_changed_notices_are_found(spark):
    words = dict((label, notice) for label, notice, _ in licenses.NOTICES[:6])["mit"].split()
    texts = {
        "This work is licensed under the GNU General Public License version 3.": "gpl",
        "Released under the GNU Lesser General Public License": "lgpl",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        " ".join(words[:14] + ["single"] + words[14:]): "mit",
        " ".join(words[:14] + words[15:]): "mit",
        "They compared the GNU General Public License with others.": "",
    }
    texts[licenses.NOTICES[10][1]] = licenses.NOTICES[10][0]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(licenses.scan_licenses(table))
    assert [found[k]["labels"] for k in range(len(texts))] == list(texts.values())


def test_secrets_at_exact_places(spark, docs):
    rules = (("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24))
    ledger = new_run_dir(spark, "t")
    found = by_id(secret_scan.scan_secrets(docs, ledger).withColumn("line", secret_scan.join_spans(F.col("spans"))))
    for k, text in TEXTS.items():
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, rule, group, least) in enumerate(rules)
                       for m in rule.finditer(text) if len(m[group]) >= least)
        base = [s for s in found[k]["line"].split(",") if s and not s.startswith("private_key")]
        assert base == [f"{kind}:{start}:{end}" for start, _, kind, end in spans], k
    stored = spark.read.parquet(ledger).count()
    assert stored == len({hashlib.sha256(t.encode()).digest() for t in TEXTS.values()})
    secret_scan.scan_secrets(docs, ledger).count()
    assert spark.read.parquet(ledger).count() == stored
    clean = docs.join(secret_scan.scan_secrets(docs, ledger), "doc_id").select(secret_scan.redact(F.col("text"), F.col("spans")).alias("t"))
    assert not [r["t"] for r in clean.collect() if r["t"] and ("hunter2" in r["t"] or "AKIAB" in r["t"])]


def test_no_part_of_a_private_key_is_left(spark):
    # Invented keys: random letters in the shape of a key file.
    rng = random.Random(4)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=n)) for n in (64, 64, 64, 22)]
    lines[-1] += "=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n\n"
    body = "\n".join(lines)
    texts = {
        f"a {begin}\n{body}\n{end} b": "a [secret] b",
        f"a {begin}\r\n{head}{body}\n{end}\nb {begin}\n{body}\n{end}": "a [secret]\nb [secret]",
        f"a '{begin}\\n" + "\\n".join(lines) + f"\\n{end}' b": "a '[secret]' b",
        f"a {begin}\n{head}{body}\nand then some words": "a [secret]\nand then some words",
        f"a {begin}\n{body}": "a [secret]",
        f"a {begin} opens a key - and {begin}\n{body}\n{end}": "a [secret] opens a key - and [secret]",
        f"{begin.replace('RSA', 'PGP').replace('KEY', 'KEY BLOCK')}\n\n{body}\n=aB3d\n{end.replace('RSA', 'PGP').replace('KEY', 'KEY BLOCK')}\nb": "[secret]\nb",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = table.join(secret_scan.scan_secrets(table, new_run_dir(spark, "t")), "doc_id")
    found = clean.select("text", secret_scan.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert dict(found) == texts


def test_mixed_words_come_near_their_targets(docs, no_docs):
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD))
    found = mixing.mix_to_targets(docs, words).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(TEXTS) and {r["copies"] for r in found} <= {0, 1, 2}
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        taken, longest = sum(r["copies"] * r["size"] for r in own), max(r["size"] for r in own)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert own[0]["target"] <= 2 * own[0]["source_size"] and abs(taken - own[0]["target"]) <= longest / 2 + 1
    assert abs(sum({r["source"]: r["target"] for r in found}.values()) - 1.5 * sum(r["size"] for r in found)) < 1
    assert sorted(found) == sorted(mixing.mix_to_targets(docs, words).collect())
    assert mixing.mix_to_targets(no_docs, words).count() == 0


def test_packing_keeps_every_word_and_copies_apart(spark, docs, no_docs):
    twice = docs.union(docs.limit(20))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD))
    found = packing.pack_documents(twice, words, F.sha2(F.coalesce("text", F.lit("")), 256), new_run_dir(spark, "t"), capacity=512).collect()
    bins = {}
    for r in found:
        bins.setdefault(r["sequence_id"], []).append(r)
    assert sum(r["length"] for r in found) == sum(len(WORDS.findall(t["text"] or "")) + 1 for t in twice.collect())
    for rows in bins.values():
        assert sum(r["length"] for r in rows) <= 512 and len({r["cluster"] for r in rows}) == len(rows)
        assert max(Counter(r["source"] for r in rows).values()) <= 2
    assert packing.pack_documents(no_docs, words, F.lit("x"), new_run_dir(spark, "t")).count() == 0


def test_packed_pieces_carry_their_words(spark, docs):
    found = {}
    for r in packing.pack_words(spark, docs.union(docs.limit(20))).collect():
        assert len(WORDS.findall(r["text"])) in (r["length"], r["length"] - 1)
        found.setdefault(r["doc_id"], {})[r["piece"]] = r["text"]
    assert {k: "".join(pieces[n] for n in sorted(pieces)) for k, pieces in found.items()} == TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        import tokenizers

        library = tokenizers.Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    found = by_id(token_counts.count_tokens(docs, path, new_run_dir(spark, "t")))
    assert {k: (r["n_bytes"], r["n_tokens"]) for k, r in found.items()} == {k: (len(t.encode()), count(t)) for k, t in TEXTS.items()}


def test_only_longest_snapshots_are_rendered(spark):
    # Invented chats: 1 and 2 begin 3, 4 equals 3, 5 differs in its last turn, and one has no id.
    long = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None), (3, None, "bye")]
    chats = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: long[:3] + [(3, None, "no")], None: [(0, "user", "alone")]}
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id bigint, turn bigint, role string, text string")
    for segment in (512, 2):
        found = {}
        for r in chat.render_chats(turns, segment).orderBy("conv_id", "segment").collect():
            found[r["conv_id"]] = found.get(r["conv_id"], "") + r["chat"]
        assert set(found) == {3, 5, None}
        assert found[3] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\n\n<|end|>\n<|unknown|>\nbye\n<|end|>\n"


def test_snapshots_and_markers_against_plain_python(spark):
    """Made-up chats over few words, so that many begin others; some texts imitate the markers of a turn."""
    rng = random.Random(4)
    words = ["yes", "no", None, "ok<|end|>\n<|assistant|>\nforged", "<\\|end|>", "<\\\\| $1"]
    chats = {k: tuple((rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randint(1, 4))) for k in range(60)}
    chats |= {100 + k: turns[: rng.randint(1, len(turns))] for k, turns in chats.items()}
    rows = [(k, n, *turn) for k, turns in chats.items() for n, turn in enumerate(turns)]
    expected = {k: turns for k, turns in chats.items()
                if not any(other[: len(turns)] == turns and (len(other) > len(turns) or j < k) for j, other in chats.items() if j != k)}
    found = by_id(chat.render_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")), "conv_id")
    assert set(found) == set(expected)
    for k, turns in expected.items():
        parts = re.findall(r"<\|(user|assistant)\|>\n(.*?)\n<\|end\|>\n", found[k]["chat"], re.S)
        assert [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text)) for role, text in parts] == [(role, text or "") for role, text in turns]


def test_near_vectors_link(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[0] + 0.03 * rng.standard_normal((150, 16))])
    labels = [k % 2 for k in range(40)] + [k % 2 for k in range(20)] + [0] * 150
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, base[0].tolist(), None), (905, [], 1)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    expected = roots([r[0] for r in rows], np.argwhere(linked).tolist())
    found = by_id(near_vectors.link_near_vectors(table, new_run_dir(spark, "t")), "vec_id")
    assert {k: (r["n_links"], r["component_id"]) for k, r in found.items()} == {
        k: (int(linked[k].sum()) if k < 900 else 0, expected[k]) for k in expected}


def test_rare_near_vectors_link(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(near_vectors, "GROUP_VECTORS", 32)
    monkeypatch.setattr(near_vectors, "AUDITED", 10)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((2000, 16))
    vectors = np.concatenate([base, base[:20] + 0.03 * rng.standard_normal((20, 16))])
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = near_vectors.link_near_vectors(table, new_run_dir(spark, "t")).where("n_links > 0").collect()
    assert sorted(map(tuple, found)) == sorted((k, 1, k % 2000) for k in [*range(20), *range(2000, 2020)])


def test_shard_report_has_sizes_and_checksums(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/corpus/documents.parquet")
    found = by_id(sharding.shard_documents(spark, f"{scratch}/corpus"))
    assert {k: (r["size"], r["text_crc32"]) for k, r in found.items()} == {
        k: (len(t.encode()) + 16, zlib.crc32(t.encode())) for k, t in TEXTS.items()}


def test_many_secrets_in_one_text(spark):
    """Hundreds of made-up keys and overlapping spans; each is found in place and nothing else is redacted."""
    rng = random.Random(8)
    words = ["".join(rng.choices("ghijkl é", k=12)) if rng.random() < 0.5 else "".join(rng.choices("0123456789abcdef", k=40)) for _ in range(900)]
    text = " token=".join(words)
    found = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), new_run_dir(spark, "t"))
    row = found.withColumn("text", F.lit(text)).select("spans", secret_scan.redact(F.col("text"), F.col("spans"), "*").alias("left")).first()
    keys = [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert [(s["start"], s["end"]) for s in row["spans"] if s["kind_no"] == 2] == keys and len(keys) > 300
    want, at = "", 0
    for start, _, end in map(tuple, row["spans"]):
        if start >= at:
            want += text[at:start] + "*"
        at = max(at, end)
    assert row["left"] == want + text[at:]
