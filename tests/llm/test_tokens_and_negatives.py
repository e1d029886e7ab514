"""SentencePiece encoding, token alignment and hard negatives against plain versions, over small invented rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from churnkit.llm import hard_negatives, pieces, token_alignment, token_counts
from churnkit.llm.vocabularies import read_vocabulary
from churnkit.session import new_run_dir

SCHEMA = "doc_id bigint, text string, ids string, chunk string, pair string"


def make_texts():
    """Invented texts: prose, random characters of many scripts, pieces and special tokens written out, long runs."""
    rng = random.Random(11)
    letters = [" "] * 8 + list("aabcdeeilnorst012.,\n\t\r'\"-<>|/éß\0") + ["日", "本", "😀", "한", "▁", " the", "  ", "ing", "ﬁ", "<0x0A>", "</s>",
                                                                             "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(250)]
    words = ["".join(rng.choices("aeinorstkl", k=rng.randint(2, 9))) for _ in range(200)]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(50)]
    return [*texts, None, "", " ", "▁", "a" * 3000, " " * 2000, "\n" * 700 + "x", "the " * 4000]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", "x", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "x", "x", "x")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_vocabulary("piece_bpe_32k.model"))


def test_pieces_equal_the_library_and_decode_back(spark, docs, library):
    got = pieces.encode_texts(docs, "piece_bpe_32k.model", decoded=True)
    rows = got.collect()
    assert len(rows) == len(TEXTS) + 2
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)
    again = {r["doc_id"]: r["text"] for r in pieces.decode_texts(got.select("doc_id", "ids"), "piece_bpe_32k.model").collect()}
    assert again == {r["doc_id"]: r["decoded"] for r in rows}
    assert pieces.encode_texts(docs.limit(0), "piece_bpe_32k.model").count() == 0


def test_encoding_by_definition_equals_the_prefix_table(library):
    encoder = pieces.PieceEncoder(read_vocabulary("piece_bpe_32k.model"))
    rng = random.Random(2)
    for _ in range(500):
        text = "▁" + "".join(rng.choices("aeinrst▁", k=rng.randint(1, 30)))
        ids = np.frombuffer(b"".join([encoder[word] for word in encoder.words(text)]), "<u4").tolist()
        assert [encoder.names[k] for k in ids] == encoder.merge(text)


def aligned_by_hand(texts, a_library, b_library):
    """Groups and links of each text from the two libraries' own tokens, token by token."""
    bytes_of = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    bytes_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in bytes_of)}

    def b_token(k):
        name = b_library.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if b_library.is_byte(k) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        sides = [[(k, bytes(bytes_of[c] for c in a_library.id_to_token(k))) for k in a], [(k, b_token(k)) for k in b]]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            found.append(([], Counter(), 0, 0))
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, links, begin = [], Counter(), 0
        for end in shared:
            x, y = ([k for (k, _), e in zip(side, at) if begin < e <= end] for side, at in zip(sides, ends))
            groups.append((x, y))
            links.update((p, q) for p in x for q in y)
            begin = end
        found.append((groups, links, len(a), len(b)))
    return found


def test_files_of_aligned_chunks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 1)
    docs, work = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1), new_run_dir(spark, "t")
    texts, _ = token_alignment.align_corpus(docs, "byte_bpe_50k.json", "piece_bpe_32k.model", work)
    assert texts.where("n_links > 0").count() == 40
    files = spark.read.parquet(f"{work}/chunks").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in files] == [4] * 10


def test_alignment_equals_plain_python(spark, docs, library):
    a_library = tokenizers.Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json").decode())
    a_library.encode_special_tokens = True
    short = [k for k, text in enumerate(TEXTS) if len(text or "") < 1500]
    some = docs.where(F.col("doc_id").isin(short)).dropDuplicates(["doc_id"])
    texts, pairs = token_alignment.align_corpus(some, "byte_bpe_50k.json", "piece_bpe_32k.model", new_run_dir(spark, "t"))
    want = dict(zip(short, aligned_by_hand([TEXTS[k] for k in short], a_library, library)))
    held = Counter(pair for _, links, *_ in want.values() for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert {(r["a"], r["b"]): (r["n_docs"], r["best"]) for r in pairs.collect()} == {p: (n, n == most[p[0]]) for p, n in held.items()}
    rows = texts.collect()
    assert len(rows) == len(short)
    for row in rows:
        groups, links, n_a, n_b = want[row["doc_id"]]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), sum(links.values()))
        assert row["n_best"] == sum(n for p, n in links.items() if held[p] == most[p[0]])
        assert row["count_sum"] == sum(n * held[p] for p, n in links.items())


def test_alignment_of_all_rows_and_of_none(spark, docs):
    run = lambda table: token_alignment.align_corpus(table, "byte_bpe_50k.json", "piece_bpe_32k.model", new_run_dir(spark, "t"))[0]
    assert Counter(r["doc_id"] for r in run(docs).collect()) == Counter(r["doc_id"] for r in docs.collect())
    assert run(docs.limit(0)).count() == 0
    assert run(docs.where("text = ''")).select("n_a", "n_links", "groups_sha256").collect() == [(0, 0, "")]


def test_long_white_space_is_counted(spark):
    texts = ["\n" * 2_000_000, " " * 700_000 + "x", "a" * 600_000, "a <|endoftext|> b"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(table, path, new_run_dir(spark, "t")).collect()}
    library = tokenizers.Tokenizer.from_file(path)
    assert counts == {k: len(library.encode(text, add_special_tokens=False).ids) for k, text in enumerate(texts)}


def make_vectors():
    """Invented vectors in loose clusters, with ties, odd values, odd lengths and repeated ids."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(k, k % 4, (centres[(k + (k % 5 == 0)) % 4] + 0.4 * rng.normal(size=6)).tolist(), "x") for k in range(600)]
    rows += [(k + 600, k % 2, rows[40][2], "x") for k in range(40)]
    rows += [(700, 1, None, "x"), (701, None, rows[0][2], "x"), (710, 1, [float("nan")] * 6, "x"), (720, 1, [float("inf")] * 6, "x"),
             (730, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (740, 1, [0.0] * 6, "x"), (750, 1, [], "x"), (760, 2, [1.0, 2.0], "x"),
             (770, 1, [0.9, 2.1], "x"), (780, 3, [1.5, 2.5], None), (None, 1, rows[1][2], "x"), rows[3], rows[10]]
    return rows


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = make_vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>, levels string").repartition(3)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", 1500)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, new_run_dir(spark, "t"), positives=3, negatives=4)
    usable = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, label, v, _ in rows
              if None not in (k, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), k) for k, (_, w) in usable.items() if k != a and len(w) == len(v))
        for p_score, p in [x for x in scored if usable[x[1]][0] == label][:3]:
            fit = [(k, -s) for s, k in scored if usable[k][0] != label and -30 * p_score <= -100 * s <= -90 * p_score]
            want += [(a, p, n, k, -p_score, s) for n, (k, s) in enumerate(fit[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 300
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True), new_run_dir(spark, "t")).count() == 0


def test_trees_spare_most_scores():
    """Once each anchor knows some near rows, those far away are ruled out by its parent's scores."""
    rng = np.random.default_rng(1)
    points = np.floor(256 * np.concatenate([rng.normal(size=(1, 16)) + 0.01 * rng.normal(size=(20, 16)), rng.normal(size=(5000, 16))]))
    anchors = [{"label": "0", "dims": 16, "vec_id": k, "parent": k - 1, "edge": float(np.linalg.norm(points[k] - points[max(0, k - 1)])),
                "levels": points[k].tobytes()} for k in range(20)]
    tree = hard_negatives.Tree(anchors, {k: [(0, 0, -np.inf, np.inf)] for k in range(20)}, 5)
    for part in np.split(np.arange(len(points)), [200]):
        tree.ask(part, points[part])
    assert tree.rescored < len(points) * 20 / 4
    exact = points @ points[7]
    exact[7] = -np.inf
    assert tree.found[7][0][1].tolist() == sorted(exact, reverse=True)[:5]
