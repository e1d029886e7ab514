"""Every operator and pipeline stage over missing and repeated ids, repeated rows and clashing column names."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import chat, licenses, mixing, near_vectors, packing, quality, secret_scan, set_join, sharding, token_counts
from churnkit.session import new_run_dir

#: Names that the operators use for columns of their own.
CLASHING = ["digest", "spans", "copies", "kept", "component_id", "key", "found_id", "row_id", "mark", "size", "block", "doc", "text_hash"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(3, 8))) for _ in range(n))


# Invented texts; the password is made up for the test.
SECRET = prose(5) + " password: hunter2hunter2"
ROWS = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (2, SECRET), (3, prose(1)), (None, prose(3)), (None, prose(4)), (None, prose(1)),
        (None, None), (4, None), (5, ""), (6, prose(6) + " x"), (7, prose(6) + " y"), (8, "short")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if n % 5 == 0 else "en", None if n % 4 == 0 else "web", None, *["x"] * len(CLASHING)) for n, (k, text) in enumerate(ROWS)]
    rows[1] = rows[0]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def pairs(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_operators_return_every_row(spark, docs):
    ids = Counter(k for k, _ in ROWS)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD))
    vocabulary = token_counts.os.path.join(token_counts.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        quality.judge_documents(docs, quality.default_vocabulary(), new_run_dir(spark, "t")),
        set_join.join_similar(docs, new_run_dir(spark, "t")),
        secret_scan.scan_secrets(docs, new_run_dir(spark, "t")),
        mixing.mix_to_targets(docs, words),
        packing.pack_words(spark, docs),
        licenses.scan_licenses(docs),
        token_counts.count_tokens(docs, vocabulary, new_run_dir(spark, "t")),
        sharding.shuffle_into_shards(docs, 3).select("doc.doc_id"),
    ]
    for result in results:
        assert Counter(r["doc_id"] for r in result.select("doc_id").collect()) == ids


def test_rows_without_an_id_link_nothing(spark, docs):
    found = Counter((r["doc_id"], r["component_id"]) for r in set_join.join_similar(docs, new_run_dir(spark, "t")).collect())
    assert found == Counter({(1, 1): 2, (2, 2): 2, (3, 1): 1, (None, None): 3, (None, 1): 1, (4, 4): 1, (5, 5): 1, (6, 6): 1, (7, 6): 1, (8, 8): 1})


def test_vectors_and_chats_without_an_id(spark):
    rows = [(None, [1.0, 0.0], 1, "x"), (None, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [1.0, 0.001], 1, "x"), (2, [1.0, 0.001], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, unit string")
    found = near_vectors.link_near_vectors(table, new_run_dir(spark, "t")).collect()
    assert Counter(map(tuple, found)) == Counter({(None, 0, None): 2, (1, 1, 1): 1, (2, 1, 1): 2})
    # One made-up turn with nothing in it, stored twice.
    turns = spark.createDataFrame([(None, None, None, None, "x")] * 2, "conv_id bigint, turn bigint, role string, text string, place string")
    assert [r["chat"] for r in chat.render_chats(turns).collect()] == ["<|unknown|>\n\n<|end|>\n"]


def test_stages_keep_clean_rows_and_columns(spark, docs):
    given = pairs(docs)
    good = corpus_pipeline.drop_poor_texts(spark, docs, "")
    assert good.columns == docs.columns
    assert pairs(good) == Counter({row: n for row, n in given.items() if row[1] and len(row[1]) > 50})

    single = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert single.columns == docs.columns
    assert pairs(single) == Counter({row: 1 for row in given if row[0] not in (3, 7)})

    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    assert pairs(clean) == Counter({(k, text.replace("password: hunter2hunter2", "[secret]") if text else text): n for (k, text), n in given.items()})

    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = pairs(mixed)
    assert set(taken) <= set(given) and all(n <= 2 * given[row] for row, n in taken.items())
    assert corpus_pipeline.pack_sequences(spark, docs, "").where("doc_id is null").count() == 4


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
