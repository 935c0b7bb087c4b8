"""The corpus pipeline and its stages. All texts are made up for the tests."""

import random
from pathlib import Path

import corpus_pipeline
from civitas.llm import bpe, similarity
from civitas.llm.storage import passing_tables, stored
from civitas.session import checkpoint_root

RANDOM = random.Random(3)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, n=60, words="the of and thing with lamp door river stone paper"):
    chooser = random.Random(seed)
    return " ".join(chooser.choice(words.split()) + chooser.choice(["", "s", "ly"]) for _ in range(n))


def rows_of(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in pairs], COLUMNS)


def tables_left(spark):
    """Names and folders of the stored tables that are still there."""
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "civitas"
    return {(path.parent.name, path.name) for path in root.glob("*/*")}


def test_passing_tables_go_and_lasting_ones_stay(spark):
    before = tables_left(spark)
    with passing_tables(spark):
        with passing_tables(spark):
            rows = stored(spark.range(5), "inner")
            rows = stored(rows.groupBy("id").count(), "outer", lasting=True)
        assert {name for name, _ in tables_left(spark) - before} == {"outer"}
        rows = stored(rows, "result", lasting=True)
    assert {name for name, _ in tables_left(spark) - before} == {"result"} and rows.count() == 5


def test_near_duplicates_lose_no_text_where_ids_repeat(spark):
    a, b = text(1), text(2)
    docs = rows_of(spark, [(1, a), (2, a), (2, b), (3, f"{b} end"), (4, text(4)), (4, text(4)), (5, None), (5, None), (None, text(6)), (6, ""), (7, "")])
    kept = similarity.keep_one_of_each(spark, docs, "")
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(t[:20] for _, t in found if t) == sorted(t[:20] for t in (a, b, text(4), text(6)))
    assert [i for i, t in found if t is None] == [5] and sorted(i for i, t in found if t == "") == [6, 7]


def test_encoding_of_repeated_null_and_long_texts(spark):
    definition = bpe.read_definition()
    texts = ["Hello WORLD's", None, "", "Hello WORLD's", "lamp " * 50_000]
    got = sorted((r.doc_id, r.n_tokens, r.ids) for r in bpe.token_ids(rows_of(spark, enumerate(texts)), definition).collect())
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    assert got == [(i, len(ids), ids) for i, ids in enumerate(whole.encode(t or "", add_special_tokens=False).ids for t in texts)]


def test_the_whole_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    insult, passage = "grumblefoo", text(900, 30)
    clean = [(i, text(i)) for i in range(60)]
    toxic = [(100 + i, f"{text(100 + i)} {insult} {insult}") for i in range(60)]
    others = [(200, text(5)), (201, f"{passage} {text(201, 5)}"), (202, None), (203, "")]
    rows_of(spark, clean + toxic + others).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(i, 1, int(i >= 100)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    before = tables_left(spark)
    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert {name for name, _ in tables_left(spark) - before} == {"corpus_encoding"}
    assert set(kept) - {202, 203} == {i for i, _ in clean} and all(kept[i] for i, _ in clean)
