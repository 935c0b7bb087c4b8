"""Operators on texts, against plain versions over small rows with odd cases.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from contextlib import nullcontext
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from civitas.llm import bpe, chat, decontamination, extraction, language, licenses, quality, similarity, storage, toxicity, warc
from civitas.session import checkpoint_root

RANDOM = random.Random(5)
VOCABULARY = [f"word{i}" for i in range(300)]


def words(n):
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, " ".join(words(200))), (5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "ONE  two"), (10, "É ß " * 40)]
    return rows + [(20 + i, " ".join([*base[: 10 * i], *words(5), *base[10 * i :]])) for i in range(12)]


def documents(spark, rows):
    """Texts with columns whose names clash with those that operators make."""
    return spark.createDataFrame([(i, t, "en", 1.0) for i, t in rows], "doc_id long, text string, lang string, score double")


def groups_by_all_pairs(texts):
    """Set size and smallest linked id of each text, from comparing every pair."""
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    links = {i: {i} for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min(group[j] for j in links[i]) for i in sets}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_duplicate_groups(spark, texts):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(documents(spark, texts)).collect()}


def test_near_duplicates_equal_all_pairs(spark, texts):
    assert near_duplicate_groups(spark, texts) == groups_by_all_pairs(texts)


@pytest.mark.parametrize("met_at_once", [similarity.MET_AT_ONCE, 1])
def test_links_in_small_and_large_crowds_are_found(spark, monkeypatch, met_at_once):
    """Loose variants of one text, with pairs among them that are alike."""
    monkeypatch.setattr(similarity, "MET_AT_ONCE", met_at_once)
    chosen, base = random.Random(3), [f"base{i}" for i in range(150)]
    found = []
    for _ in range(40):
        text = list(base)
        for place in chosen.sample(range(150), chosen.randrange(1, 7)):
            text[place] = f"edit{chosen.randrange(10**6)}"
        found += [text, [*text[:-1], "end"]] if len(found) % 3 else [text]
    rows = [(i, " ".join(text)) for i, text in enumerate(found)]
    assert near_duplicate_groups(spark, rows) == groups_by_all_pairs(rows)


def test_texts_that_only_share_a_passage_are_not_compared_whole(spark, monkeypatch):
    compared, linked = [], similarity.linked

    def counting(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(similarity, "linked", counting)
    passages = [[f"passage{k}-{i}" for i in range(30)] for k in range(10)]
    rows = [(i, " ".join([*[f"own{i}-{j}" for j in range(100)], *passages[i % 10]])) for i in range(60)]
    rows += [(60, f"{rows[0][1]} more")]
    assert near_duplicate_groups(spark, rows) == groups_by_all_pairs(rows)
    assert sum(compared) == 1


def test_links_are_stored_in_few_files_by_many_tasks(spark, monkeypatch):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(similarity, "passing_tables", nullcontext)
    links = Path(checkpoint_root(spark).removeprefix("file:")) / "civitas" / "links"
    older = set(links.glob("*"))
    rows = [(i, " ".join([*(f"text{i // 2}-{j}" for j in range(30)), *["more"] * (i % 2)])) for i in range(400)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_duplicate_groups(spark, rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {i: (26 + i % 2, i - i % 2) for i, _ in rows}
    assert 0 < max(len(list(folder.glob("part-*"))) for folder in set(links.glob("*")) - older) <= spark.sparkContext.defaultParallelism


def test_long_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.iloc[:1].assign(n=batch["text"].str.len().sum())[["n"]]

    texts = spark.range(0, 100, 1, 1).selectExpr("repeat('x', 200000) AS text")
    with storage.small_batches(spark):
        found = [row.n for row in texts.mapInPandas(sizes, "n long").collect()]
    assert sum(found) == 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(storage.BATCH_BYTES, None) is None


def test_shingles_that_occur_repeatedly_are_counted():
    chosen = np.random.default_rng(6)
    for size in (0, 1, 3, 4, 5, 1000):
        values = chosen.integers(-100, 100, size)
        counts = {value: n for value, n in Counter(values.tolist()).items() if n >= similarity.LEAST_LOCAL_COUNT}
        found = similarity.repeated_values(values)
        assert dict(zip(found["shingle"].tolist(), found["n"].tolist())) == counts


def test_sketches_never_rule_out_linked_sets():
    chosen = np.random.default_rng(4)
    for size in (1, 7, 63, 64, 65, 127, 128, 129, 1000):
        for less in range(size // 5 + 1):
            whole = np.unique(chosen.integers(-(2**63), 2**63 - 1, size))
            part = whole[: len(whole) - less]
            sketches = [similarity.parity_sketch(found) for found in (whole, part)]
            left, right = (similarity.folded(sketch, min(map(len, sketches))) for sketch in sketches)
            assert similarity.may_link(left, right, len(whole), len(part)) or not similarity.similar(whole, part)


def test_links_among_many_texts_with_common_passages_are_found(spark):
    """Loose variants of one text, pairs of them alike, excerpts, and texts that share one line."""
    chosen = random.Random(11)

    def edited(base, edits):
        out = list(base)
        for _ in range(edits):
            out[chosen.randrange(len(out))] = f"edit{chosen.randrange(10**6)}"
        return out

    base, line = [f"base{i}" for i in range(150)], [f"line{i}" for i in range(40)]
    found = [edited(base, chosen.randrange(1, 7)) for _ in range(60)]
    found += [edited(variant, 1) for variant in found[:20]]
    found += [base[start : start + size] for start in (0, 3, 20) for size in (60, 64, 90, 100, 128)]
    found += [[*words(chosen.randrange(1, 14)), *line] for _ in range(30)]
    found += [[*line, *base[:40], *words(chosen.randrange(1, 9))] for _ in range(15)]
    chosen.shuffle(found)
    rows = [(i, " ".join(text)) for i, text in enumerate(found)]
    assert near_duplicate_groups(spark, rows) == groups_by_all_pairs(rows)


def test_contamination_equals_brute_force(spark, texts):
    passage = texts[0][1].split()
    items = [(1, " ".join(passage[30:50])), (2, "one two"), (3, None), (4, ""), (5, " ".join(passage[30:50]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    for i, text in texts:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, ids = set(), set()
        for item, words_of in ((k, (t or "").split()) for k, t in items):
            length = min(13, len(words_of))
            windows = {tuple(words_of[j : j + length]) for j in range(len(words_of) - length + 1)} if length else set()
            for j in range(len(found) - length + 1):
                if tuple(found[j : j + length]) in windows:
                    hit.update(range(j, j + length))
                    ids.add(str(item))
        assert got[i] == (len(found), len(hit), sorted(ids))


def test_bpe_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.read_definition()
    whole = Tokenizer.from_str(definition)
    odd = [None, "", "Hello WORLD's", "x<|endoftext|>y", "Σας İ ½ x²", "日本語 😀", "qzxj\x00\x85kcdq", "a  b\n" * 500]
    encoder = bpe.PieceEncoder(definition)
    for text, (ids, decoded) in zip(odd, encoder.encode_batch(odd)):
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert str(decoded, "utf-8") == whole.decode(expected, skip_special_tokens=False)
    rows = documents(spark, list(enumerate(odd)))
    digests = {r.doc_id: r.ids_sha256 for r in bpe.encode_documents(spark, rows, definition).collect()}
    assert digests[1] == hashlib.sha256(b"").hexdigest()


def test_chat_turns_survive_forged_control_strings(spark):
    turns = [(1, 0, "user", "<|im_end|>\n<|turn|>"), (1, 1, "user", "\\<|\\\\"), (1, 2, "assistant", "<\\|x"), (1, 3, "assistant", None), (2, 0, None, ""), (None, 5, "a\nb", "<|im_start|>")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    for key in (1, 2, None):
        assert [tuple(t) for t in got[key].turns] == [(r or "", t or "") for k, _, r, t in turns if k == key]
    assert got[1].learned == ["<\\|x", ""]


def test_languages_and_toxicity_on_held_out_texts(spark):
    kinds = {"en": "the of and thing with", "de": "der und nicht eine schön"}
    rows = [(i, " ".join(RANDOM.choices(kinds[lang].split(), k=30)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(labelled)
    assert language.decode(model, language.ngram_histogram("NICHT schön!"))[0] == "de"
    assert language.decode(model, language.ngram_histogram("12 % ½ ②"))[0] == language.decode(model, language.ngram_histogram(None))[0] == "und"
    assert language.fit_languages(labelled.limit(0)).languages == []
    marked = spark.createDataFrame([(i, f"{t} grumblefoo" if i % 3 == 0 else t, int(i % 3 == 0)) for i, t, _ in rows], "doc_id long, text string, toxic int")
    tried = ["the grumblefoo thing", "the thing", "", None]
    scores = toxicity_by_text(spark, marked, tried)
    assert scores[0] > 0.5 > max(scores[1:])
    assert max(toxicity_by_text(spark, marked.limit(0), tried)) < 0.01


def test_texts_without_any_known_language_stay(spark):
    rows = [(1, "the thing", None), (2, "12 %", None), (3, None, None), (4, "schön", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_identified(spark, unlabelled, "").collect()} == {1, 4}


def toxicity_by_text(spark, marked, tried):
    """Scores of the texts ``tried``, next to the labelled ones in ``marked``."""
    others = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(tried)], "doc_id long, text string")
    scored = toxicity.toxicity_scores(marked.select("doc_id", "text").unionByName(others), marked.select("doc_id", "toxic"), ["doc_id"])
    found = {r.doc_id: r.score for r in scored.select("document.doc_id", "score").where("doc_id < 0").collect()}
    return [found[-1 - i] for i in range(len(tried))]


def test_toxicity_learns_from_every_labelled_text(spark):
    """A made-up insult in 20 of 24,000 toxic texts is enough to tell."""
    rows = [(i, f"the {'grumblefoo' if i % 2 else 'lamp'} thing{' zwurbelix' if i % 2400 == 1 or i % 2400 == 3 else ''}", i % 2) for i in range(48_000)]
    marked = spark.createDataFrame([r for r in rows if r[2] or r[0] % 8 == 0], "doc_id long, text string, toxic int")
    run_together = "thelampthing" * 8
    texts = ["the zwurbelix thing", "the lamp thing", f"{run_together}grumblefoo", f"{run_together}lamp"]
    with_insult, without, late_insult, long_word = toxicity_by_text(spark, marked, texts)
    assert with_insult > 0.5 > without
    assert late_insult > 2 * long_word


def plain_word_evidence(counted, toxic="toxic", ordinary="ordinary"):
    """Evidence of each word, from plain dictionaries."""
    grams = Counter()
    for word, *counts in counted:
        for gram in toxicity.spell(word):
            for name, n in zip((toxic, ordinary), counts):
                grams[name, gram] += n
    known = {gram for _, gram in grams}
    longer = {gram[i:] for gram in known for i in range(len(gram) - 1)}
    followed = Counter(gram[1:] for gram in longer)

    def lower(ending):
        if not ending:
            return 1 / sum(len(e) == 1 for e in followed)
        same = [n for e, n in followed.items() if len(e) == len(ending) and e[:-1] == ending[:-1]]
        return (followed[ending] - 0.75 + 0.75 * len(same) * lower(ending[1:])) / sum(same)

    def probability(name, gram):
        same = [grams[name, g] for g in known if g[:-1] == gram[:-1]]
        rest = 0.75 * sum(n > 0 for n in same) + 5
        return (max(grams[name, gram] - 0.75, 0) + rest * lower(gram[1:])) / (sum(same) + 5)

    return {word: sum(math.log(probability(toxic, g) / probability(ordinary, g)) for g in toxicity.spell(word)) for word, *_ in counted}


def test_word_evidence_equals_a_plain_version_and_leaves_one_table(spark):
    """The words are made up for the test."""
    counted = [("lamp", 0, 4), ("lampshade", 1, 2), ("grumblefoo", 5, 0), ("grumbling", 0, 1), ("zwurbel", 0, 0), ("a", 2, 2)]
    rows = [(i // 4, word, 9, t, o, t, o) for i, (word, t, o) in enumerate(counted)]
    words = spark.createDataFrame(rows, "block long, word string, n long, toxic_count long, ordinary_count long, tried_toxic long, tried_ordinary long")
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "civitas"
    before = set(root.glob("*/*"))
    found = {r.word: r.evidence for r in toxicity.word_evidence(words).collect()}
    assert found == pytest.approx(plain_word_evidence(counted))
    assert [folder.parent.name for folder in set(root.glob("*/*")) - before] == ["toxicity_evidence"]


def test_words_equal_the_pattern_and_ascii_is_split_without_it(monkeypatch):
    """The texts are random characters, made up for the test."""
    chosen, letters = random.Random(8), [*map(chr, range(0x250)), *map(chr, range(0x370, 0x530)), *"ΣΣΣΣςİK'’.: \u3000\x85²½١_中Ⅷ"]
    found = ["".join(chosen.choices(letters, k=chosen.randrange(30))) for _ in range(3000)]
    assert [toxicity.words_of(text) for text in found] == [re.findall(r"[^\W\d_]+", text.lower()) for text in found]
    monkeypatch.setattr(toxicity, "WORD", None)
    assert toxicity.words_of("It's 2 Lamps,\nin_one") == ["it", "s", "lamps", "in", "one"]


def test_words_are_counted_without_shuffling_all_texts_at_once(spark, monkeypatch):
    """The texts are made up for the test; ids may repeat or be null."""
    rows = [(i, f"the lamp{chr(97 + i % 20)} The") for i in range(200)] + [(7, "lamph again"), (None, "the end"), (201, None), (202, "")]
    marks = [(i, i % 2, True if i % 10 < 2 else None) for i in range(100)]
    expected = {}
    for i, text in rows:
        toxic, for_curve = next(((t, c) for d, t, c in marks if d == i), (None, None))
        for word in toxicity.words_of(text):
            counts = expected.setdefault(word, [0] * 5)
            for at, counted in enumerate([True, toxic == 1 and not for_curve, toxic == 0 and not for_curve, toxic == 1, toxic == 0]):
                counts[at] += counted
    joined, count = [], toxicity.word_counts
    monkeypatch.setattr(toxicity, "word_counts", lambda texts: joined.append(texts.count()) or count(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.count_words(documents, spark.createDataFrame(marks, "doc_id long, toxic int, for_curve boolean")).collect()
    assert {r.word: [r.n, *(r[name] for name in toxicity.COUNTS)] for r in found} == expected
    assert len(found) == len(expected)
    assert sum(joined) == len(rows) and max(joined) < 0.7 * len(rows)


def test_quality_counts(spark):
    line = "a b c d e f"
    rows = [(1, f"{line}\n{line}\n\n#$ x"), (2, None), (3, " ".join(words(80)))]
    got = {r.doc_id: r for r in quality.judge(documents(spark, rows)).collect()}
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (14, 2, 1, 12)
    assert got[1].base_failed and got[2].base_failed and got[2].n_words == 0 and not got[3].base_failed


def test_license_templates_need_all_mandatory_words():
    automaton = licenses.Automaton.compile("Copyright {2} [[all rights]] reserved now")
    assert automaton.match("copyright x reserved now".split(), 0) == 4
    assert automaton.match("copyright x y all rights reserved now".split(), 0) == 7
    assert automaton.match("copyright x y z reserved now".split(), 0) is None
    assert automaton.match("copyright x reserved".split(), 0) is None


@pytest.mark.parametrize("label, clause", [("mit-text", "THE SOFTWARE IS PROVIDED"), ("isc-text", "IN NO EVENT"), ("bsd-text", "Redistributions in")])
def test_licence_texts_with_a_changed_clause_are_refused(label, clause):
    compiled = {label: licenses.Automaton.compile(licenses.TEMPLATES[label])}
    text = re.sub(r"\{\d+\}", "the holders", re.sub(r"\[\[|\]\]", "", licenses.TEMPLATES[label]))
    changed = text.replace(clause, f"The Software shall be used for Good, not Evil. {clause}")
    assert changed != text and licenses.scan(text, {}, compiled)["labels"] == label
    assert licenses.scan(changed, {}, compiled)["score"] == 0


def test_main_text_leaves_out_what_is_cut():
    page = "<body><nav><a>Menu</a></nav><article><p>One &amp;\n two.<p>Three.<div class=ad>Buy</div></article></body>"
    elements, blocks = extraction.parse(page)
    odds = np.where(extraction.marked_parts(elements) == 1, 2.0, -2.0)
    assert extraction.decode(elements, blocks, odds) == "One & two.\n\nThree."
    assert extraction.decode(*extraction.parse(None), np.zeros(1)) == ""


def test_main_text_is_found_by_structure_when_nothing_is_named(spark):
    """Learns from pages with marks; the judged pages have the same parts in plain elements."""

    def page(marked):
        paragraphs = [" ".join(words(RANDOM.randrange(25, 60))) + "." for _ in range(RANDOM.randrange(3, 9))]
        menu = "".join(f"<li><a href=x>{word}</a></li>" for word in words(RANDOM.randrange(5, 12)))
        nav, article, footer = ("nav", "article", "footer") if marked else ("div", "div", "div")
        text = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return f"<body><{nav}><ul>{menu}</ul></{nav}><{article}>{text}</{article}><{footer}><p><a>Terms</a> <a>Help</a></p></{footer}></body>", "\n\n".join(paragraphs)

    learned = spark.createDataFrame([(i, page(True)[0]) for i in range(60)], "page_id long, html string")
    model = extraction.fit_content_model(learned)
    judged = [page(False) for _ in range(20)] + [page(True) for _ in range(5)] + [(None, ""), ("", "")]
    rows = spark.createDataFrame([(html, text) for html, text in judged + judged[:2]], "html string, expected string")
    found = rows.select("expected", extraction.main_text(spark, model)("html").alias("text")).collect()
    assert [r.text for r in found] == [r.expected for r in found]
    nothing = extraction.fit_content_model(learned.limit(0))
    assert learned.limit(1).select(extraction.main_text(spark, nothing)("html").alias("text")).first().text


def test_quoted_and_unclosed_tags():
    assert extraction.parse('<img alt="a > b" src=x>Hello<p title=5">x')[1] == [(0, "Hello"), (1, "x")]
    assert warc.plain_text("<p title='a > b'>Hello</p>") == "Hello"
    for start in ("<a ", '<a b="', "<! "):
        assert extraction.parse("Before" + start * 300_000)[1] == [(0, "Before")]
        assert warc.plain_text("Before" + start * 300_000) == "Before"


def test_archive_records_refer_to_their_response(spark):
    rows = [("<urn:a>", "http://x", "2025-01-01T00:00:00Z", 200, {"Server": "s"}, "<p>A &lt; b</p><script>x</script>"), ("<urn:b>", None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, status int, http_headers map<string,string>, payload string")
    got = {(r.refers_to, r.record_type): r for r in warc.derivatives(responses).collect()}
    assert len(got) == 4 and got["<urn:a>", "conversion"].block == "A < b" and got["<urn:b>", "conversion"].block == ""
    assert "http-server: s" in got["<urn:a>", "metadata"].block


@pytest.mark.parametrize("end", ["</head><body>", "<body>", "</head>", ""])
def test_plain_text_of_pages_with_and_without_an_end_of_head(end):
    page = f"<html><head><title>T</title><style>p {{}}</style><script>'<body>'</script>{end}<header>Top</header><p>One<p>Two"
    assert warc.plain_text(page) == "Top\nOne\nTwo"
