"""Each operator over a few made-up rows: nulls, empty and repeated rows, ties, clashing columns, empty tables."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

import corpus_pipeline
from inkwell.llm import (
    decontamination,
    language,
    main_text,
    mixing,
    quality,
    sharding,
    similar_lines,
    simhash,
    token_counts,
    token_files,
)
from inkwell.llm.components import connected_components
from inkwell.llm.tokenizer import Tokenizer
from inkwell.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"
PROSE = " ".join(f"word{i} goes on" for i in range(40))
ROWS = [
    (1, PROSE, "en", "a", "x", "y"),
    (2, PROSE, "en", "a", "x", "y"),
    (2, PROSE, "en", "a", "x", "y"),
    (3, None, None, None, None, None),
    (4, "", "en", "b", None, None),
    (None, "Null id | has # text\nNull id | has # text", None, "b", None, None),
    (5, " ".join(["long text"] * 20_000), "de", "b", None, None),
    (6, PROSE + " and a tail of its own", "de", None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality(docs, nothing):
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert judged[1].kept and not judged[5].kept and judged[5].n_repeat_words == 40_000
    assert (judged[3].n_words, judged[3].base_failed, judged[None].n_dup_lines, judged[None].n_symbols) == (0, True, 1, 4)
    assert quality.judge(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (None, None)} <= found
    kept = [r.doc_id for r in simhash.one_of_each(docs).collect()]
    assert len(kept) == len(set(kept)) == len({c for _, c in found})
    assert simhash.near_duplicates(nothing).count() == simhash.one_of_each(nothing).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(5, 3), (3, 9), (-2, 9), (7, 8), (6, 6)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        (5, -2), (3, -2), (9, -2), (-2, -2), (7, 7), (8, 7), (6, 6),
    }


def test_decontamination(spark, docs, nothing):
    items = spark.createDataFrame([(1, "WORD7 goes, on word8 goes on word9 goes un"), (2, None), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_items(docs, items).collect()} == {
        (1, 1, 1), (2, 1, 1), (6, 1, 1),
    }
    assert decontamination.without_items(docs, items).count() == 4
    assert decontamination.find_items(nothing, items).count() == 0


def test_mixture(docs, nothing):
    mixed = mixing.mixture(docs).collect()
    assert len(mixed) == len(ROWS) and all(0 <= r.copies <= 2 for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mixed)
    assert mixing.mixture(nothing).count() == 0


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{i % 4}") for i in range(4000)]
    mixed = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_source = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(r.taken == pytest.approx(r.target, rel=0.01) for r in by_source.collect())


def test_shards(spark, docs, nothing):
    placed = sharding.assign_shards(docs, 3).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == len(ROWS) and sharding.assign_shards(nothing).count() == 0
    same = spark.range(3000).select("id", F.lit("one text").alias("text"))  # one text cut into even shards
    counts = [r["count"] for r in sharding.assign_shards(same, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.05 * min(counts)


def test_token_files_and_counts(spark, docs, nothing):
    path = scratch_dir(spark, "test-tokens")
    token_files.write_token_files(docs, Tokenizer(model_file("word_bpe_49k.json"), drops_spaces=True), 1, path)
    stored = token_files.read_token_files(spark, path).orderBy("start").collect()
    library = Library.from_file(model_file("word_bpe_49k.json"))
    texts, start = {r[0]: r[1] or "" for r in ROWS}, 0
    assert [r.doc_id for r in stored] == [None, 1, 2, 2, 3, 4, 5, 6]
    for r in stored:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    cache = scratch_dir(spark, "test-counts")
    pieces = Tokenizer(model_file("piece_bpe_32k.model"))
    first = token_counts.count_tokens(docs, pieces, cache).collect()
    cached = spark.read.parquet(cache).count()
    assert sorted(map(str, token_counts.count_tokens(docs, pieces, cache).collect())) == sorted(map(str, first))
    assert spark.read.parquet(cache).count() == cached == len({text for text in texts.values()})
    assert token_counts.count_tokens(nothing, pieces, cache).count() == 0


def test_word_by_word_encoding_equals_whole_texts():
    import sentencepiece

    texts = ["a  b", " lead", "tail ", "x▁ y", "The and\nof <s> naïve 漢字\t!", "", "I'll don't  <|endoftext|> 12"]
    model = sentencepiece.SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))
    pieces = Tokenizer(model_file("piece_bpe_32k.model"))
    assert [np.frombuffer(x, "<u4").tolist() for x in pieces.encode(texts)] == model.encode(texts)
    library = Library.from_file(model_file("word_bpe_49k.json"))
    words = Tokenizer(model_file("word_bpe_49k.json"), drops_spaces=True)
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_language(spark, docs, nothing):
    rows = [("en", "the house and the garden of this town"), ("de", "das haus und der garten dieser stadt"), (None, "x")] * 20
    model = language.train(spark.createDataFrame(rows, "lang string, text string"), Tokenizer(model_file("piece_bpe_32k.model")))
    texts = [(1, "this garden", "x"), (2, "Dieser Garten", "x"), (3, None, "x"), (4, "12 !", "x")]
    found = language.identify(spark.createDataFrame(texts, "doc_id long, text string, score string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.train(nothing, Tokenizer(model_file("piece_bpe_32k.model"))) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_languages_learn_from_distinct_texts(spark):
    copies = [(lang, text) for lang, text in (("en", "the garden"), ("de", "der Garten"), ("fr", "le jardin")) for _ in range(500)]
    words = language._word_counts(spark.createDataFrame(copies, "lang string, text string"), 1).collect()
    assert {r.lang for r in words} == {"en", "de", "fr"} and {r.n for r in words} == {1}


def test_repeated_lines(spark, nothing):
    base = [f"w{i}" for i in range(70)]
    near = [*base[:30], "other", *base[31:]]
    far = [*base[:20], "a", *base[21:40], "b", *base[41:50], "c", *base[51:]]
    rows = [(2, " ".join(near) + "\nshort line\n\n"), (1, " ".join(base) + "\nshort line"), (3, " ".join(far)), (4, None), (None, "short  line")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.removed) for r in similar_lines.repeated_lines(table).collect()}
    assert found == {1: (2, []), 2: (2, [0, 1]), 3: (1, []), None: (1, [0])}
    texts = {r.doc_id: r.text for r in similar_lines.without_repeated_lines(table).collect()}
    assert texts[2] == "\n" and texts[4] is None and texts[3] == " ".join(far)
    assert similar_lines.repeated_lines(nothing).count() == 0


def _sets(line):
    words = line.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_repeated_lines_match_a_comparison_of_all_pairs(spark):
    chance = random.Random(5)
    texts = [[f"w{chance.randrange(400)}" for _ in range(chance.randrange(1, 70))] for _ in range(25)]
    lines = []
    for words in texts * 5:
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(words))
            words = [*words[:at], "new", *words[at + chance.randrange(2) :]]
        lines.append(chance.choice([" ", " ", "  ", "\t"]).join(words))
    sets = [_sets(line) for line in lines]
    expected = {i for i, a in enumerate(sets) if any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i])}
    found = similar_lines.repeated_lines(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.removed} == expected and 25 < len(expected) < 115


def test_few_common_shingles_make_no_candidates(spark):
    """Two long sets that meet in one shingle of their prefixes can't be similar, so they are never compared."""
    schema = "id long, n int, at int, other long, other_n int, other_at int"
    met = [(2, 50, 0, 1, 50, 0), *[(3, 50, i, 1, 50, i) for i in range(8)], (4, 1, 0, 1, 1, 0)]
    assert {r.id for r in similar_lines._candidates(spark.createDataFrame(met, schema)).collect()} == {3, 4}


def test_main_text(spark):
    body = "<p>Site name</p><p>{}</p><p>Contact us</p>"
    article = "<nav>Menu</nav><article><h1>T</h1><p>Same</p></article><div>Loose</div>"
    rows = [
        (1, "http://a.example/x/1", body.format("First text")), (2, "http://a.example/x/2", body.format("Second text")),
        (3, "http://b.example/1", article), (4, "http://b.example/2", article), (5, None, body.format("Alone")),
        (6, "http://c.example/", None), (6, "http://c.example/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    assert found == [
        (1, "First text"), (2, "Second text"), (3, "T\n\nSame"), (4, "T\n\nSame"),
        (5, "Site name\n\nAlone\n\nContact us"), (6, ""), (6, ""),
    ]


@pytest.mark.parametrize("stretch", [2, 100_000])
def test_revisions_show_no_template(spark, monkeypatch, stretch):
    monkeypatch.setattr(main_text, "_STRETCH", stretch)
    story = [f"Paragraph {i} of a story that was revised" for i in range(9)]
    texts = [[*story[:i], f"Changed line {i}", *story[i + 1 :]] for i in range(6)] + [["Quite another story"]]
    rows = [
        (i, f"http://a.example/{i}", "".join(f"<p>{line}</p>" for line in ["Site name", *text, "Contact us"]))
        for i, text in enumerate(texts)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: "\n\n".join(text) for i, text in enumerate(texts)}


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    done = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "shard", "slot"} <= set(done.columns) and done.count() > 0
    items = {r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    assert not [r for r in done.collect() if any(re.search(re.escape(i), r.text) for i in items)]
