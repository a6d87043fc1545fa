"""Byte-level BPE, aligned tokenizers and hard negatives, against the libraries and plain comparisons. All texts are made up."""

import hashlib
import json
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyarrow import parquet
from pyspark.sql import functions as F

from inkwell.llm import hard_negatives, language, queries, token_alignment, token_files
from inkwell.llm.byte_pairs import BytePairs, byte_letters, encode_documents
from inkwell.llm.tokenizer import Tokenizer

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "We're here, they'll see 12 of ½ m² \x1c.",
    "  two  spaces \n\n\t x ",
    "Füße über Œuvres 中文字符 😀😀 ​",
    "kept ▁ mark",
    "a<|endoftext|>b <s> c</s>",
    "new letters ౜ \U000107bb",
    "aaaaaaa" * 3000,
    "ab" * 20_000,
    "The same text.",
    "The same text.",
]


def random_texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choice("aabcdeinrst  é中😀\n1,.'▁ﬁ²") for _ in range(draw.randrange(60))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + random_texts(300)


def test_ids_and_decoded_texts_equal_the_library(spark, texts):
    library = tokenizers.Tokenizer.from_file(BYTE_FILE)
    tokenizer = BytePairs(BYTE_FILE)
    rows = encode_documents(documents(spark, texts).withColumn("ids", F.lit(1)), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == text


def test_pieces_of_earlier_texts_are_forgotten_safely(texts, monkeypatch):
    expected = list(BytePairs(BYTE_FILE).encode(texts))
    monkeypatch.setattr("inkwell.llm.byte_pairs.REMEMBERED_CHARS", 50)
    monkeypatch.setattr("inkwell.llm.byte_pairs.PART_CHARS", 100)
    assert list(BytePairs(BYTE_FILE).encode(texts)) == expected


def test_a_tokenizer_remembers_no_more_pieces_than_told(texts):
    tokenizer = BytePairs(BYTE_FILE, remembered_chars=50)
    assert list(tokenizer.encode(texts)) == list(BytePairs(BYTE_FILE).encode(texts))
    list(tokenizer.encode(["a"]))
    assert tokenizer._chars == 1


def test_merges_out_of_order_are_refused(tmp_path):
    vocabulary = {token: i for i, token in enumerate([*byte_letters(), "ab", "abc"])}
    for merges, fits in ((["a b", "ab c"], True), (["ab c", "a b"], False)):
        file = tmp_path / f"{fits}.json"
        file.write_text(json.dumps({"model": {"vocab": vocabulary, "merges": merges}, "added_tokens": []}))
        if fits:
            assert len(next(BytePairs(str(file)).encode(["abcab"]))) == 4 * 2
        else:
            with pytest.raises(ValueError):
                BytePairs(str(file)).token_bytes()


def plainly_aligned(text):
    """Ids of both tokenizers in their groups, found end by end."""
    library = tokenizers.Tokenizer.from_file(BYTE_FILE)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    known_a, known_b = BytePairs(BYTE_FILE).token_bytes(), Tokenizer(PIECE_FILE).token_bytes()
    a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    bytes_a, bytes_b = [known_a[i] for i in a], [known_b[i] for i in b]
    if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
        return []
    ends_a, ends_b = (np.cumsum([len(x) for x in row]).tolist() for row in (bytes_a, bytes_b))
    groups, start_a, start_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        stop_a, stop_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[start_a:stop_a], b[start_b:stop_b]))
        start_a, start_b = stop_a, stop_b
    return groups


@pytest.mark.parametrize("frequent", [1 << 18, 10])
def test_token_links_equal_a_plain_count(spark, frequent):
    texts = ODD_TEXTS[:10] + ODD_TEXTS[12:] + ["ab" * 200] + random_texts(60)
    groups = [plainly_aligned(text) for text in texts]
    links = [Counter((a, b) for left, right in row for a in left for b in right) for row in groups]
    counts = Counter(pair for row in links for pair in row)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    aligned = token_alignment.align(
        documents(spark, texts).withColumn("groups", F.lit(1)), BytePairs(BYTE_FILE, special_as_text=True), Tokenizer(PIECE_FILE)
    )
    found = {row.doc_id: row for row in token_alignment.link_counts(aligned, frequent).collect()}
    assert len(found) == len(texts)
    for i, (row, linked) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in row)
        assert found[i].groups == written, texts[i]
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (sum(len(a) for a, _ in row), sum(len(b) for _, b in row), len(row))
        assert found[i].n_links == sum(linked.values())
        assert found[i].n_best == sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])
        assert found[i].count_sum == sum(n * counts[pair] for pair, n in linked.items())


def test_texts_are_encoded_many_at_a_time(spark, tmp_path):
    class Counted(BytePairs):
        def merge(self, pieces):
            (tmp_path / str(uuid.uuid4())).touch()
            return super().merge(pieces)

    texts = [" ", "", None, *(f"word{i} " * 200_000 for i in range(3))]
    aligned = token_alignment.align(documents(spark, texts).coalesce(1), Counted(BYTE_FILE, special_as_text=True), Tokenizer(PIECE_FILE))
    assert aligned.select("doc_id").distinct().count() == len(texts)
    assert len(list(tmp_path.iterdir())) == 1


def test_common_places():
    draw = np.random.default_rng(3)
    for _ in range(200):
        last = int(draw.integers(1, 5000))
        first, second = (np.unique(np.append(draw.integers(0, last + 1, draw.integers(0, 400)), last)) for _ in range(2))
        places = token_alignment.common_places(first, second)
        common = np.intersect1d(first, second)
        assert (first[places[0]] == common).all() and (second[places[1]] == common).all()


def plain_negatives(rows):
    """anchor, positive, rank, negative and both scores, by comparing every anchor with every row."""
    vectors = {i: (label, np.array(vector)) for i, label, vector in rows}
    found = []
    for anchor, (label, vector) in vectors.items():
        if anchor % 100:
            continue
        scores = {i: int(other @ vector) for i, (_, other) in vectors.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if vectors[i][0] == label][:5]:
            score = scores[positive]
            fits = [i for i in ranked if vectors[i][0] != label and 30 * score <= 100 * scores[i] <= 90 * score]
            found += [(anchor, positive, n + 1, i, score, scores[i]) for n, i in enumerate(fits[:10])]
    return sorted(found)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(0, 3)), (draw.integers(-9, 10, 20) + 2).astype(float).tolist()) for i in range(600)]
    same = rows[5][2]
    rows += [(1000 + i, i % 2, same) for i in range(120)]  # ties, and one vector that many rows repeat
    rows.append((2000, 9, same))  # a label without another row
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    found = hard_negatives.mine(hard_negatives.whole_vectors(frame, 1), F.col("vec_id") % 100 == 0)
    assert sorted(tuple(row) for row in found.collect()) == plain_negatives(rows)


def test_unusable_vectors_take_no_part(spark):
    rows = [
        (0, 1, [1.0, 0.5]),
        (1, None, [1.0, 0.5]),
        (2, 1, None),
        (3, 1, [1.0, None]),
        (4, 1, [float("nan"), 1.0]),
        (5, 1, [float("-inf"), 1.0]),
        (6, 1, [-0.1]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>")
    usable = hard_negatives.whole_vectors(frame.withColumn("row", F.lit("x")), 256)
    assert {row.vec_id: row.vector for row in usable.collect()} == {0: [256.0, 128.0], 6: [-26.0]}
    assert hard_negatives.mine(usable, F.col("vec_id") == 0).collect() == []
    assert hard_negatives.mine(usable.limit(0), F.col("vec_id") == 0).collect() == []


def test_queries_return_digests_of_what_the_operators_find(spark, tmp_path):
    texts = ["One text, two tokenizers.", None, "One text, two tokenizers."]
    documents(spark, texts).withColumn("ids", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(BYTE_FILE)
    pairs = {row.doc_id: row for row in queries.document_byte_pairs(spark, str(tmp_path)).collect()}
    ids = np.array(library.encode(texts[0]).ids, "<u4")
    assert pairs[0][1:] == (ids.size, hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(texts[0].encode()).hexdigest())
    assert pairs[1][1:] == (0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    links = {row.doc_id: row for row in queries.document_token_links(spark, str(tmp_path)).collect()}
    written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plainly_aligned(texts[0]))
    assert links[0].groups_sha256 == links[2].groups_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert links[0].count_sum == 2 * links[0].n_links
    assert (links[1].n_a, links[1].n_links, links[1].count_sum, links[1].groups_sha256) == (0, 0, 0, "")


def test_token_files_hold_documents_in_order(spark, tmp_path):
    rows = documents(spark, [f"text {i} " * (i % 40) for i in range(500)]).repartition(7)
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), drops_spaces=True)
    token_files.write_token_files(rows, tokenizer, 1, str(tmp_path / "store"))
    stored = [row for file in sorted((tmp_path / "store" / "tokens").glob("*.parquet")) for row in parquet.read_table(file).to_pylist()]
    assert [row["doc_id"] for row in stored] == list(range(500))
    assert [row["start"] for row in stored] == np.cumsum([0, *(row["n_tokens"] for row in stored)])[:-1].tolist()


def test_numerals_are_no_letters():
    assert language.words_of("½ ² ③ 7 _") == []
    assert language.words_of("Ein m² Ⅷa") == ["▁ein", "▁m", "▁a"]
