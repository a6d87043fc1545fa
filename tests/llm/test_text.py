"""Page reading, edit matching, Huffman codes and fingerprints, against plain versions on made-up input."""

import random
import re

import numpy as np
import pytest
import xxhash

from inkwell.llm.decontamination import ItemFinder, best_match, normalise
from inkwell.llm.huffman import Code, code_lengths
from inkwell.llm.main_text import common_subsequence, template_lines
from inkwell.llm.page_lines import ARTICLE, FURNITURE, OTHER, page_lines
from inkwell.llm.simhash import covering_masks, spanning_links, text_fingerprint


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_best_match_is_the_edit_distance():
    rng = random.Random(4)
    for _ in range(500):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 30)))
        assert best_match(item, text) == edit_distance_within(item, text)


def test_items_are_found_up_to_their_edits_and_no_further():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcde", k=rng.randint(1, 5))) for _ in range(60)]
    for _ in range(150):
        items = [(i, normalise(" ".join(rng.choices(words, k=rng.randint(1, 40))))) for i in range(3)]
        letters = list(items[0][1])
        for _ in range(rng.randint(0, 8)):
            letters[rng.randrange(len(letters))] = rng.choice("abcde ")
        text = normalise(" ".join(rng.choices(words, k=20)) + "".join(letters))
        expected = {key for key, item in items if edit_distance_within(item, text)[0] <= int(0.06 * len(item))}
        assert {key for key, _ in ItemFinder(items, 0.06).find(text)} == expected


def test_an_item_that_repeats_a_phrase_is_found():
    phrase, rest = "the quick brown fox ", "jumped over the dogs"
    edited = phrase.replace("quick", "quack")
    finder = ItemFinder([(1, phrase + phrase + rest)], 0.04)
    assert finder.find("z" * 50 + edited + phrase + rest + "z" * 50) == [(1, 1)]


def test_common_subsequence_is_longest():
    rng = random.Random(6)
    for _ in range(500):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = common_subsequence(a, b)
        assert len(pairs) == best[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))


def test_template_lines():
    assert template_lines([1, 2, 3], [[1, 9, 3], None], False) == [0, 2]
    assert template_lines([1, 2, 3], [[1, 2, 3]], False) == []  # a copy shows no template
    assert template_lines([1, -1], [[1, -1]], True) == [0, 1]


def test_page_lines_of_broken_html():
    html = (
        "<html><head><title>no</title><script>var t='</p>';</script></head><body class=has-sidebar><nav><a>Menu</a></nav>"
        "<div class='site-notice'>Notice</div>Loose<article><header><h1>Title</h1></header><p><b>One &amp;\n two<br>more"
        "<p>Three<div id=comments><p>Reader</div></p></article><form>Name</form><footer>&copy; 1"
    )
    assert page_lines(html) == [
        (FURNITURE, "Menu"), (FURNITURE, "Notice"), (OTHER, "Loose"), (ARTICLE, "Title"), (ARTICLE, "One & two more"),
        (ARTICLE, "Three"), (FURNITURE, "Reader"), (FURNITURE, "Name"), (FURNITURE, "© 1"),
    ]
    assert page_lines(None) == page_lines("") == []


def test_article_in_a_wrapper_named_like_furniture():
    story = "<article><header><h1>Title</h1></header><p>A long story</p><div id=comments><article>Reader</article></div></article>"
    teaser = "<aside><article>Another story, told at length</article></aside>"
    lines = [(ARTICLE, "Title"), (ARTICLE, "A long story"), (FURNITURE, "Reader")]
    other = (FURNITURE, "Another story, told at length")
    assert page_lines(f"<p>Skip</p><div class='layout with-sidebar'>{teaser}{story}</div>") == [(OTHER, "Skip"), other, *lines]
    assert page_lines(story + teaser) == [*lines, other]
    comments = "<div id=comments><article>Nice</article><article>Thanks</article></div>"
    assert page_lines(f"<p>Loose story</p>{comments}") == [(OTHER, "Loose story"), (FURNITURE, "Nice"), (FURNITURE, "Thanks")]


@pytest.mark.parametrize(("n", "symbols"), [(0, 1), (1, 1), (700, 3), (20_000, 49_000)])
def test_huffman_round_trip(n, symbols):
    ids = (np.random.default_rng(1).zipf(1.3, n) % symbols).astype(np.uint32)
    values, counts = np.unique(ids, return_counts=True)
    code = Code(code_lengths(dict(zip(values.tolist(), counts.tolist(), strict=True))) or {0: 1})
    parts = np.array_split(ids, 7)
    packed = code.encode(parts)
    back = code.decode([p for p, _ in packed], [b for _, b in packed], [len(p) for p in parts])
    assert all((a == b).all() for a, b in zip(parts, back, strict=True))


def test_code_lengths_respect_the_limit():
    lengths = code_lengths({i: 2**i for i in range(20)}, limit=6)
    assert max(lengths.values()) <= 6 and sum(2.0**-n for n in lengths.values()) == 1


def test_fingerprint_by_definition():
    rng = random.Random(7)
    for n in (1, 3, 4, 5, 200):
        text = "\n ".join(rng.choices(["Der", "ÄB", "the", "x\x0by", "Of"], k=n))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert text_fingerprint(text, 4) % (1 << 64) == expected
    assert text_fingerprint(None, 4) == text_fingerprint(" \n", 4) == 0


def test_masks_cover_every_pair_within_the_radius():
    rng, masks = random.Random(8), covering_masks(4)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(changed & mask == 0 for mask in masks)


def test_spanning_links_connect_what_is_near():
    members = np.array([0, 1, 3, 1 << 40, 0xFFFF000000000000], np.uint64)
    links = list(spanning_links(members, 1))
    assert {frozenset(x) for x in links} == {frozenset((0, 1)), frozenset((1, 3)), frozenset((0, 1 << 40))}
