"""Public tokenizers, loaded from one file, encoding word by word where that gives the same ids.

Words repeat far more often than texts, so remembering a word's ids saves most
of the work. That is exact only if the tokenizer never joins characters across a
space, and only for texts whose spaces stand alone; other texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np

#: Words after which a Python process forgets those it remembers, unless told otherwise.
REMEMBERED_WORDS = 1_000_000
#: Characters given to the tokenizer library at once.
_CALL_CHARS = 1 << 20
_UNEVEN_SPACES = re.compile("^ |  | $|▁")
#: Where a tokenizer that splits letters from marks does so anyway; apostrophes begin words of their own kind.
_MARKS = r"!-&(-/:-@\[-`{-~"
_AFTER_LETTER = re.compile(f"[{_MARKS}](?<=[a-zà-öø-ÿ].)")
#: One word to such a tokenizer: Western letters only, or marks only.
_PLAIN = re.compile(f"[a-zà-öø-ÿ]+|[{_MARKS}]+")
#: Capitals whose lower case depends on their neighbours or takes two characters, and the start of special tokens.
_CASE_MATTERS = ("Σ", "İ", "<|")
_WORD_END = "</w>"
#: New words encoded as one text.
_CALL_WORDS = 2000
#: The last tokenizer's loaded state; a Python worker serves many tasks, which then share the words it remembers.
_LOADED: dict[tuple[str, bool], dict] = {}


def parts(texts: Iterable[str | None], chars: int = _CALL_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts with about ``chars`` characters; null texts become empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


class Tokenizer:
    """A tokenizer file: ``.json`` for the tokenizers library, ``.model`` for sentencepiece.

    The file is read once, on the driver, and travels with the tasks, so
    executors need no copy of it. ``drops_spaces`` states that a ``.json``
    tokenizer splits at every space and line break and gives them no ids.
    ``digest`` names the exact file content.
    """

    def __init__(self, path: str, drops_spaces: bool = False, remembered_words: int = REMEMBERED_WORDS):
        self.content = Path(path).read_bytes()
        self.is_model = path.endswith(".model")
        self.drops_spaces = drops_spaces
        self.remembered_words = remembered_words
        self.digest = hashlib.sha256(self.content).hexdigest()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def _load(self) -> None:
        key = (self.digest, self.drops_spaces)
        if key not in _LOADED:
            self._known: dict[str, bytes] = {}
            self._open()
            _LOADED.clear()
            _LOADED[key] = {k: v for k, v in self.__dict__.items() if k.startswith("_")}
        self.__dict__.update(_LOADED[key])

    def _open(self) -> None:
        if self.is_model:
            import sentencepiece

            self._library = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            pieces = (self._library.id_to_piece(i) for i in range(self._library.get_piece_size()))
            self._splits_marks = False
            self._by_word = self._library.normalize(" a  ﬁ ").replace("▁", " ").strip() == "a  ﬁ" and not any(
                "▁" in piece.lstrip("▁") for piece in pieces
            )
        else:
            import os

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            self._library = tokenizers.Tokenizer.from_buffer(self.content)
            self._by_word = self.drops_spaces
            self._ends = np.zeros(self._library.get_vocab_size(), bool)
            self._ends[[i for piece, i in self._library.get_vocab().items() if piece.endswith(_WORD_END)]] = True
            # Plain words can be encoded as one text if case is dropped and letters and marks are words with an end each.
            first, second = self._library.encode("Ab-,", add_special_tokens=False), self._library.encode("ab -,", add_special_tokens=False)
            self._splits_marks = self.drops_spaces and first.ids == second.ids and self._ends[first.ids].sum() == 2

    def _call(self, texts: list[str]) -> list[bytes]:
        if self.is_model:
            found = self._library.encode(texts, num_threads=1)
        else:
            found = [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        return [ids[a:b] for a, b in pairwise(accumulate((4 * len(row) for row in found), initial=0))]

    def _whole(self, texts: Iterable[str]) -> Iterator[bytes]:
        for part in parts(texts):
            yield from self._call(part)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; plain ones are encoded as one text and told apart by their ends."""
        plain = [word for word in words if _PLAIN.fullmatch(word)] if self._splits_marks else []
        for at in range(0, len(plain), _CALL_WORDS):
            part = plain[at : at + _CALL_WORDS]
            joined = self._call([" ".join(part)])[0]
            ends = (4 * (np.flatnonzero(self._ends[np.frombuffer(joined, "<u4")]) + 1)).tolist()
            self._known.update(zip(part, (joined[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        others = list(words.difference(plain))
        self._known.update(zip(others, self._whole(others), strict=True))

    def _words(self, text: str) -> list[str] | None:
        """Parts whose ids, joined, are the text's; None if it must be encoded whole."""
        if not self._by_word:
            return None
        if self.is_model:
            return None if _UNEVEN_SPACES.search(text) else text.split(" ")
        if self._splits_marks and not any(x in text for x in _CASE_MATTERS):
            text = _AFTER_LETTER.sub(r" \g<0>", text.lower())
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        if not hasattr(self, "_library"):
            self._load()
        for part in parts(texts):
            split = [self._words(text) for text in part]
            if len(self._known) > self.remembered_words:
                self._known.clear()
            self._learn(set().union(*filter(None, split)).difference(self._known))
            for text, words in zip(part, split, strict=True):
                yield from self._whole([text]) if words is None else [b"".join(map(self._known.__getitem__, words))]

    def token_bytes(self) -> dict[int, bytes]:
        """The bytes that each id of a ``.model`` file stands for; its space mark is a space."""
        if not hasattr(self, "_library"):
            self._load()
        pieces = {i: self._library.id_to_piece(i) for i in range(self._library.get_piece_size())}
        return {
            i: bytes([int(piece[3:-1], 16)]) if self._library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces.items()
        }
