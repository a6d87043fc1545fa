"""Byte-level BPE with an index of pair occurrences: encoding texts to token ids and back.

Texts are split into pieces that the tokenizer never joins. The distinct new
pieces of many texts are merged together: an index maps each pair of neighbouring
tokens to all its places, and the pairs are merged in ascending rank, each at all
its places at once. A merge only touches the lists of the pairs beside it, so a
piece of a million characters takes no longer than a million short ones.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.tokenizer import parts

_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level tokenizers split a text: endings of English words, then letters, digits, marks and spaces.
PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^\w{_SPACE}]|_)+)|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Characters of the texts whose new pieces are merged together.
PART_CHARS = 1 << 22
#: Characters of the pieces after which a Python process forgets those it remembers, unless told otherwise.
REMEMBERED_CHARS = 1 << 21
_APART, _GONE = -1, -2
#: The last loaded tokenizer; a Python worker serves many tasks, which then share the pieces it remembers.
_LOADED: dict[str, dict] = {}


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary entry stands for: printable bytes for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _odd_characters() -> frozenset[str]:
    """Numbers that PIECES takes for letters, and characters too new for this Python's tables."""
    return frozenset(c for c in map(chr, range(0x40000)) if unicodedata.category(c) in ("No", "Nl", "Cn"))


class BytePairs:
    """A byte-level BPE file (``.json`` of the tokenizers library) without prefix spaces.

    Ids equal the library's. Strings of special tokens in a text become their
    ids unless ``special_as_text``. The file is read once, on the driver, and
    travels with the tasks.
    """

    def __init__(self, path: str, special_as_text: bool = False, remembered_chars: int | None = None):
        self.content = Path(path).read_bytes()
        self.special_as_text = special_as_text
        self.remembered_chars = remembered_chars
        self.digest = hashlib.sha256(self.content).hexdigest()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def _load(self) -> None:
        key = f"{self.digest} {self.special_as_text}"
        if key not in _LOADED:
            self._open()
            _LOADED.clear()
            _LOADED[key] = {k: v for k, v in self.__dict__.items() if k.startswith("_")}
        self.__dict__.update(_LOADED[key])
        self._chars = sum(map(len, self._numbers))  # earlier tasks' pieces count too

    def _open(self) -> None:
        import tokenizers

        stored = json.loads(self.content)
        ids = stored["model"]["vocab"]
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items() if token not in special}
        self._bytes |= {i: token.encode() for token, i in special.items()}
        self._of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._of_byte[byte] = ids[letter]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in stored["model"]["merges"]]
        self._merges = [(ids[first], ids[second], ids[first + second]) for first, second in merges]
        made_at = {made: rank for rank, (_, _, made) in enumerate(self._merges)}
        in_order = all(max(made_at.get(a, -1), made_at.get(b, -1)) < rank for rank, (a, b, _) in enumerate(self._merges))
        if len(made_at) < len(merges) or not in_order:
            raise ValueError("a token is made twice, or used before it is made: ranks can't be applied in order")
        pairs = np.array([a << 32 | b for a, b, _ in self._merges], np.int64)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._special = {} if self.special_as_text else {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._odd = _odd_characters()
        self._library_split = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._ids: list[bytes] = []
        self._forget()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as ``encode`` gives them for texts."""
        if not hasattr(self, "_pairs"):
            self._load()
        # One row of tokens; _APART follows every piece, so that no pair crosses into the next.
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        tokens = np.full(sizes.sum() + sizes.size + 1, _APART, np.int64)
        tokens[np.arange(sizes.sum()) + np.repeat(np.arange(sizes.size), sizes)] = self._of_byte[np.frombuffer(b"".join(pieces), "u1")]
        last = tokens.size - 1
        before, after = np.arange(-1, last), np.minimum(np.arange(1, last + 2), last)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(changed: np.ndarray) -> None:
            """Add places whose token can merge with the next one to the lists of their pairs."""
            pairs = tokens[changed] << 32 | tokens[after[changed]]
            found = np.minimum(np.searchsorted(self._pairs, pairs), self._pairs.size - 1)
            known = self._pairs[found] == pairs
            if not known.any():
                return
            ranks, changed = self._ranks[found[known]], changed[known]
            order = np.argsort(ranks, kind="stable")
            ranks, changed = ranks[order], changed[order]
            starts = np.append(0, np.flatnonzero(ranks[1:] != ranks[:-1]) + 1)
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), None], strict=False):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(changed[start:end])

        note(np.arange(last))
        while active:
            rank = heapq.heappop(active)
            first, second, made = self._merges[rank]
            place = np.sort(np.concatenate(places.pop(rank)))
            place = place[np.append(True, place[1:] != place[:-1])]
            gone = after[place]
            still = (tokens[place] == first) & (tokens[gone] == second)  # no earlier merge has taken one of the two
            place, gone = place[still], gone[still]
            if first == second:  # in a run of equal tokens, every other place merges
                runs = np.flatnonzero(np.append(-1, gone)[:-1] != place)
                odd = (np.arange(place.size) - np.repeat(runs, np.diff(np.append(runs, place.size)))) % 2 == 1
                place, gone = place[~odd], gone[~odd]
            tokens[place], tokens[gone] = made, _GONE
            right = after[gone]
            after[place], before[right] = right, place
            note(np.concatenate([place, before[place]]))
        tokens = tokens[tokens != _GONE][:-1]
        ids = tokens.astype("<u4").tobytes()
        ends = (4 * np.flatnonzero(tokens == _APART)).tolist()
        return [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends, strict=False)]

    def _pieces(self, text: str) -> list[str]:
        if self._split and any(token in text for token in self._special):
            spans = self._split.split(text)
            return [p for span in spans for p in ([span] if span in self._special else self._plain_pieces(span))]
        return self._plain_pieces(text)

    def _plain_pieces(self, text: str) -> list[str]:
        if not text.isascii() and not self._odd.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self._library_split(text)]
        return PIECES.findall(text)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        if not hasattr(self, "_pairs"):
            self._load()
        for part in parts(texts, PART_CHARS):
            if self._chars > (self.remembered_chars or REMEMBERED_CHARS):
                self._forget()
            # Looking up a new piece gives it the next number.
            numbered = [np.fromiter(map(self._numbers.__getitem__, self._pieces(text)), np.int32) for text in part]
            new = list(islice(self._numbers, len(self._ids), None))
            self._chars += sum(map(len, new))
            self._ids += self.merge([piece.encode() for piece in new])
            yield from [b"".join(map(self._ids.__getitem__, numbers.tolist())) for numbers in numbered]

    def _forget(self) -> None:
        # All tasks of a process share these, so they are emptied, not replaced.
        self._numbers.clear()
        self._ids.clear()
        self._chars = 0
        for token, ids in self._special.items():
            self._ids.append(ids)
            self._numbers[token]

    def token_bytes(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        if not hasattr(self, "_pairs"):
            self._load()
        return self._bytes

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """The text of each row of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        known = self.token_bytes()
        for row in ids:
            yield b"".join(map(known.__getitem__, np.frombuffer(row, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """doc_id, ids (as ``encode`` gives them) and decoded, the text that the ids stand for.

    One row for each row of ``documents``, in any order and number of repeats.
    Null and empty texts have no ids and an empty ``decoded``. Extra columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch["text"].to_pylist(), PART_CHARS):
                ids = list(tokenizer.encode(part))
                columns = {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(tokenizer.decode(ids), pa.string())}
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(at, len(part)), **columns})
                at += len(part)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
