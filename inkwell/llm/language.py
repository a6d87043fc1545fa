"""Language identification by unigram models over a fixed piece vocabulary, summed over all segmentations.

A word's probability in a language is the sum, over every way to cut it into
vocabulary pieces, of the product of the pieces' probabilities. The forward
algorithm computes it in one pass over the word; piece probabilities come from
expectation-maximisation over the word counts of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.tokenizer import Tokenizer
from inkwell.session import scratch_dir

UNKNOWN = "und"
#: Labelled documents per language that a model learns from, about; more add nothing to its accuracy.
TRAINING_DOCUMENTS = 2000
ROUNDS = 3
#: Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 32
REMEMBERED_WORDS = 400_000
PART_CHARS = 2_000_000
_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"


def vocabulary(tokenizer: Tokenizer) -> list[str]:
    """The text pieces of a sentencepiece model, word starts marked; control and byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    ids = range(model.get_piece_size())
    kept = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).lower() for i in kept})


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, each marked as a word start and cut to LONGEST_WORD letters."""
    runs = _LETTERS.findall((text or "").lower())
    # Numerals such as ½ and ² pass the pattern but are no letters.
    letters = (run if run.isalpha() else "".join(c if c.isalpha() else " " for c in run) for run in runs)
    found = [_START + word for run in letters for word in run.split()]
    if max(map(len, found), default=0) <= LONGEST_WORD:
        return found
    return [w[i : i + LONGEST_WORD] for w in found for i in range(0, len(w), LONGEST_WORD)]


class Pieces:
    """Finds vocabulary pieces inside many words at once, by rolling hashes of their letters."""

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for number, piece in enumerate(pieces):
            value = 0
            for letter in piece:
                value = (value * 0x9E3779B97F4A7C15 + ord(letter)) & 0xFFFFFFFFFFFFFFFF
            by_length.setdefault(len(piece), []).append((value, number))
        self.tables = {
            length: (np.array([v for v, _ in found], np.uint64), np.array([n for _, n in found]))
            for length, found in ((k, sorted(v)) for k, v in by_length.items())
        }

    def spans(self, words: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(end, start, piece number of every word there) for words of one length, by end.

        Numbers ``size`` and ``size + 1`` mean a single letter outside the vocabulary and no piece.
        """
        letters = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        hashes: dict[int, np.ndarray] = {}
        for end in range(1, letters.shape[1] + 1):
            for start in range(end):
                before = hashes.get(start, np.uint64(0))
                hashes[start] = before * np.uint64(0x9E3779B97F4A7C15) + letters[:, end - 1]
                if end - start not in self.tables:
                    if end - start == 1:
                        yield end, start, np.full(len(words), self.size)
                    continue
                values, numbers = self.tables[end - start]
                at = np.minimum(np.searchsorted(values, hashes[start]), values.size - 1)
                missing = self.size if end - start == 1 else self.size + 1
                yield end, start, np.where(values[at] == hashes[start], numbers[at], missing)


def forward(spans: Sequence[tuple[int, int, np.ndarray]], chance) -> list[np.ndarray]:
    """Probability of all segmentations of each prefix; ``chance`` gives that of the pieces at a span."""
    alpha = [np.float64(1.0)]
    for end, start, numbers in spans:
        if end == len(alpha):
            alpha.append(np.float64(0.0))
        alpha[end] = alpha[end] + alpha[start] * chance(numbers)
    return alpha


def _parts(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Lists of consecutive texts with about PART_CHARS characters, enough to score their new words together."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= PART_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _by_length(words: Sequence[str]) -> Iterator[np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


class LanguageModel:
    """Languages, and for each the probability of every piece, of unknown letters, and (zero) of no piece."""

    def __init__(self, languages: Sequence[str], pieces: Sequence[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = list(languages), Pieces(pieces), chances

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for rows in _by_length(words):
            spans = self.pieces.spans([words[i] for i in rows])
            scores[rows] = np.log(forward(spans, lambda numbers: self.chances[numbers])[-1])
        return scores

    def expected_counts(self, words: Sequence[str], language: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, over all segmentations of ``n`` copies of each word."""
        counts = np.zeros(self.chances.shape)
        for rows in _by_length(words):
            own, copies = language[rows], n[rows]
            spans = list(self.pieces.spans([words[i] for i in rows]))

            def chance(numbers: np.ndarray, own=own) -> np.ndarray:
                return self.chances[numbers, own]

            alpha = forward(spans, chance)
            beta = [np.zeros(len(rows)) for _ in alpha]
            beta[-1] += 1.0
            for end, start, numbers in reversed(spans):
                share = chance(numbers) * beta[end]
                np.add.at(counts, (numbers, own), alpha[start] * share * copies / alpha[-1])
                beta[start] += share
        return counts


def _word_counts(labelled: DataFrame, limit: int) -> DataFrame:
    """lang, word, n over about ``limit`` distinct texts of each language, chosen by their hash."""
    sizes = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("_n"))
    chance = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    chosen = labelled.join(sizes, "lang").where(chance * F.col("_n") < limit).select("lang", "text").distinct()

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.assign(word=[words_of(t) for t in batch["text"]])[["lang", "word"]].explode("word").dropna()
            yield found.groupby(["lang", "word"], as_index=False).size().rename(columns={"size": "n"})

    return chosen.mapInPandas(words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")
    )


def train(
    labelled: DataFrame, tokenizer: Tokenizer, documents_per_language: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS
) -> LanguageModel | None:
    """A model of every non-null ``lang`` of ``labelled`` (lang, text); None if no text has a letter.

    The driver holds one number for each piece and language.
    """
    spark = labelled.sparkSession
    path = scratch_dir(spark, "language-words")
    _word_counts(labelled.where("lang is not null and text is not null"), documents_per_language).write.parquet(path)
    words = spark.read.parquet(path)
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if not languages:
        return None
    pieces = vocabulary(tokenizer)
    chances = np.full((len(pieces) + 2, len(languages)), 1.0 / (len(pieces) + 1))
    chances[-1] = 0.0
    for _ in range(rounds):
        model = LanguageModel(languages, pieces, chances)

        def count(batches: Iterator[pd.DataFrame], model: LanguageModel = model) -> Iterator[pd.DataFrame]:
            total = np.zeros(model.chances.shape)
            for batch in batches:
                own = batch["lang"].map({x: i for i, x in enumerate(model.languages)}).to_numpy()
                total += model.expected_counts(batch["word"].tolist(), own, batch["n"].to_numpy())
            piece, language = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

        found = (
            words.mapInPandas(count, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))
        ).toPandas()
        chances = np.full(chances.shape, 0.01)
        chances[found["piece"], found["language"]] += found["n"]
        chances[-1] = 0.0
        chances /= chances.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score, the model's probability of that language against its others.

    Only ``text`` is read, all of it. A text that is null or has no letter is UNKNOWN with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        scores = np.empty((REMEMBERED_WORDS, len(model.languages) if model else 0))
        for texts in batches:
            out: list[tuple[str, float]] = []
            for part in _parts(texts):
                split = [words_of(text) if model else [] for text in part]
                new = [word for word in set().union(*split) if word not in known]
                if len(known) + len(new) > len(scores):
                    known.clear()
                    new = list(set().union(*split))
                    scores = scores if len(new) <= len(scores) else np.empty((len(new), scores.shape[1]))
                if new:
                    scores[len(known) : len(known) + len(new)] = model.word_scores(new)
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                for words in split:
                    if not words:
                        out.append((UNKNOWN, 0.0))
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return documents.drop("lang_pred", "score").withColumn("_found", predict("text")).select("*", "_found.*").drop("_found")
