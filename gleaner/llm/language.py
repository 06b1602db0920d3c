"""Language identification by unigram pieces, summed over every segmentation.

A fixed public vocabulary of pieces gets one probability per language. The
probability of a word in a language is the sum over all ways to cut it into
pieces (the forward algorithm), and a text is the product of its words.
Expectation-maximisation learns the probabilities from word counts per
language: each round spreads a word's count over its segmentations.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin, ship_package
from ..sources.tables import read_table
from .worker_memory import remembered

UNDETERMINED = "und"
MARK = "▁"
_WORD = re.compile(r"[^\W\d_]+")
#: Word scores remembered per worker, and the letters of their words.
CACHE_WORDS, CACHE_LETTERS = 250_000, 4_000_000
#: Letters times words scored at once, unless a single word is longer.
CELLS = 1 << 17


@lru_cache(maxsize=2)
def piece_ids(model_file: str) -> tuple[dict[str, int], int]:
    """Every prefix of a piece with the piece's id (-1 if it is only a prefix), and the number of ids.

    The last id stands for any character outside the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = {model.id_to_piece(i): i for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    prefixes = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece))}
    return prefixes | pieces, size + 1


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters, each with its mark."""
    return [MARK + w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Places of the words, shortest first, in parts that fit in CELLS; a longer word is alone."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    first = 0
    for last, length in enumerate(lengths[order].tolist()):
        if last > first and (last + 1 - first) * length > CELLS:
            yield order[first:last]
            first = last
    if len(order):
        yield order[first:]


@dataclass
class Lattice:
    """All pieces that fit in a batch of words: for each, its word, start, end and id."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str], ids: dict[str, int], unknown: int) -> Lattice:
        arcs = array("q")
        get = ids.get
        for k, word in enumerate(words):
            n = len(word)
            for i in range(n):
                first = get(word[i], -1)
                arcs.extend((k, i, i + 1, first if first >= 0 else unknown))
                for j in range(i + 2, n + 1):
                    piece = get(word[i:j])
                    if piece is None:
                        break
                    if piece >= 0:
                        arcs.extend((k, i, j, piece))
        table = np.array(arcs, np.int64).reshape(-1, 4).T
        return cls(*table, np.array([len(w) for w in words], np.int64))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Logarithm of the sum over segmentations of each word up to each position; ``weights`` is (arcs, columns)."""
        return self._sums(weights, self._by(self.end), self.start, -1)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Logarithm of the sum over segmentations of each word from each position to its end."""
        return self._sums(weights, reversed(self._by(self.start)), self.end, 1)

    def _sums(self, weights: np.ndarray, steps: Iterable, source: np.ndarray, back: int) -> np.ndarray:
        """Sums at each position relative to the one before it, so that words of any length stay above zero."""
        total = np.zeros((self.lengths.max(initial=0) + 1, len(self.lengths), weights.shape[1]))
        for at, arcs in steps:
            word, near = self.word[arcs], total[at + back]
            here = np.zeros_like(near)
            np.add.at(here, word, np.exp(total[source[arcs], word] - near[word]) * weights[arcs])
            np.log(here, out=here, where=here > 0)
            total[at] = near + here
        return total

    @staticmethod
    def _by(position: np.ndarray) -> list[tuple[int, np.ndarray]]:
        order = np.argsort(position, kind="stable")
        values, first = np.unique(position[order], return_index=True)
        return list(zip(values.tolist(), np.split(order, first[1:]), strict=False))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column per language in ``languages`` (sorted)."""

    languages: tuple[str, ...]
    pieces: np.ndarray
    model_file: str


class WordScores(dict):
    """Maps a word to its row in ``rows``: the log probability in each language.

    ``met`` counts the texts with the word since words were last forgotten.
    """

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.ids, self.size = piece_ids(model.model_file)
        self.rows = np.zeros((1024, len(model.languages)))
        self.met = np.zeros(1024, np.int64)
        self.letters = 0

    def forget(self) -> None:
        """Drop the words of a single text, which are most; drop all if the others would fill half the room."""
        kept = np.flatnonzero(self.met[:len(self)] > 1)
        words = [word for word, n in zip(self, self.met.tolist(), strict=False) if n > 1]
        letters = sum(map(len, words))
        if 2 * len(words) > CACHE_WORDS or 2 * letters > CACHE_LETTERS:
            kept, words, letters = kept[:0], [], 0
        self.rows[:len(kept)] = self.rows[kept]
        self.met[:] = 0
        self.clear()
        self.update(zip(words, range(len(words)), strict=True))
        self.letters = letters

    def learn(self, words: list[str]) -> None:
        """Score the words that are new, in batches."""
        for part in by_length(words):
            batch = [words[i] for i in part]
            lattice = Lattice.of(batch, self.ids, self.size - 1)
            scores = lattice.forward(self.model.pieces[lattice.piece])[lattice.lengths, np.arange(len(batch))]
            first = len(self)
            while first + len(batch) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
                self.met = np.concatenate([self.met, np.zeros_like(self.met)])
            self.rows[first:first + len(batch)] = scores
            self.update(zip(batch, range(first, first + len(batch)), strict=True))
            self.letters += int(lattice.lengths.sum())

    def classify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        found, sure = [], []
        for first in range(0, len(texts), 256):
            split = [words_of(t) if t else [] for t in texts.slice(first, 256).to_pylist()]
            if len(self) > CACHE_WORDS or self.letters > CACHE_LETTERS:
                self.forget()
            self.learn(list({w for words in split for w in words if w not in self}))
            for words in split:
                if not words or not self.model.languages:
                    found.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                self.met[rows] += 1
                score = self.rows[rows].sum(axis=0)
                best = int(score.argmax())
                found.append(self.model.languages[best])
                sure.append(float(1 / np.exp(score - score[best]).sum()))
        return found, sure


def _scores(key: str, model: LanguageModel) -> WordScores:
    """This worker's remembered word scores for one fitted model."""
    return remembered(("word scores", key), lambda: WordScores(model))


def bounded_sample(labelled: DataFrame, key: str, label: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each label, chosen by a hash of the key; all rows of smaller labels.

    The driver reads one count per language, so the texts are filtered where they are scanned.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).agg(F.count(F.lit(1))).collect()}
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crowded = [(lang, per_language / n) for lang, n in sizes.items() if n > per_language]
    share = F.lit(1.0)
    for lang, part in crowded:
        share = F.when(F.col(label) == lang, part).otherwise(share)
    return labelled.where(draw < share)


def fit_languages(labelled: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                  label: str = "lang", per_language: int = 4000, rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities from rows with a label.

    At most about ``per_language`` rows of each language are used, so the
    cost of fitting does not grow with the table. Null labels and texts are
    ignored. What reaches the driver is languages times vocabulary numbers.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(key), F.col(text).alias("text"), F.col(label).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> pa.RecordBatch:
            flat = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in flat], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                ["lang", "word", "n"])

        for batch in batches:
            for body, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(words_of(body))
            if sum(map(len, counts.values())) > 200_000:
                yield flush()
        yield flush()

    words = pin(bounded_sample(rows, key, "lang", per_language).select("text", "lang")
                .mapInArrow(count_words, "lang string, word string, n long")
                .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = tuple(sorted(r["lang"] for r in words.select("lang").distinct().collect()))
    ids, size = piece_ids(model_file)
    pieces = np.full((size, max(1, len(languages))), 1 / size)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, size = piece_ids(model_file)
        expected = np.zeros((size, len(languages)))
        for batch in batches:
            if not batch.num_rows:
                continue
            words, numbers = batch["word"].to_pylist(), batch["n"].to_numpy()
            columns = np.array([languages.index(x) for x in batch["lang"].to_pylist()])
            for part in by_length(words):
                lattice = Lattice.of([words[i] for i in part], ids, size - 1)
                column = columns[part]
                weight = pieces[lattice.piece, column[lattice.word]][:, None]
                ahead, behind = lattice.backward(weight), lattice.forward(weight)
                whole = behind[lattice.lengths, np.arange(len(column)), 0]
                share = np.exp(behind[lattice.start, lattice.word, 0] + ahead[lattice.end, lattice.word, 0]
                               - whole[lattice.word]) * weight[:, 0] * numbers[part][lattice.word]
                np.add.at(expected, (lattice.piece, column[lattice.word]), share)
        piece, lang = expected.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(expected[piece, lang])],
                                         ["piece", "lang", "n"])

    for _ in range(rounds if languages else 0):
        counts = np.full(pieces.shape, 0.05)
        found = words.mapInArrow(spread, "piece long, lang long, n double") \
            .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        counts[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        pieces = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, model_file)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its posterior probability (0 to 1).

    A text that is null, empty or has no letter gets ``und`` with score 0,
    as does every text when the model knows no language. Ties go to the
    first language by code point. Columns named like the outputs are replaced.
    """
    ship_package(docs.sparkSession)
    key = os.urandom(8).hex()

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, sure = _scores(key, model).classify(texts)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                          ["lang", "score"])

    kept = [c for c in docs.columns if c not in (lang, score)]
    return docs.select(*kept, predict(F.col(text)).alias("__language")) \
        .select(*kept, F.col("__language.lang").alias(lang), F.col("__language.score").alias(score))


def held_out(key: str = "doc_id"):
    """True for the third of the documents that is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.where(~held_out()), model_file)
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
