"""Language identification by unigram pieces summed over all segmentations."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage

UNDETERMINED = "und"
WORD_START = "▁"
LETTERS = re.compile(r"[^\W\d_]+")
# Longer runs of letters are scored in parts, which bounds the lattice and keeps
# products of probabilities within a double's range.
LONGEST_RUN = 24
LONGEST_PIECE = 12
UNKNOWN = 1e-7
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 200_000
LATTICE_WORDS = 4096


def read_vocabulary(path: str | None = None) -> dict[str, int]:
    """Lower-cased letter pieces of a public SentencePiece vocabulary, numbered.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    kept = sorted(p for p in pieces if len(p) <= LONGEST_PIECE
                  and (p == WORD_START or p.removeprefix(WORD_START).isalpha()))
    return {piece: i for i, piece in enumerate(kept)}


def letter_runs(text: str) -> list[str]:
    """The text's words: lower-cased runs of letters, marked at their start.

    A run of nothing but signs like ``½`` or ``²`` has no letter.
    """
    runs = [run for run in LETTERS.findall(text.lower()) if run.isalpha() or any(map(str.isalpha, run))]
    if max(map(len, runs), default=0) < LONGEST_RUN:
        return runs
    return [run[i:i + LONGEST_RUN - 1] for run in runs for i in range(0, len(run), LONGEST_RUN - 1)]


class PieceTable:
    """The vocabulary as hashes, so that all substrings of many words are looked up at once."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: dict[str, int]):
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for piece, i in pieces.items():
            codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            for code in codes:
                hashes[i:i + 1] = hashes[i:i + 1] * self.BASE + code
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]
        self.some = np.zeros(1 << 20, dtype=bool)
        self.some[self.hashes >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.order)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number of each hash, or -1."""
        found = np.full(hashes.shape, -1, dtype=np.int32)
        maybe = np.nonzero(self.some[hashes >> np.uint64(44)])
        asked = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        found[maybe] = np.where(self.hashes[at] == asked, self.order[at], -1)
        return found


def lattice(words: list[str], pieces: PieceTable) -> np.ndarray:
    """Piece numbers by (end, length, word); -1 where no piece of the vocabulary fits.

    A letter that is in no piece is its own piece with the number after the last.
    """
    longest = max(map(len, words))
    text = "".join([WORD_START + w.ljust(longest, "\0") for w in words])
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    codes = np.ascontiguousarray(codes.reshape(len(words), longest + 1).T)
    ids = np.full((longest + 2, LONGEST_PIECE + 1, len(words)), -1, dtype=np.int32)
    hashes = np.zeros((longest + 2, len(words)), dtype=np.uint64)
    for length in range(1, min(longest + 1, LONGEST_PIECE) + 1):
        hashes = hashes[:-1] * PieceTable.BASE + codes[length - 1:]
        ids[length:, length] = pieces.find(hashes)
    ids[1:, 1][ids[1:, 1] < 0] = len(pieces)
    return ids


def forward(ids: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each prefix: (end, word, language).

    ``chance`` is indexed by piece and language; its last row is for unknown letters.
    """
    total = np.zeros((ids.shape[0], ids.shape[2], chance.shape[1]))
    total[0] = 1.0
    for end in range(1, ids.shape[0]):
        for length in range(1, min(end, LONGEST_PIECE) + 1):
            fits = np.nonzero(ids[end, length] >= 0)[0]
            if len(fits):
                total[end, fits] += total[end - length, fits] * chance[ids[end, length, fits]]
    return total


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of words of like length, in bounded groups, so that lattices have little padding."""
    order = np.argsort(np.fromiter(map(len, words), dtype=np.int64, count=len(words)), kind="stable")
    for at in range(0, len(order), LATTICE_WORDS):
        yield order[at:at + LATTICE_WORDS]


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities of each language; bounded by vocabulary times languages."""

    languages: tuple[str, ...]
    pieces: PieceTable
    chance: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        found = np.empty((len(words), len(self.languages)))
        for at in by_length(words):
            part = [words[i] for i in at]
            total = forward(lattice(part, self.pieces), self.chance)
            found[at] = np.log(total[[len(w) + 1 for w in part], np.arange(len(part))])
        return found

    def predict(self, texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """``lang`` and ``score`` of each text; words seen before keep their scores."""
        known = _KnownWords(self)
        for batch in texts:
            logs, words, starts = [], [], []
            for text in batch:
                starts.append(len(words))
                words += letter_runs(text) if isinstance(text, str) else []
                if len(words) >= WORDS_AT_ONCE:
                    logs.append(known.sums(words, starts))
                    words, starts = [], []
            if starts:
                logs.append(known.sums(words, starts))
            yield self._decide(np.concatenate(logs) if logs else np.empty((0, len(self.languages))))

    def _decide(self, logs: np.ndarray) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(logs), "score": np.zeros(len(logs))})
        best = logs.argmax(axis=1)
        top = logs[np.arange(len(logs)), best]
        wordless = top == 0.0  # a word's probability is below 1, so only an empty sum is 0
        score = 1.0 / np.exp(logs - top[:, None]).sum(axis=1)
        lang = np.array(self.languages, dtype=object)[best]
        return pd.DataFrame({"lang": np.where(wordless, UNDETERMINED, lang),
                             "score": np.where(wordless, 0.0, score)})


class _KnownWords:
    """Scores of the words met so far; emptied when it has grown too large."""

    def __init__(self, model: LanguageModel):
        self.model, self.numbers, self.scores = model, {}, np.empty((0, len(model.languages)))

    def sums(self, words: list[str], starts: list[int]) -> np.ndarray:
        """Summed word scores of each document; ``starts`` says where its words begin."""
        if len(self.numbers) > CACHED_WORDS:
            self.numbers, self.scores = {}, self.scores[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        at = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        upto = np.concatenate([np.zeros((1, self.scores.shape[1])), self.scores[at].cumsum(axis=0)])
        ends = [*starts[1:], len(words)]
        sums = upto[ends] - upto[starts]
        return sums


def _expected(pieces: PieceTable, languages: tuple[str, ...], chance: np.ndarray):
    """Expected piece counts of counted words, by the forward and backward sums."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = {lang: i for i, lang in enumerate(languages)}
        counts = np.zeros_like(chance)
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                at = of[lang]
                for i in by_length(rows["word"].tolist()):
                    part = rows.iloc[i]
                    words = part["word"].tolist()
                    ids, own = lattice(words, pieces), chance[:, at:at + 1]
                    total = forward(ids, own)[:, :, 0]
                    ends = part["word"].str.len().to_numpy() + 1, np.arange(len(words))
                    rest = np.zeros_like(total)
                    rest[ends] = part["n"].to_numpy() / total[ends]
                    for end in range(ids.shape[0] - 1, 0, -1):
                        for length in range(1, min(end, LONGEST_PIECE) + 1):
                            fits = np.nonzero(ids[end, length] >= 0)[0]
                            piece = ids[end, length, fits]
                            through = rest[end, fits] * own[piece, 0]
                            counts[:, at] += np.bincount(
                                piece, total[end - length, fits] * through, minlength=len(counts))
                            rest[end - length, fits] += through
        piece, at = np.nonzero(counts[:-1])
        yield pd.DataFrame({"piece": piece, "language": at, "n": counts[piece, at]})

    return count


def fit_languages(labelled: DataFrame, vocabulary: str | None = None, sample_docs: int = 500,
                  rounds: int = 3) -> LanguageModel:
    """Learn each language's piece probabilities from ``text`` and ``lang``.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of their text; that bound keeps training time fixed while the corpus grows.
    Expectation maximisation runs as Spark jobs over the counted words; only
    the model itself (pieces times languages) comes to the driver.  Rows with a
    null text or language are ignored; without any the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages, pieces = tuple(sorted(sizes)), PieceTable(read_vocabulary(vocabulary))
    chance = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    chance[-1] = UNKNOWN
    if not languages:
        return LanguageModel(languages, pieces, chance)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = pd.Series(letter_runs(text), dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "word": found.index.astype(str), "n": found.to_numpy()})

    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    counted = cut_lineage(labelled.where(drawn).mapInPandas(words, "lang string, word string, n long")
                          .groupBy("lang", "word").agg(F.sum("n").alias("n")).repartition(tasks))
    for _ in range(rounds):
        found = (counted.mapInPandas(_expected(pieces, languages, chance), "piece int, language int, n double")
                 .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full((len(pieces), len(languages)), 0.1)
        counts[found["piece"], found["language"]] += found["n"]
        chance[:-1] = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, chance)


def identify_language(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its posterior probability.

    Languages are equally probable beforehand.  A null text, or one without
    letters, is ``und`` with score 0; ties go to the first language in code
    order; repeated rows agree.  Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return shared.value.predict(texts)

    docs = docs.drop(lang, score)
    return (docs.select(F.struct(*docs.columns).alias("doc"), predict("text").alias("found"))
            .select("doc.*", F.col("found.lang").alias(lang), F.col("found.score").alias(score)))
