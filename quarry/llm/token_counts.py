"""Counting the tokens of texts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a word into the pieces with the highest total score.  An Aho-Corasick
automaton lists every vocabulary piece that ends at each character, and dynamic programming carries only
the best score and its number of pieces.  Ties follow the tokenizers library's lattice: of equal scores,
the path whose last piece starts first wins.  A character that no piece covers becomes one token for each
UTF-8 byte.

Texts split at ASCII white space; each word is prefixed with the word mark U+2581, so words do not
depend on each other and each distinct word is counted once.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import WordCache, map_slices, record, split_words, sums
from quarry.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
#: How much below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law over their order in the file.

    The file's own scores are merge ranks, not probabilities; pieces are listed from frequent to rare
    merges.  Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class TokenCounter(WordCache):
    """Number of tokens by word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        return self.keep(word, self.count(WORD_MARK + word))

    def count(self, text: str) -> int:
        """Tokens on the best path through ``text``."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.matches.iter(text):
            ending[end].append(match)
        best, counts = [0.0], [0]
        for end, found in enumerate(ending):
            top, pieces = -math.inf, 0
            for length, score in sorted(found, reverse=True):
                start = end + 1 - length
                if best[start] + score > top:
                    top, pieces = best[start] + score, counts[start] + 1
            if not any(length == 1 for length, _ in found) and best[end] + self.unknown > top:
                top, pieces = best[end] + self.unknown, counts[end] + len(text[end].encode())
            best.append(top)
            counts.append(pieces)
        return counts[-1]


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(unigram_vocabulary(path))


def count_tokens(texts: DataFrame, path: str) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``n_words`` and ``n_tokens``; a null or empty text has none."""
    names = [c for c in texts.columns if c != "text"]

    def run(batch):
        words, codes, offsets = split_words(batch.column("text"), lower=False)
        counter = _counter(path)
        n = np.fromiter((counter[w] for w in words), np.int64, len(words))
        return record({**{c: batch.column(c) for c in names}, "n_words": np.diff(offsets), "n_tokens": sums(n[codes], offsets)})

    types = dict(texts.dtypes)
    return map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "n_words bigint", "n_tokens bigint"]))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and tokens of every document, to plan how much of a token budget each would take."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
