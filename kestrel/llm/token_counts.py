"""Count the tokens of texts under a byte-pair vocabulary, many words at once.

A tokenizer merges, again and again, the adjacent pair of symbols with the
lowest rank in a word. Here the new words of a whole batch lie side by side in
one ragged array; every step finds the lowest-ranked pair of each word and
applies all those merges together, until no word has a pair left. What remains
of a word is its number of tokens. Words repeat, so their counts are kept.

Merges never reach across two characters that no piece of the vocabulary has
side by side. Texts are cut there first, which also splits scripts without
blanks into short stretches.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a space in the pieces
#: Stretches beyond this length whose merges depend on each other are merged with a queue.
LONG = 256
#: Words whose counts are remembered in a task, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 40
#: Characters of texts that are split together.
TOGETHER = 1 << 21
_NONE = np.int32(2**31 - 1)
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@dataclass
class Vocabulary:
    """Symbols are numbered; 0 is any character without a piece, which becomes one token per byte.

    ``pairs`` holds sorted codes (left symbol, right symbol), ``merged`` the
    symbol each pair becomes and ``ranks`` its rank per symbol. ``apart`` marks
    symbols that can be merged everywhere in a word at once, as no later merge
    with them comes before their own rank. ``beside`` holds the sorted codes of
    characters that occur side by side in a piece.
    """

    characters: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    apart: np.ndarray
    beside: np.ndarray

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair becomes, 0 where none."""
        codes = left.astype(np.int64) * len(self.ranks) + right
        at = np.searchsorted(self.pairs, codes)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == codes, self.merged[at], 0)

    def _one_by_one(self, symbols: list[int]) -> int:
        """Symbols left of one long stretch, merged in order of rank and place."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        size, queue, left = len(self.ranks), [], len(symbols)
        into = {}

        def offer(places: list[int]) -> None:
            places = [i for i in places if i >= 0 and after[i] < len(symbols)]
            for i in places:
                code = (symbols[i], symbols[after[i]])
                if code not in into:
                    into[code] = int(self._merges(np.array(code[:1]), np.array(code[1:]))[0])
                if into[code]:
                    heapq.heappush(queue, (int(self.ranks[into[code]]), i, code))

        offer(list(range(len(symbols) - 1)))
        while queue:
            _, i, code = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != code[0] or j >= len(symbols) or symbols[j] != code[1]:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = into[code], -1
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            left -= 1
            offer([before[i], i])
        return left

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word; blanks are written as ``BLANK``."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        total = np.zeros(len(words), dtype=np.int64)
        if not len(points):
            return total
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.characters[points]
        # A character without a piece is as many tokens as it has bytes.
        more = np.where(symbols == 0, (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF), 0)
        total += np.bincount(word, weights=more, minlength=len(words)).astype(np.int64)
        codes = points[:-1] << 21 | points[1:]
        at = np.minimum(np.searchsorted(self.beside, codes), len(self.beside) - 1)
        joined = (self.beside[at] == codes) & (word[:-1] == word[1:])
        starts = np.flatnonzero(np.concatenate(([True], ~joined)))
        word = word[starts]
        merged = np.zeros(len(symbols), dtype=np.int32)
        merged[:-1][joined] = self._merges(symbols[:-1][joined], symbols[1:][joined])
        while len(starts):
            ranks = np.where(merged > 0, self.ranks[merged], _NONE)
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            done = best == _NONE
            np.add.at(total, word[done], sizes[done])
            hit = (ranks == np.repeat(best, sizes)) & (merged > 0)
            first = np.append(np.flatnonzero(hit), 0)[np.searchsorted(np.flatnonzero(hit), starts)]
            together = self.apart[merged[first]]
            for i in np.flatnonzero(~done & ~together & (sizes > LONG)):
                total[word[i]] += self._one_by_one(symbols[starts[i]:starts[i] + sizes[i]].tolist())
                done[i] = True
            # Of overlapping merges every other one counts, from the left; dependent ones go one at a time.
            place = np.arange(len(symbols))
            since = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (since % 2 == 1) & np.repeat(together & ~done, sizes)
            hit[first[~together & ~done]] = True
            alive = np.repeat(~done, sizes)
            alive[np.flatnonzero(hit) + 1] = False
            symbols = np.where(hit, merged, symbols)[alive]
            changed, merged = hit[alive], merged[alive]
            merges = np.add.reduceat(hit, starts, dtype=np.int64)
            sizes, word = (sizes - merges)[~done], word[~done]
            starts = np.cumsum(sizes) - sizes
            last = np.zeros(len(symbols), dtype=bool)
            last[starts + sizes - 1] = True
            near = np.flatnonzero((changed | np.append(changed[1:], False)) & ~last)
            merged[near] = self._merges(symbols[near], symbols[near + 1])
            merged[last] = 0
        return total


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece byte-pair model that leaves texts as they are but for a blank in front."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize("A  ﬁ ") != f"{BLANK}A{BLANK}{BLANK}ﬁ{BLANK}":
        raise ValueError(f"{model_file} rewrites texts before it splits them, which is not supported")
    order = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(BLANK in piece.lstrip(BLANK) for piece in order):
        raise ValueError(f"{model_file} has pieces that reach over several words, which are not supported")
    pieces = sorted(order)
    number = {piece: i + 1 for i, piece in enumerate(pieces)}
    characters = np.zeros(0x110000, dtype=np.int32)
    for piece in pieces:
        if len(piece) == 1:
            characters[ord(piece)] = number[piece]
    levels = {score: i for i, score in enumerate(sorted(set(order.values())))}
    ranks = np.array([_NONE, *(levels[order[piece]] for piece in pieces)], dtype=np.int32)
    splits = sorted((number[piece[:i]] * len(ranks) + number[piece[i:]], number[piece]) for piece in pieces
                    for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number)
    pairs, merged = (np.array(column, dtype=np.int64) for column in zip(*splits))
    apart = np.ones(len(ranks), dtype=bool)
    for part in (pairs // len(ranks), pairs % len(ranks)):
        apart[part[ranks[merged] <= ranks[part]]] = False
    beside = np.unique([ord(a) << 21 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])])
    return Vocabulary(characters, pairs, merged.astype(np.int32), ranks, apart, beside)


def count_texts(texts: list[str], vocabulary: Vocabulary, known: dict[str, int]) -> list[int]:
    """Tokens of each text. ``known`` remembers words from call to call."""
    split = [_WORD.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
    new = list({word for words in split for word in words if word not in known})
    known.update(zip(new, vocabulary.count(new).tolist()))
    totals = [sum(map(known.__getitem__, words)) for words in split]
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in new:
        if len(word) > KNOWN_LENGTH:
            known.pop(word, None)
    return totals


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a whole text column, without marks of begin or end.

    Null and empty texts have none. Text that looks like a special token is
    counted as ordinary text.
    """
    known: dict[str, int] = {}

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        totals, waiting, size = [], [], 0
        for value in column:
            waiting.append(value.as_py() or "")
            size += len(waiting[-1])
            if size >= TOGETHER:
                totals += count_texts(waiting, vocabulary, known)
                waiting, size = [], 0
        return pa.array(totals + count_texts(waiting, vocabulary, known), pa.int64())

    return of(text)
