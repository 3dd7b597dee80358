"""A Katz backoff language model of words and word pairs, and the scores it gives to texts.

Texts are packed into blocks of about two million tokens.  Every block sends each of
its distinct words and pairs once, with its count, to the partition that the hash
names; the partitions add the counts up, keep them as tables by n-gram length, and tell
each block the totals of what it asked for.  A frequent word therefore costs one entry
per block, and no machine holds the vocabulary.

Counts up to five are discounted by Good-Turing.  What the discounts free after a word
goes to the words that never followed it, in proportion to their own probability, so
that the probabilities after any word add up to one.  All unknown words are one word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.scratch import Scratch
from odoframe.llm.tokens import scramble, word_hashes

BLOCK_TOKENS = 2_000_000
#: Entries per partition of the count tables: a bound on what a task adds up at once.
PARTITION_ENTRIES = 4_000_000
#: Counts above this one are taken as they are.
MOST_DISCOUNTED = 5
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x0E4D0F7E870E4D0F)

BLOCKS = "block long, ids array<{id}>, learn array<boolean>, lengths array<long>, words binary, codes binary, entries long"
#: Sums, totals and marks travel compressed: most are the same few numbers.
SENT = "n int, part long, block long, keys binary, sums binary"
TOTALS = "n int, part long, block long, totals binary, own binary, spectrum array<double>"


def _pack(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []

    def block() -> pd.DataFrame:
        hashes = np.concatenate([h for _, _, h in held])
        words, codes = np.unique(hashes, return_inverse=True)
        packed = zstandard.compress(codes.astype(np.uint32).tobytes(), 3)
        row = (int.from_bytes(os.urandom(7)), [i for i, _, _ in held], [bool(x) for _, x, _ in held], [len(h) for _, _, h in held], words.tobytes(), packed, len(hashes))
        return pd.DataFrame([row], columns=["block", "ids", "learn", "lengths", "words", "codes", "entries"])

    size = 0
    for batch in batches:
        for doc, text, learn in zip(batch.id, batch.text, batch.learn, strict=True):
            held.append((doc, learn, np.append(word_hashes(text), END)))
            size += len(held[-1][2])
            if size >= most:
                yield block()
                held, size = [], 0
    if held:
        yield block()


class Block:
    """A block's tokens, its distinct words and pairs, and where their counts are kept."""

    def __init__(self, row: pd.Series, parts: int) -> None:
        self.row, self.parts = row, parts
        self.words = np.frombuffer(row.words, np.uint64)
        self.codes = np.frombuffer(zstandard.decompress(row.codes), np.uint32).astype(np.int64)
        before = np.append(np.searchsorted(self.words, END), self.codes[:-1])
        pairs, self.pair_of = np.unique(before * len(self.words) + self.codes, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(self.words))
        self.keys = {1: scramble(self.words), 2: scramble(self.words[self.first] * np.uint64(3) + scramble(self.words[self.second], 2))}
        self.keys[3] = self.keys[1]  # sums by first word of a pair

    def send(self, n: int, sums: np.ndarray) -> pd.DataFrame:
        """One row for each partition, with its keys and their sums."""
        order, edges = self._dealt(n)
        return pd.DataFrame([(n, part, self.row.block, self.keys[n][own].tobytes(), zstandard.compress(sums[own].tobytes(), 1))
                             for part, own in enumerate(np.split(order, edges)) if len(own)], columns=["n", "part", "block", "keys", "sums"])

    def receive(self, n: int, answers: pd.DataFrame, column: str, kind: type, width: int = 1) -> np.ndarray:
        """What the partitions answered, in the order of the keys."""
        order, _ = self._dealt(n)
        rows = answers[answers.n == n].sort_values("part")
        result = np.empty((len(order), width), kind)
        result[order] = np.frombuffer(b"".join(map(zstandard.decompress, rows[column])), kind).reshape(-1, width)
        return result if width > 1 else result[:, 0]

    def _dealt(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        part = self.keys[n] % np.uint64(self.parts)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(1, self.parts, dtype=np.uint64))


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Totals by key over all blocks, returned to each block.

    One block owns each key that was learned from, so that sums over distinct keys can
    be made by blocks.  The spectrum has the number of owned keys, their total, and how
    many have a total of 1, 2 and so on.
    """
    keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
    sums = np.frombuffer(b"".join(map(zstandard.decompress, group["sums"]))).reshape(sum(map(len, keys)), -1)
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.stack([np.bincount(place, column)[place] for column in sums.T], axis=1)
    learned = np.flatnonzero(sums[:, 0] > 0)
    own = np.zeros(len(place), bool)
    own[learned[np.unique(place[learned], return_index=True)[1]]] = True
    edges = np.cumsum([len(k) for k in keys])[:-1]
    rows = []
    for mine, total in zip(np.split(own, edges), np.split(totals, edges), strict=True):
        counts = total[mine, 0]
        spectrum = [float(len(counts)), counts.sum(), *np.bincount(np.minimum(counts, MOST_DISCOUNTED + 2).astype(int), minlength=MOST_DISCOUNTED + 3)[1:-1].astype(float)]
        rows.append((zstandard.compress(total.tobytes(), 1), zstandard.compress(mine.tobytes(), 1), spectrum))
    return group[["n", "part", "block"]].reset_index(drop=True).join(pd.DataFrame(rows, columns=["totals", "own", "spectrum"]))


def good_turing(times: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to ``MOST_DISCOUNTED``, from how many n-grams occur once, twice and so on.

    Where the numbers allow no factor between 0 and 1, counts of one lose half and others nothing.
    """
    factors = np.ones(MOST_DISCOUNTED + 1)
    r = np.arange(1, MOST_DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        beyond = (MOST_DISCOUNTED + 1) * times[MOST_DISCOUNTED] / times[0]
        found = ((r + 1) * times[1:] / (r * times[:-1]) - beyond) / (1 - beyond)
    usable = np.isfinite(found) & (found > 0) & (found < 1)
    factors[1:] = np.where(usable, found, np.where(r == 1, 0.5, 1.0))
    return factors


class Katz:
    """The model's few global numbers; all others are in the tables of counts."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray) -> None:
        self.distinct, self.tokens = words[0], words[1]
        self.word_factors, self.pair_factors = good_turing(words[2:]), good_turing(pairs[2:])
        r = np.arange(1, MOST_DISCOUNTED + 1)
        freed = float((words[2:-1] * r * (1 - self.word_factors[1:])).sum())
        self.total = self.tokens + (0.5 if freed < 0.5 else 0.0)  # something is always left for unknown words
        self.unknown = (freed + self.total - self.tokens) / self.total if self.total else 1.0

    @staticmethod
    def _discount(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return counts * np.where(counts <= MOST_DISCOUNTED, factors[np.minimum(counts, MOST_DISCOUNTED).astype(int)], 1.0)

    def word(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self._discount(counts, self.word_factors) / max(self.total, 0.5), self.unknown)

    def pair_mass(self, counts: np.ndarray) -> np.ndarray:
        return self._discount(counts, self.pair_factors)

    def pair(self, counts: np.ndarray, first: np.ndarray, second: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Probability of a pair's second word after the first.

        ``first`` counts the first word, ``second`` is the second one's own probability;
        ``followers`` has the discounted counts of all words seen after the first, and
        the sum of their own probabilities.  At least half a count is left for others.
        """
        out_of = np.maximum(first, followers[:, 0] + 0.5)
        backoff = (1 - followers[:, 0] / out_of) / (1 - followers[:, 1])
        return np.where(counts > 0, self.pair_mass(counts) / out_of, backoff * second)


def score_texts(docs: DataFrame, learn_col: str, *, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Scores every whole text by a model of the texts where ``learn_col`` is true.

    Tokens are words with A-Z lower-cased, then one end.  Returns ``id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score``
    (words alone, each count raised by 0.1) and ``score``, both log10 probabilities.
    A null text is an empty one; a null in ``learn_col`` is false.  Rows that repeat
    an id are scored each.  Without texts to learn from, every token is unknown.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "katz")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"))
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = scratch.write(texts.mapInPandas(lambda batches: _pack(batches, block_tokens), BLOCKS.format(id=id_type)), "blocks")
    entries = blocks.agg(F.sum("entries")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // PARTITION_ENTRIES + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row, parts)
                learn = np.repeat(np.array(row.learn, float), row.lengths)
                yield block.send(1, np.bincount(block.codes, learn))
                yield block.send(2, np.bincount(block.pair_of, learn))

    counts = scratch.write(blocks.mapInPandas(count, SENT).groupBy("n", "part").applyInPandas(_add_up, TOTALS), "counts", partition_by="n")
    spectra = counts.groupBy("n").agg(F.array(*(F.sum(F.col("spectrum")[i]) for i in range(MOST_DISCOUNTED + 3))).alias("all"))
    known = {r.n: np.array(r["all"]) for r in spectra.collect()}
    model = Katz(*(known.get(n, np.zeros(MOST_DISCOUNTED + 3)) for n in (1, 2)))

    def sum_followers(left: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(left.iloc[0], parts)
        words, pairs = (block.receive(n, answers, "totals", float) for n in (1, 2))
        own = block.receive(2, answers, "own", bool)
        masses = (model.pair_mass(pairs[own]), model.word(words)[block.second[own]])
        return block.send(3, np.stack([np.bincount(block.first[own], m, len(block.words)) for m in masses], axis=1))

    def by_block(answers: DataFrame):
        return blocks.groupBy("block").cogroup(answers.groupBy("block"))

    answered = counts.select("n", "part", "block", "totals", "own")
    followers = scratch.write(by_block(answered).applyInPandas(sum_followers, SENT).groupBy("n", "part").applyInPandas(_add_up, TOTALS), "followers")

    def score(left: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = left.iloc[0]
        block = Block(row, parts)
        words, pairs = (block.receive(n, answers, "totals", float) for n in (1, 2))
        after = block.receive(3, answers, "totals", float, 2)
        chances = model.pair(pairs, words[block.first], model.word(words)[block.second], after[block.first])
        base = np.log10((words + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        starts = np.append(0, np.cumsum(row.lengths)[:-1])

        def add(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pd.DataFrame({
            "id": list(row.ids), "learned": row.learn, "n_tokens": row.lengths, "n_known": add((words > 0).astype(np.int64)[block.codes]),
            "train_tokens": int(model.tokens), "base_score": add(base[block.codes]), "score": add(np.log10(chances)[block.pair_of])})

    every = answered.drop("own").unionByName(followers.select("n", "part", "block", "totals"))
    result = by_block(every).applyInPandas(score, f"id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    result = scratch.write(result, "scores")
    scratch.drop("blocks", "followers")
    return result
