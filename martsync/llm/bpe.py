"""Byte-pair encoding and decoding in batches, with numpy."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

WORDS_AT_ONCE = 20_000
TEXT_WORDS_AT_ONCE = 200_000
WORDS_KEPT = 200_000
ROWS_AT_ONCE = 1000
#: Rounds that take all words together. What a longer word still has to merge is merged on its own.
SHARED_ROUNDS = 48
#: Tells a special token from a chunk that only looks like one once it is lower-cased. No chunk has it.
SPECIAL = "\n"
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    letters, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class WordBpe:
    """A tokenizer with word ends, read from its JSON file.

    Text is put into composed form and lower case and cut into words; a word's
    last letter carries the end mark. Special tokens in a text are recognised. Each
    token must come from one merge only, so that merging every occurrence of a
    word's lowest pair at once gives what merging them one by one does.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**self.vocabulary, **self.special}.items()}
        self.numbers = {i: str(i) for i in self.names}
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0], regex.V0)
        letters = byte_letters()
        self.inner = np.array([self.vocabulary[x] for x in letters], np.int64)
        self.last = np.array([self.vocabulary[x + end] for x in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(self.vocabulary) + 1
        left, right, made = (np.array([self.vocabulary[t] for t in column], np.int64) for column in zip(*((a, b, a + b) for a, b in merges)))
        if len(np.unique(made)) != len(made):
            raise ValueError(f"{path}: a token comes from several merges")
        order = np.argsort(left * self.size + right)
        self.pairs, self.ranks, self.made = (left * self.size + right)[order], order, made[order]
        self.merges = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.made.tolist())))
        self.known: dict[str, bytes] = {}

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's end.

        The symbols of all words lie in one array. Every round looks up the rank of
        each neighbouring pair by binary search and merges, in each word, its lowest.
        Words that are not finished after ``SHARED_ROUNDS`` are long ones; since every round
        passes over all their symbols, they go on in ``merged_alone``.
        """
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self.inner[raw], np.repeat(np.arange(len(words)), lengths)
        ids[np.cumsum(lengths) - 1] = self.last[raw[np.cumsum(lengths) - 1]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(SHARED_ROUNDS):
            if not len(ids):
                break
            key = ids[:-1] * self.size + ids[1:]
            found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where((self.pairs[found] == key) & (word[:-1] == word[1:]), self.ranks[found], NO_RANK)
            rank = np.r_[rank, NO_RANK]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            finished = lowest == NO_RANK
            done.append((word[finished], ids[finished]))
            hit = np.flatnonzero((rank == lowest) & ~finished)
            # Of overlapping pairs, as in "aaa", every second one from the left merges.
            fresh = np.r_[True, np.diff(hit) != 1] if len(hit) else np.zeros(0, bool)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0)) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            ids[hit] = self.made[found[hit]]
            stay = ~finished
            stay[hit + 1] = False
            ids, word = ids[stay], word[stay]
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else word
        for start, stop in zip(starts, [*starts[1:], len(word)]):
            rest = np.array(self.merged_alone(ids[start:stop].tolist()), np.int64)
            done.append((np.full(len(rest), word[start]), rest))
        at, tokens = (np.concatenate(x) for x in zip(*done))
        return tokens[np.argsort(at, kind="stable")].astype(np.int32), np.cumsum(np.bincount(at, minlength=len(words)))

    def merged_alone(self, ids: list[int]) -> list[int]:
        """Token ids of one long word, from its symbols.

        A heap holds its pairs by rank, then place. A merge looks only at the two pairs
        beside it, so the time follows the word's length.
        """
        size, merges, end = self.size, self.merges, len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(merges[key][0], at) for at in range(end - 1) if (key := ids[at] * size + ids[at + 1]) in merges]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right == end:
                continue
            now, made = merges.get(ids[at] * size + ids[right], (None, None))
            if now != rank:
                continue  # one of the two has merged with another symbol since
            ids[at], ids[right], after[at] = made, -1, after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (key := ids[left] * size + ids[after[left]]) in merges:
                    heapq.heappush(heap, (merges[key][0], left))
        return [i for i in ids if i >= 0]

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode the chunks not met before and remember their ids, packed in four bytes each."""
        new = list(dict.fromkeys(c for c in chunks if c not in self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            words = list(map(self.words.findall, some))
            ids, ends = self.merged([w.encode() for found in words for w in found])
            packed = ids.tobytes()
            stops = (4 * np.r_[0, ends][np.cumsum([len(found) for found in words])]).tolist()
            self.known.update((chunk, packed[start:stop]) for chunk, start, stop in zip(some, [0, *stops], stops))

    def split(self, text: str) -> list[str]:
        """Special tokens of a text and the chunks between blanks, in order.

        A chunk may hold several words, never part of one.
        """
        out: list[str] = []
        for part in self.cuts.split(text) if self.cuts else [text]:
            if part in self.special:
                out.append(SPECIAL + part)
            elif part:
                # A final sigma is lower-cased like any other.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += filter(None, plain.replace("\n", " ").split(" "))
        return out

    def encoded(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text.

        Texts are taken together until they hold enough words for a merge round to pay.
        """
        held: list[list[str]] = []
        count = 0
        for text in texts:
            held.append(self.split(text))
            count += len(held[-1])
            if count >= TEXT_WORDS_AT_ONCE:
                yield from self.joined(held)
                held, count = [], 0
        yield from self.joined(held)

    def joined(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """What ``encoded`` gives for each text, from its chunks."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        for name, i in self.special.items():
            self.known[SPECIAL + name] = np.int32(i).tobytes()
        self.learn(chain.from_iterable(texts))
        for chunks in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return next(self.encoded([text])).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces, end marks and special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer of a file, read once in each process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and token_ids.

    ``path`` must name the tokenizer's file on every machine. Whole texts are
    encoded; null, empty and blank ones have no tokens. One row per row of ``docs``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = list(load(path).encoded(rows["text"].to_pylist()))
                counts = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(np.r_[0, counts.cumsum()].astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(counts), lists], ["doc_id", "n_tokens", "token_ids"])

    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", LongType()).add("token_ids", ArrayType(IntegerType()))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Digests of every document's encoding and decoding: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The ids are hashed as decimal numbers with spaces between, the decoded text in
    UTF-8. Otherwise as ``encode_documents``.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(text: pd.Series) -> pd.DataFrame:
        tokenizer = load(path)
        rows = [(len(i), digest(" ".join(map(tokenizer.numbers.__getitem__, i))), digest(tokenizer.decode(i))) for i in map(np.ndarray.tolist, tokenizer.encoded(text))]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("d")).select("doc_id", "d.*")
