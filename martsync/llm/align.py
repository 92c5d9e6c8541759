"""Align the tokens that two tokenizers make of the same text.

Both cut the same bytes. In each batch of documents the start of every token finds the
other side's token that covers it, in both directions; together these are all overlaps.
Where two overlapping tokens end at the same byte, a group ends: the smallest stretches
that both sides hold as whole tokens. How many documents link two ids then tells which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from martsync.llm.bpe import byte_letters
from martsync.llm.common import saved

#: Documents are aligned together until they hold this many characters. A longer one goes by itself.
CHARS_AT_ONCE = 500_000
#: Chunks of text are remembered with their tokens until they hold this many characters.
CHARS_KEPT = 4_000_000
#: A link is common if it is at least one in so many of the links of all documents. So there are never more common links than this.
MOST_COMMON = 1_000_000
BLANK = "▁"
#: A single space before a word. No token of either side reaches across its start.
BEFORE_WORD = re.compile(r"(?<! ) (?=\S)")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


class Side:
    """One tokenizer: the ids of texts, and the bytes that each id stands for."""

    def __init__(self, pieces: list[bytes], ends: str) -> None:
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        #: Each id as text, followed by a comma and, from ``len(pieces)`` on, by what ends its side of a group.
        self.listed = [f"{i}{end}" for end in ("," + ends) for i in range(len(pieces))]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The tokens of each text with a space before it."""
        raise NotImplementedError

    def text(self, ids: list[int]) -> bytes:
        """The bytes that some tokens stand for."""
        return b"".join(map(self.pieces.__getitem__, ids))


class ByteSide(Side):
    """A byte-level tokenizer, read from its JSON file."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        with open(path, encoding="utf-8") as file:
            names = json.load(file)["model"]["vocab"]
        pieces = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            pieces[i] = bytes(byte_of[x] for x in name) if all(x in byte_of for x in name) else name.encode()
        super().__init__(pieces, "|")

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceSide(Side):
    """A sentence-piece model. It puts the space before each text itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        if any(BLANK in name.lstrip(BLANK) for name in names):
            raise ValueError(f"{path}: a piece reaches across words")
        super().__init__([bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace(BLANK, " ").encode() for i, n in enumerate(names)], ";")

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Chunks(dict[str, int]):
    """Numbers chunks of text in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.fresh.append(chunk)
        self[chunk] = number = len(self)
        return number


@dataclass
class Remembered:
    """One side's tokens of all numbered chunks in a row, and where each chunk's start."""

    ids: np.ndarray
    starts: np.ndarray

    def of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some chunks in a row, and how many each has."""
        counts = self.starts[chunks + 1] - self.starts[chunks]
        before = self.starts[chunks] - counts.cumsum() + counts
        return self.ids[np.repeat(before, counts) + np.arange(counts.sum())], counts


class Pair:
    """Both sides, with the tokens of chunks met before. A chunk is a space and what follows up to the next word."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.sides = (ByteSide(byte_path), PieceSide(piece_path))
        self.forget()

    def forget(self) -> None:
        self.numbers = Chunks()
        self.known = [Remembered(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in self.sides]
        #: Whether a side doesn't give a chunk back byte for byte.
        self.unlike = np.zeros(0, bool)
        self.held = 0

    def chunks(self, text: str) -> list[str]:
        """The chunks of a text with a space before it, each without its first space."""
        first, *rest = BEFORE_WORD.split(" " + text)
        return [first[1:], *rest] if first else rest

    def learn(self, chunks: list[str]) -> None:
        """Encode newly numbered chunks on both sides.

        They are put together to one text, which is faster than one by one, if it falls
        into the same chunks again and both sides give it back.
        """
        self.held += sum(map(len, chunks))
        unlike = np.zeros(len(chunks), bool)
        text = " ".join(chunks)
        together = self.chunks(text) == chunks
        for side, known in zip(self.sides, self.known):
            ids = side.ids([text])[0] if together else []
            if together and side.text(ids) == b" " + text.encode():
                flat = np.array(ids, np.int32)
                stops = np.searchsorted(side.lengths[flat].cumsum(), np.cumsum([len(c.encode()) + 1 for c in chunks])) + 1
            else:
                alone = side.ids(chunks)
                unlike |= [side.text(i) != b" " + c.encode() for i, c in zip(alone, chunks)]
                flat, stops = np.fromiter(chain.from_iterable(alone), np.int32), np.cumsum([len(i) for i in alone])
            known.starts = np.r_[known.starts, len(known.ids) + stops].astype(np.int64)
            known.ids = np.r_[known.ids, flat]
        self.unlike = np.r_[self.unlike, unlike]

    def tokens(self, texts: list[str]) -> list[pd.DataFrame]:
        """All tokens of each side in a row: document, id, first byte and the byte after the last."""
        if self.held > CHARS_KEPT:
            self.forget()
        cut = [self.chunks(t) if t else [] for t in texts]
        doc = np.repeat(np.arange(len(cut)), list(map(len, cut)))
        chunks = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, len(doc))
        fresh, self.numbers.fresh = self.numbers.fresh, []
        if fresh:
            self.learn(fresh)
        spoilt = self.unlike[chunks]
        if spoilt.any():
            whole = ~np.isin(doc, doc[spoilt])
            doc, chunks = doc[whole], chunks[whole]
        out = []
        for side, known in zip(self.sides, self.known):
            ids, counts = known.of(chunks)
            lengths = side.lengths[ids]
            end = lengths.cumsum()
            out.append(pd.DataFrame({"doc": np.repeat(doc, counts), "id": ids, "start": end - lengths, "end": end}))
        return out


@lru_cache(maxsize=2)
def pair_of(byte_path: str, piece_path: str) -> Pair:
    """Both tokenizers, read once in each process."""
    return Pair(byte_path, piece_path)


def shared_ends(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """The bytes at which a token of both sides ends, in order.

    Both sides count the same bytes through all documents, so a token only meets tokens of its own document.
    """
    a, b = a[["start", "end"]], b[["start", "end"]]
    ends = np.zeros(int(a["end"].max()) + 1 if len(a) else 0, bool)
    for one, other in ((a, b), (b, a)):
        overlaps = pd.merge_asof(one, other, on="start")
        ends[overlaps["end_x"][overlaps["end_x"] == overlaps["end_y"]]] = True
    return np.flatnonzero(ends)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else values
    return values[first], np.diff(np.r_[first, len(values)])


def links_of(docs: np.ndarray, groups: list[np.ndarray], ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each pair of ids shares a group in a document: document, pair and times.

    Repeats of an id within a group are counted before the pairs are formed, so that a
    long group of few ids, as a line of dashes may be, stays small.
    """
    (keys_a, times_a), (keys_b, times_b) = (counted((g.astype(np.int64) << 32) + i) for g, i in zip(groups, ids))
    per_group = np.bincount(keys_b >> 32, minlength=len(docs))
    partners = per_group[keys_a >> 32]
    left = np.repeat(np.arange(len(keys_a)), partners)
    group = keys_a[left] >> 32
    right = (np.cumsum(per_group) - per_group)[group] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    pair, doc = ((keys_a[left] & 0xFFFFFFFF) << 32) + (keys_b[right] & 0xFFFFFFFF), docs[group]
    order = np.lexsort((pair, doc))
    pair, doc, times = pair[order], doc[order], (times_a[left] * times_b[right])[order]
    first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])]) if len(pair) else pair
    return doc[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def listing(sides: tuple[Side, Side], groups: list[np.ndarray], ids: list[np.ndarray], sizes: list[np.ndarray]) -> list[str]:
    """Every token as text in the order of groups, side a first, with the mark that follows it."""
    past_a, past_b = (np.cumsum(s) for s in sizes)
    spots = (np.arange(len(ids[0])) + (past_b - sizes[1])[groups[0]], np.arange(len(ids[1])) + past_a[groups[1]])
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, spot, i, group, past in zip(sides, spots, ids, groups, (past_a, past_b)):
        last = np.arange(len(i)) == past[group] - 1
        out[spot] = list(map(side.listed.__getitem__, (i + last * len(side.pieces)).tolist()))
    return out.tolist()


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, counts.cumsum()].astype(np.int32)), values)


def aligned(pair: Pair, texts: list[str]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    both = pair.tokens(texts)
    ends = shared_ends(*both)
    groups, ids = [np.searchsorted(ends, t["end"]) for t in both], [t["id"].to_numpy() for t in both]
    sizes = [np.bincount(g, minlength=len(ends)) for g in groups]
    docs = both[0]["doc"].to_numpy()[np.cumsum(sizes[0]) - 1]
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, docs, sizes[0] * sizes[1])
    counts = [np.bincount(t["doc"], minlength=len(texts)) for t in both]
    marked, stops = listing(pair.sides, groups, ids, sizes), (counts[0] + counts[1]).cumsum().tolist()
    listed = ["".join(marked[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]
    doc, link, times = links_of(docs, groups, ids)
    per_doc = np.bincount(doc, minlength=len(texts))
    return [*map(pa.array, (*counts, np.bincount(docs, minlength=len(texts)), n_links, listed)), lists(per_doc, pa.array(link)), lists(per_doc, pa.array(times.astype(np.int32)))]


def slices(texts: list[str]) -> Iterator[slice]:
    """Runs of texts that are short enough to be aligned together."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        if held and held + len(text) > CHARS_AT_ONCE:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Both tokenizers' tokens of every document, in groups that cover the same bytes.

    ``byte_path`` names a byte-level tokenizer's JSON file (side a), ``piece_path`` a
    sentence-piece model (side b), on every machine. Both see the text after one space;
    special tokens in it are plain text. Returns a row per row of ``docs``: doc_id;
    n_a, n_b, n_groups and n_links, the number of tokens, of groups and of pairs of
    tokens in one group; groups, which lists the ids as in ``1,2|3;4|5,6``; links, each
    pair of ids that shares a group, as a * 2^32 + b; and times, how often each does.

    A null or empty text has no tokens. Neither has one that a side doesn't give back
    byte for byte, as a model may do with characters it uses for itself.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(byte_path, piece_path)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], *aligned(pair, texts[part])], schema.fieldNames())

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED).fields])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, schema)


def weigh_links(spark: SparkSession, aligned_docs: DataFrame, most_common: int = MOST_COMMON) -> DataFrame:
    """Judge each document's links by how many documents have them.

    Takes what ``align_tokens`` returns, with any columns besides links and times, and
    puts in place of these n_best, the number of links to a most frequent partner of
    their id on side a, and count_sum, the documents of all links added up. Rows that
    repeat count as separate documents. Without links both are 0.

    A few links make up most of every text. These common ones, at most ``most_common``
    however many documents there are, are broadcast and added up where the documents
    lie. So only rare links are shuffled.
    """
    rows = saved(spark, aligned_docs.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    partners = Window.partitionBy(F.shiftright("link", 32))
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    counts = saved(spark, counts.withColumn("best", F.col("docs") == F.max("docs").over(partners)), "links")
    least = (counts.agg(F.sum("docs")).first()[0] or 0) / most_common
    common, rare = F.broadcast(counts.where(F.col("docs") >= least)), counts.where(F.col("docs") < least)

    links = rows.select("_row", F.inline(F.arrays_zip(F.col("links").alias("link"), "times")))
    known = links.join(common, "link").unionByName(links.join(common, "link", "left_anti").join(rare, "link"))
    sums = known.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    judged = rows.drop("links", "times").join(sums, "_row", "left").drop("_row")
    return judged.fillna(0, ["n_best", "count_sum"])
