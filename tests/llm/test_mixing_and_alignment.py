"""Source mixing, hard negatives and token alignment against plain implementations, on rows invented for the tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from martsync.llm import align, mixing, negatives, queries


def apportioned(parts, seats):
    """Sainte-Lague, one seat after the other."""
    won = [0] * len(parts)
    for _ in range(seats):
        best = max(range(len(parts)), key=lambda i: (Fraction(parts[i]) / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


@pytest.mark.parametrize("sizes", [[100], [5, 5, 5, 5], [1, 3, 900, 40, 41, 0], [7919, 13, 13, 2, 650, 650, 1, 88]])
def test_quotas_are_those_of_highest_quotients(spark, sizes):
    rows = [(f"s{n}", n, float(size)) for n, size in enumerate(sizes)]
    aims = spark.createDataFrame(rows, "source string, place int, target double")
    found = {r.place: r.upto for r in mixing.quotas(aims, 5, 3).collect()}
    some = [n for n, size in enumerate(sizes) if size]
    for shard in range(1, 6):
        seats = math.floor(sum(sizes) * shard / 15 + 0.5)
        assert [found[n][shard - 1] for n in some] == apportioned([sizes[n] for n in some], seats)


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, None: 340}
    aims = {r.source: r.target for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    # Of 2100 words, a stops at 20 and c at 100; b and the last, of weights 2 and 5, share the rest up to 680 for the last.
    assert aims == pytest.approx({"a": 20, "c": 100, None: 680, "b": 1300})


@pytest.fixture(scope="module")
def mixed_docs(spark):
    rng = random.Random(3)
    rows = [(n, " ".join(["w"] * rng.choice([1, 5, 60, 900])), rng.choice(["a", "a", "a", "b", "ç", "Z", None]), n) for n in range(400)]
    rows += [(1000, None, "a", 0), (1001, "", "empty", 0), (1002, "x " * 40_000, "b", 0), rows[3], rows[3], (None, "one two", "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix_meets_targets_without_taking_words_too_often(spark, mixed_docs):
    mix = mixing.mix_sources(spark, mixed_docs, shards=6, block_words=16).collect()
    assert Counter(r.doc_id for r in mix) == Counter(r.doc_id for r in mixed_docs.collect())
    assert sorted(map(repr, mix)) == sorted(map(repr, mixing.mix_sources(spark, mixed_docs.repartition(3), shards=6, block_words=16).collect()))
    taken, target, by_shard = defaultdict(int), {}, Counter()
    for row in mix:
        times = np.zeros(row.size, int)
        for piece in row.pieces:
            times[piece.first_word : piece.first_word + piece.words] += 1
            by_shard[piece.shard] += piece.words
        assert row.taken == times.sum() and times.max(initial=0) <= 2
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mix))
    assert all(abs(taken[s] - target[s]) <= 48 for s in target)
    assert set(by_shard) == set(range(6)) and max(by_shard.values()) - min(by_shard.values()) <= 16 * 8


def test_mix_of_nothing_and_of_documents_without_sources(spark, mixed_docs):
    assert mixing.mix_sources(spark, mixed_docs.limit(0)).collect() == []
    mix = mixing.mix_sources(spark, mixed_docs.drop("source").filter("doc_id < 50")).collect()
    assert {r.source for r in mix} == {None} and sum(r.taken for r in mix) == pytest.approx(1.5 * mix[0].source_size, rel=0.02)


def plain_negatives(rows):
    """Every item against every anchor."""
    items = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            item = (label, [math.floor(256 * x) for x in vector])
            items[i] = min(items.get(i, item), item)
    out = set()
    for a, (label, vector) in items.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in items.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(a, p, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_hard_negatives_match_scoring_everything(spark, size):
    rng = random.Random(5)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(x + rng.gauss(0, size / 3), 2) for x in rng.choice(centres)], rng.randrange(3)) for i in range(600)]
    rows += [(i + 1000, v, label) for i, v, label in rows[:50]]
    rows += [rows[7], (20, [0.0] * 6, 0), (2000, None, 1), (2010, [1.0] * 6, None), (2020, [float("nan")] * 6, 1), (2030, [1.0] * 5 + [None], 1), (2040, [float("inf")] * 6, 1), (None, [1.0] * 6, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    want = plain_negatives(rows)
    for tree in (10, 2048):
        found = negatives.hard_negatives(spark, vectors, anchor_every=10, tree_anchors=tree)
        assert {tuple(r) for r in found.collect()} == want
    assert len(want) > 500


def test_no_vectors_have_no_negatives(spark):
    assert negatives.hard_negatives(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_tree_spares_scores_of_far_items():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1000, (2, 8)).round()
    anchors = np.repeat(centres, 20, 0) + rng.integers(-3, 4, (40, 8))
    tree = negatives.spanning_tree(np.arange(40), np.zeros(40), anchors)
    assert (tree.parents[1:] < np.arange(1, 40)).all() and (tree.edges > 100).sum() == 1
    items = np.repeat(centres, 500, 0) + rng.integers(-3, 4, (1000, 8))
    best = (items @ tree.vectors.T).max(0)
    scored = []
    negatives.walk(tree, items, lambda node: (best[node] * 0.99, np.inf), lambda node, near, scores: scored.append((near, scores)))
    assert sum(len(near) for near, _ in scored) < 0.6 * 40 * 1000
    assert [s.max() for _, s in scored] == best.tolist()


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


ODD_TEXTS = [None, "", " ", "a", "a", "naïve café 東京 🙂🙂", "x▁y", "<|endoftext|> <s> </s> <unk>", "\x00\ttab\r\n\n", "-" * 5000, "=" * 999 + "-" * 500, "The cat sat. " * 9000, "é ﬁ Ａ"]


def plain_alignment(texts, paths):
    """Counts and groups of each text, one token at a time."""
    both, docs, counts = align.pair_of(*paths).sides, [], Counter()
    for text in texts:
        a, b = ([i[0] for i in [side.ids([text or ""])]][0] for side in both)
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(s.pieces[i] for i in ids) != whole for s, ids in zip(both, (a, b))):
            a, b = [], []
        groups, now, left, right = [], ([], []), list(a), list(b)
        at = [0, 0]
        while left or right:
            side = 0 if at[0] <= at[1] else 1
            token = (left, right)[side].pop(0)
            now[side].append(token)
            at[side] += len(both[side].pieces[token])
            if at[0] == at[1]:
                groups.append(now)
                now = ([], [])
        links = Counter()
        for x, y in groups:
            for i, n in Counter(x).items():
                for j, m in Counter(y).items():
                    links[i, j] += n * m
        counts.update(links.keys())
        docs.append((len(a), len(b), groups, links))
    top = defaultdict(int)
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)
    out = []
    for n_a, n_b, groups, links in docs:
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(listed.encode()).hexdigest() if n_a else ""
        best = sum(n for pair, n in links.items() if counts[pair] == top[pair[0]])
        out.append((n_a, n_b, len(groups), sum(links.values()), digest, best, sum(n * counts[pair] for pair, n in links.items())))
    return out


def test_alignment_job_matches_walking_over_tokens(spark, paths, tmp_path):
    rng = random.Random(2)
    alphabet = "aabcdeé 東—-=🙂\n  the ing0123."
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(150)]
    docs = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], "doc_id long, text string, n_a int, links string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in queries.document_alignment(spark, str(tmp_path)).collect()}
    assert [found[n] for n in range(len(texts))] == plain_alignment(texts, paths)


def test_alignment_of_no_documents(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align.weigh_links(spark, align.align_tokens(docs, *paths)).collect() == []


@pytest.mark.parametrize("most_common", [1, 40, 10**6])
def test_common_links_are_not_shuffled_with_their_documents(spark, most_common):
    """Row 3 is there twice, row 4 has no links and a null id; a third of all links are the pair (1, 1)."""
    pair = lambda a, b: (a << 32) + b
    rows = [(n, 7, [pair(1, 1), pair(1, 2 + n % 9), pair(2, 100 + n)], [3, 1, 2]) for n in range(60)]
    rows += [rows[3], (None, 0, [], []), (None, 0, [], [])]
    docs = spark.createDataFrame(rows, "doc_id long, n_a long, links array<long>, times array<int>")
    counts = Counter(link for r in rows for link in r[2])
    top = defaultdict(int)
    for link, n in counts.items():
        top[link >> 32] = max(top[link >> 32], n)
    want = Counter((i, n_a, sum(t for x, t in zip(links, times) if counts[x] == top[x >> 32]), sum(t * counts[x] for x, t in zip(links, times))) for i, n_a, links, times in rows)
    found = align.weigh_links(spark, docs, most_common)
    assert found.columns == ["doc_id", "n_a", "n_best", "count_sum"]
    assert Counter(map(tuple, found.collect())) == want


def test_documents_without_new_words_are_aligned(paths):
    pair = align.Pair(*paths)
    first, again = (align.aligned(pair, ["a cat sat", "a cat"]) for _ in range(2))
    assert again == first and first[0].to_pylist() == [3, 2]
    assert align.aligned(align.Pair(*paths), [""])[0].to_pylist() == [0]
