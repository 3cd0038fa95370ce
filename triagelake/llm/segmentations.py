"""Distinct random segmentations of texts into the pieces of a sentencepiece model.

A text's pieces form a lattice, and its segmentations a tree: the first piece,
the second after it, and so on.  Every segmentation's log-probability gets
Gumbel noise; the highest sums are a sample without replacement.  They are found
best first without listing the tree, since the highest sum under a node can be
drawn directly, given that under its parent.  Following the highest all the way
down gives a segmentation and leaves the rest of each node on the way, with its
own highest sum, for later.  The next segmentation starts from the best of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from triagelake.llm.vocabulary import PieceCounts, loaded, read_file

#: Lattice edges that a task's process keeps for words that come again.
KEPT_EDGES = 4_000_000
_STEP, _DRAW = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_HASH = 0x100000001B3


def _word(value: int) -> np.uint64:
    """The last 64 bits of a number."""
    return np.uint64(value % (1 << 64))


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from 64-bit keys, always the same for a key."""
    x = keys
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def _cut_gumbel(place: np.ndarray, most: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel noise at ``place``, given that it is at most ``most``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-most, np.log(-np.log(uniform)) - place)


class Pieces:
    """The lattices of words, joined into one table of edges.

    A node is a place in a word and goes by the number of its first edge.  Its
    edges follow each other, the longest first, each with the node's number, the
    share of the node's edges up to it and the node that it leads to.  A
    merge-based model has an order of pieces but no probabilities; these follow
    from the order by Zipf's law.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.names = {model.id_to_piece(i): i for i in plain}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        # The piece of an ASCII character that has none of its own; other characters take several.
        self._single = np.array([self.bytes.get(code, -1) for code in range(128)] + [-1], np.int32)
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(np.arange(len(plain)) + 10.0)
        scores -= np.logaddexp.reduce(scores)
        self._odd = scores.min() - 10
        # Every beginning of a piece by hash, with the piece that it is, if any.
        starts: dict[int, int] = {}
        for place, name in enumerate(self.names):
            value = 0
            for char in name:
                value = (value * _HASH + ord(char) + 1) % (1 << 64)
                starts.setdefault(value, -1)
            starts[value] = place
        self._hashes = np.array(sorted(starts), np.uint64)
        self._pieces = np.array([starts[h] for h in sorted(starts)])
        self._scores, self._ids = scores, np.array(plain)
        self._longest = max(map(len, self.names))
        self._words: dict[str, int] = {}
        #: Share up to the edge, its piece, its node, the next node or -1, and its log-probability.
        self._table = [np.zeros(0, kind) for kind in (np.float32, np.int32, np.int32, np.int32, np.float32)]
        self._kept: tuple[int, int] | None = None

    def learn(self, split: list[list[str]]) -> None:
        """Add the lattices of unseen pre-tokens; drop those added since the table was full."""
        if len(self._table[0]) > KEPT_EDGES:
            self._kept = self._kept or (len(self._words), len(self._table[0]))
            words, edges = self._kept
            for word in [*self._words][words:]:
                del self._words[word]
            self._table = [column[:edges] for column in self._table]
        unseen = [*set(chain.from_iterable(split)).difference(self._words)]
        for at in range(0, len(unseen), 20_000):
            self._add(unseen[at : at + 20_000])

    def _add(self, words: list[str]) -> None:
        texts = [w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else "▁" + w for w in words]
        # One more node for the end of each word.
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths + 1) - 1
        left = np.repeat(ends, lengths + 1) - np.arange(len(codes))
        weight = np.full((len(codes), self._longest), -np.inf)
        piece = np.zeros((len(codes), self._longest), np.int32)
        active, values, longest = np.flatnonzero(left), np.zeros(len(codes), np.uint64), 1
        for size in range(self._longest):
            active = active[left[active] > size]
            value = values[active] * np.uint64(_HASH) + codes[active + size].astype(np.uint64) + np.uint64(1)
            at = np.minimum(np.searchsorted(self._hashes, value), len(self._hashes) - 1)
            known = self._hashes[at] == value
            active, place = active[known], self._pieces[at[known]]
            if not len(active):
                break
            values[active] = value[known]
            full = place >= 0
            weight[active[full], size], piece[active[full], size] = self._scores[place[full]], self._ids[place[full]]
            longest = size + 1
        odd = np.flatnonzero((left > 0) & (weight[:, 0] == -np.inf))
        weight[odd, 0], piece[odd, 0] = self._odd, self._single[np.minimum(codes[odd], 128)]
        other = odd[piece[odd, 0] < 0]
        piece[other, 0] = -codes[other].astype(np.int64) - 1
        # Sums over all ways from each node to its word's end, from the ends backwards.
        weight, piece, reach = weight[:, :longest], piece[:, :longest], np.arange(1, longest + 1)
        total, order = np.zeros(len(codes) + longest), np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2))
        for a, b in zip(bounds, bounds[1:]):
            nodes = order[a:b]
            ways = weight[nodes] + total[nodes[:, None] + reach]
            top = ways.max(1)
            total[nodes] = top + np.log(np.exp(ways - top[:, None]).sum(1))
            weight[nodes] = ways - total[nodes, None]
        node, back = np.nonzero(weight[:, ::-1] > -np.inf)
        size = longest - back
        log, counts = weight[node, size - 1], np.bincount(node, minlength=len(codes))
        first = np.cumsum(counts) - counts
        share = np.exp(log)
        upto = np.cumsum(share)
        upto -= (upto - share)[np.minimum(first, len(node) - 1)][node]
        upto[np.append(node[1:] != node[:-1], True)] = 2.0  # beyond any draw
        base = len(self._table[0])
        leads = np.where(left[node] == size, -1, first[np.minimum(node + size, len(codes) - 1)] + base)
        new = [upto, piece[node, size - 1], first[node] + base, leads, log]
        self._table = [np.concatenate([old, x.astype(old.dtype)]) for old, x in zip(self._table, new, strict=True)]
        self._words.update(zip(words, (first[ends - lengths] + base).tolist(), strict=True))

    def starts(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))

    def draw(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An edge after the other from each node to its word's end, and where each node's edges begin."""
        upto, _, _, leads, _ = self._table
        steps, counts = [], np.zeros(len(nodes), np.int64)
        active, edge = np.arange(len(nodes)), nodes.copy()
        while len(active):
            uniform = _uniform(keys[active] + _word(_STEP * (len(steps) + 1)))
            later = np.flatnonzero(uniform >= upto[edge])
            while len(later):
                edge[later] += 1
                later = later[uniform[later] >= upto[edge[later]]]
            steps.append((active, edge))
            counts[active] += 1
            edge = leads[edge]
            more = edge >= 0
            active, edge = active[more], edge[more]
        first = np.cumsum(counts) - counts
        found = np.zeros(int(counts.sum()), np.int64)
        for step, (active, edge) in enumerate(steps):
            found[first[active] + step] = edge
        return found, first

    def siblings(self, edge: int) -> np.ndarray:
        """All edges of the node that has this one."""
        nodes = self._table[2]
        return np.arange(int(nodes[edge]), int(np.searchsorted(nodes, nodes[edge], "right")))

    def following(self, edges: np.ndarray) -> np.ndarray:
        """The nodes that edges lead to, -1 at the end of a word."""
        return self._table[3][edges]

    def logs(self, edges: np.ndarray) -> np.ndarray:
        return self._table[4][edges].astype(np.float64)

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids; characters outside the vocabulary as their bytes, where the model has those."""
        found = self._table[1][edges]
        if (found >= 0).all():
            return found
        spell = lambda x: [self.bytes.get(b, self.unknown) for b in chr(-x - 1).encode()] if self.bytes else [self.unknown]
        return np.fromiter(chain.from_iterable([x] if x >= 0 else spell(x) for x in found.tolist()), np.int32)


class _Text:
    """The search over one text's segmentations."""

    def __init__(self, key: int, words: np.ndarray):
        self.key, self.words = key, words
        self.found: list[tuple[np.ndarray, float]] = []
        #: Highest sum, drawn prefix and the edges tried after it, for each node left open.
        self.open: list[tuple[float, np.ndarray, tuple[int, ...]]] = []


def sample(pieces: Pieces, split: list[list[str]], keys: list[int], most: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``most`` distinct segmentations of each split text, with log-probability and log inclusion score.

    The inclusion score is the probability that a segmentation's noisy
    log-probability exceeds the highest one left out.
    """
    pieces.learn(split)
    texts = [_Text(key, pieces.starts(words)) for key, words in zip(keys, split, strict=True)]
    pending = []
    for text in texts:
        top = -math.log(-math.log(_uniform(np.array([text.key], np.uint64))[0]))
        if len(text.words):
            pending.append((text, top, np.zeros(0, np.int64), text.words))
        else:
            text.found.append((np.zeros(0, np.int64), 0.0))
    for turn in range(most):
        if not pending:
            break
        _extend(pieces, pending, turn, most - turn)
        pending = []
        if turn + 1 < most:
            for text in texts:
                if text.open:
                    pending.append(_next(pieces, text, turn))
    results = []
    for text in texts:
        limit = max((x[0] for x in text.open), default=-math.inf)
        rows = []
        for edges, log in text.found:
            far = log - limit
            included = 0.0 if limit == -math.inf else far if far < -30 else math.log(-math.expm1(-math.exp(min(far, 700.0))))
            rows.append((pieces.ids(edges), log, included))
        results.append(rows)
    return results


def _extend(pieces: Pieces, pending: list, turn: int, wanted: int) -> None:
    """Complete each prefix to a segmentation, all texts together, and open what it passes by."""
    sizes = np.array([len(nodes) for _, _, _, nodes in pending])
    nodes = np.concatenate([nodes for _, _, _, nodes in pending])
    seeds = np.array([text.key for text, *_ in pending], np.uint64) + _word(_DRAW * (turn + 1))
    place = np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    edges, first = pieces.draw(nodes, _mixed(np.repeat(seeds, sizes), place))
    bounds = np.append(first, len(edges))[np.concatenate([[0], np.cumsum(sizes)])]
    counts = np.diff(bounds)
    logs = pieces.logs(edges)
    prefix = np.array([pieces.logs(done).sum() for _, _, done, _ in pending])
    upto = np.cumsum(logs)
    before = upto - logs - np.repeat(np.concatenate([[0.0], upto])[bounds[:-1]] - prefix, counts)
    with np.errstate(divide="ignore"):
        passed = before + np.log(-np.expm1(np.minimum(logs, 0.0)))
    tops = np.array([top for _, top, *_ in pending])
    noise = _uniform(_mixed(np.repeat(seeds ^ np.uint64(_STEP), counts), np.arange(len(edges)) - np.repeat(bounds[:-1], counts)))
    sums = np.where(passed > -np.inf, _cut_gumbel(passed, np.repeat(tops, counts), noise), -np.inf)
    some = np.flatnonzero(counts)
    best = []
    for _ in range(wanted):
        if not len(some):
            break
        # One maximum for each text; a text without edges has no part in it.
        highest = np.maximum.reduceat(sums, bounds[:-1][some])
        at = np.flatnonzero(sums == np.repeat(highest, counts[some]))
        owner = np.searchsorted(bounds[:-1][some], at, "right") - 1
        at = at[np.unique(owner, return_index=True)[1]]
        best.append(dict(zip(some.tolist(), zip(at.tolist(), highest.tolist(), strict=True), strict=True)))
        sums[at] = -np.inf
    for i, (text, _, done, _) in enumerate(pending):
        own = edges[bounds[i] : bounds[i + 1]]
        whole = np.concatenate([done, own])
        text.found.append((whole, float(prefix[i] + logs[bounds[i] : bounds[i + 1]].sum())))
        for highest in best:
            at, value = highest.get(i, (0, -math.inf))
            if value > -math.inf:
                place = len(done) + at - int(bounds[i])
                text.open.append((value, whole[:place], (int(whole[place]),)))


def _mixed(seeds: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (seeds ^ (place.astype(np.uint64) * np.uint64(_HASH))) * np.uint64(_DRAW)


def _next(pieces: Pieces, text: _Text, turn: int) -> tuple:
    """Take the best open node of a text and draw one of the edges not tried there."""
    text.open.sort(key=lambda x: x[0])
    top, prefix, tried = text.open.pop()
    edges = pieces.siblings(tried[0])
    edges = edges[~np.isin(edges, tried)]
    shares = np.exp(pieces.logs(edges))
    draws = _uniform(np.array([text.key], np.uint64) + _word(_STEP * (1000 + 2 * turn)) + np.arange(2, dtype=np.uint64))
    chosen = int(min(np.searchsorted(np.cumsum(shares), draws[0] * shares.sum(), "right"), len(edges) - 1))
    left = float(np.delete(shares, chosen).sum())
    if left > 0:
        place = np.array([pieces.logs(prefix).sum() + math.log(left)])
        value = float(_cut_gumbel(place, np.array([top]), draws[1:])[0])
        text.open.append((value, prefix, (*tried, int(edges[chosen]))))
    done = np.append(prefix, edges[chosen])
    # Words that the prefix has ended are behind; one that it is in goes on from its last node.
    nodes = pieces.following(done)
    ended = int((nodes < 0).sum())
    rest = text.words[ended:] if nodes[-1] < 0 else np.append(nodes[-1], text.words[ended + 1 :])
    return text, top, done, rest


def sample_segmentations(documents: DataFrame, model_path: str, most: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``most`` distinct segmentations of each whole text, drawn without replacement.

    Returns ``doc_id, sample, ids, log_prob, log_inclusion``, one row for each.
    A row's noise depends on ``seed`` and its ``doc_id`` alone, so reruns agree and
    rows that repeat a ``doc_id`` and text repeat its samples.  Null and empty
    texts have a single, empty segmentation; so has any text as few as exist.
    """
    content = read_file(model_path)
    if not PieceCounts(content).separable():
        raise ValueError(f"{model_path} has pieces that span words")
    shared, name = documents.sparkSession.sparkContext.broadcast(content), ("pieces", hash(content))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(name, lambda: Pieces(shared.value))
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                split = [PieceCounts.split(text) if text else [] for text in batch["text"].to_pylist()]
                keys = [xxh64_intdigest(str(i), seed) for i in batch["doc_id"].to_pylist()]
                found = sample(pieces, split, keys, most)
                row = np.repeat(np.arange(len(found)), [*map(len, found)])
                ids, logs, included = zip(*chain.from_iterable(found), strict=True)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(np.concatenate([np.arange(1, len(x) + 1) for x in found]), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array(logs, pa.float64()),
                    pa.array(included, pa.float64()),
                ]
                yield pa.record_batch(columns, ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace the column ``ids`` by the ``text`` that the library decodes from it; null ids give null."""
    shared, name = encoded.sparkSession.sparkContext.broadcast(read_file(model_path)), ("decoder", model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = loaded(name, lambda: SentencePieceProcessor(model_proto=shared.value))
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch["ids"].to_pylist()]
            place = batch.schema.get_field_index("ids")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in encoded.schema)
    return encoded.mapInArrow(run, fields)
