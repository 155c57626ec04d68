"""Sampled SentencePiece segmentations without replacement, and decoding.

The pieces that fit a text form a lattice, and the product of the pieces' weights is a distribution
over its paths. Adding Gumbel noise to every path's log-probability and taking the k largest draws k
distinct paths. The search never lists the paths: the largest value below a node can be drawn at
once, so the best path is followed from the start, each place where it could have turned off joins
the frontier with its own largest value, and the next path continues from the best of these.

Words are separate in the lattice, so it is built once for each distinct word of a batch. All noise
is a function of the row's key, the path's number and the place in the text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.word_arrays import HashTable, hash_runs, list_array, mix, powers, quoted, with_text_columns

#: Bytes of text whose lattices are in memory at once; they take over a hundred times as much.
STEP_BYTES = 512 << 10
_SPACE = 0x2581
_SEGMENTATION = T.StructType([
    T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("log_probability", T.DoubleType()), T.StructField("inclusion", T.DoubleType()),
])
FIELDS = T.StructType([T.StructField("segmentations", T.ArrayType(_SEGMENTATION)), T.StructField("decodes_to_text", T.BooleanType())])


class Pieces:
    """A model's pieces by their text, with weights that fall with their rank."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte = np.zeros(256, np.int64)
        texts, ids = [], []
        for i in range(library.vocab_size()):
            if library.is_byte(i):
                self.byte[int(library.id_to_piece(i)[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                # The lowest scores mark runs of spaces that no merge makes.
                if library.get_score(i) > -1e8 or len(library.id_to_piece(i)) == 1:
                    texts.append(library.id_to_piece(i))
                    ids.append(i)
        # Merge order is close to frequency order, so a piece of rank r weighs about 1 / r (Zipf's law).
        score = np.array([library.get_score(i) for i in range(library.vocab_size())])
        self.log_weight = -np.log(np.clip(-score, 0, len(score)) + 10)
        self.byte_weight = -np.log(2.0 * len(score))
        self.log_weight[self.byte] = self.byte_weight
        self.longest = max(map(len, texts))
        self.power = powers(self.longest)
        known: dict[int, int] = {}
        joined = set()
        for text, i in zip(texts, ids):
            codes = np.array([ord(c) for c in text], np.uint64) + np.uint64(1)
            keys = (mix(np.cumsum(codes * self.power[: len(codes)], dtype=np.uint64)) >> np.uint64(1)).tolist()
            for key in keys[:-1]:
                known.setdefault(key, -1)
            known[keys[-1]] = i
            if len(text) > 1:
                joined.update(map(ord, text))
        self.table = HashTable(np.array(list(known), np.int64), np.array(list(known.values())), -2)
        self.joins = np.zeros(0x110000, bool)
        self.joins[list(joined)] = True


class Lattice:
    """Pieces that can begin at each character of some words, with their chances there."""

    def __init__(self, pieces: Pieces, codes: np.ndarray, offsets: np.ndarray):
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
        at, key = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        count, found = np.zeros(len(codes), np.int64), []
        for size in range(1, pieces.longest + 1):
            key = key + (codes[at + size - 1].astype(np.uint64) + np.uint64(1)) * pieces.power[size - 1]
            ids = pieces.table.get((mix(key) >> np.uint64(1)).view(np.int64))
            if size == 1:
                # A character that is no piece is spelled in bytes; -1 stands for several.
                spelled = np.flatnonzero(ids < 0)
                more = (ids > -2) & (left > 1)
                ids[spelled] = np.where(codes[spelled] < 0x80, pieces.byte[codes[spelled] & 0x7F], -1)
                found.append((at, count.copy(), ids, size))
                count += 1
            else:
                piece = ids >= 0
                start = at[piece]
                found.append((start, count[start], ids[piece], size))
                count[start] += 1
                more = (ids > -2) & (left[at] > size)
            at, key = at[more], key[more]
        # Pieces lie in order of the characters left to the end of their word, then of their place.
        by_left = np.argsort(_short(left), kind="stable")
        ends = np.cumsum(count[by_left])
        self.after = np.empty(len(codes), np.int64)
        self.after[by_left] = ends
        self.first = self.after - count
        self.codes, n = codes, int(count.sum())
        self.start, self.end, self.piece = (np.empty(n, np.int64) for _ in range(3))
        self.last = np.empty(n, bool)
        for at, place, ids, size in found:
            place = place + self.first[at]
            self.start[place], self.end[place], self.piece[place], self.last[place] = at, at + size, ids, left[at] == size
        total = pieces.log_weight[self.piece]
        several = np.flatnonzero(self.piece < 0)
        code = codes[self.start[several]]
        total[several] = pieces.byte_weight * (2 + (code > 0x7FF) + (code > 0xFFFF))
        # From the ends of the words backwards: the total weight of all ways on from a character.
        ahead = np.zeros(len(codes) + 1)
        cuts = np.searchsorted(left[by_left], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(cuts, cuts[1:]):
            nodes = by_left[a:b]
            begin = self.first[nodes]
            own = slice(begin[0], ends[b - 1])
            total[own] += np.where(self.last[own], 0, ahead[self.end[own]])
            begin = begin - begin[0]
            most = np.maximum.reduceat(total[own], begin)
            total[own] -= np.repeat(most, count[nodes])
            rest = np.log(np.add.reduceat(np.exp(total[own]), begin))
            total[own] -= np.repeat(rest, count[nodes])
            ahead[nodes] = most + rest
        # Multiples of a power of two add up without rounding, so sums don't depend on the batch.
        self.log_chance = _rounded(np.minimum(total, 0))
        self.chance = _rounded(np.exp(self.log_chance))
        running = np.cumsum(self.chance) - self.chance
        self.before = running - running[self.first[self.start]]

    def walk(self, node: np.ndarray, seed: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces from each node to the end of its word; returns them in order with their walk's number."""
        steps, live = [], np.arange(len(node))
        count = np.zeros(len(node), np.int64)
        while len(live):
            draw = uniform(seed + (base + node).astype(np.uint64))
            # From the longest piece down, as long ones are likelier; `before` is what shorter ones take.
            edge = self.after[node] - 1
            on = np.flatnonzero(draw <= self.before[edge])
            while len(on):
                edge[on] -= 1
                on = on[draw[on] <= self.before[edge[on]]]
            steps.append((live, edge))
            count[live] += 1
            on = np.flatnonzero(~self.last[edge])
            live, node, seed, base = live[on], self.end[edge[on]], seed[on], base[on]
        begin = np.cumsum(count) - count
        edges = np.empty(int(count.sum()), np.int64)
        for i, (live, edge) in enumerate(steps):
            edges[begin[live] + i] = edge
        return edges, np.repeat(np.arange(len(count)), count)


def _short(x: np.ndarray) -> np.ndarray:
    """Small numbers as 16-bit ones, which sort without comparisons."""
    return x.astype(np.uint16) if x.max(initial=0) < 1 << 16 else x


def _rounded(x: np.ndarray) -> np.ndarray:
    return np.round(x * 2**28) / 2**28


def ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from lo to hi - 1 of each pair, and the pair's number."""
    count = hi - lo
    owner = np.repeat(np.arange(len(lo)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + lo[owner], owner


def uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def below(location: np.ndarray, limit: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """A Gumbel variable at `location`, given that it is smaller than `limit`."""
    return location - np.logaddexp(location - limit, np.log(-np.log(draw)))


def draw_segmentations(pieces: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to k distinct segmentations: piece ids, log-probability and inclusion chance."""
    plain = [pieces.library.normalize(t).replace(" ", "▁") for t in texts]
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in plain])])
    if not len(codes):
        return [[(codes, 0.0, 1.0)] for _ in texts]
    # A word begins at a space after another character, and around characters that no longer piece has.
    space, joins = codes == _SPACE, pieces.joins[codes]
    begins = np.ones(len(codes), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | ~joins[1:] | ~joins[:-1]
    begins[bounds[:-1][bounds[:-1] < len(codes)]] = True
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(codes)))
    _, sample, word = np.unique(hash_runs(codes, length), return_index=True, return_inverse=True)
    letters, _ = ranges(start[sample], start[sample] + length[sample])
    offsets = np.concatenate([[0], np.cumsum(length[sample])])
    lattice = Lattice(pieces, codes[letters], offsets)
    node, text_of = offsets[word], np.searchsorted(bounds, start, side="right") - 1
    base = start - node  # from a place in the lattice to one in the batch
    in_text = base - bounds[text_of]
    words_upto = np.searchsorted(text_of, np.arange(len(texts) + 1))

    edge, unit = lattice.walk(node, seeds[text_of], in_text)
    owner = text_of[unit]
    value = -np.log(-np.log(uniform(seeds ^ np.uint64(1 << 62))))
    begin = np.zeros(len(texts), np.int64)
    live = np.arange(len(texts))
    out: list[list] = [[] for _ in texts]
    paths, heads, used = [], {}, {}
    for turn in range(k + 1):
        # Each path is `edge` and `unit` in order of text; what branches off from `begin` on is new.
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        log = lattice.log_chance[edge]
        upto = np.concatenate([[0], np.cumsum(log)])
        for i in live:
            out[i].append((edge[cuts[i] : cuts[i + 1]], upto[cuts[i + 1]] - upto[cuts[i]], value[i]))
        if turn == k:
            break
        place = np.arange(len(edge)) - cuts[owner]
        other = np.log(np.maximum(-np.expm1(log), 1e-300))
        open_ = np.flatnonzero((place >= begin[owner]) & (log < 0))
        salt = np.uint64((2 * turn + 1) << 48)
        draw = uniform(seeds[owner[open_]] + salt + (in_text[unit[open_]] + lattice.start[edge[open_]]).astype(np.uint64))
        ahead = below(upto[open_] - upto[cuts[owner[open_]]] + other[open_], value[owner[open_]], draw)
        value_of = np.full(len(edge), -np.inf)
        value_of[open_] = ahead
        paths.append((edge, unit, cuts, upto, value_of))
        # Continue each text's best branch.
        chosen, draws = [], uniform(seeds[:, None] + np.arange(1, 3, dtype=np.uint64) * np.uint64(1 << 60) + np.uint64(turn))
        for i in live.tolist():
            a, b = cuts[i], cuts[i + 1]
            heads.setdefault(i, []).append((value_of[a:b].max(initial=-np.inf), turn))
            new_value, p = max(heads[i])
            if new_value == -np.inf:
                continue
            edges, _, of, sums, values = paths[p]
            a, b = of[i], of[i + 1]
            at = int(a + values[a:b].argmax())
            lo, hi = lattice.first[lattice.start[edges[at]]], lattice.after[lattice.start[edges[at]]]
            chance = lattice.chance[lo:hi].tolist()
            taken = used.setdefault((p, at), [int(edges[at] - lo)])
            for x in taken:
                chance[x] = 0.0
            left = draws[i, 0] * sum(chance)
            turned = max((x for x, c in enumerate(chance) if c), default=None)
            if turned is None:  # its only other pieces are too unlikely to be told from none
                turned = next(x for x in range(hi - lo) if x not in taken)
            for x, c in enumerate(chance):
                left -= c
                if c and left <= 0:
                    turned = x
                    break
            taken.append(turned)
            chance[turned] = 0.0
            where = sums[at] - sums[a]
            values[at] = below(where + np.log(sum(chance)), new_value, draws[i, 1]) if sum(chance) > 0 else -np.inf
            heads[i][heads[i].index((new_value, p))] = (values[a:b].max(), p)
            chosen.append((i, p, at, lo + turned, new_value))
        if not chosen:
            break
        live, path, at, turned = (np.array(x, np.int64) for x in list(zip(*chosen))[:4])
        value = value.copy()
        value[live] = [c[4] for c in chosen]
        if turn == k - 1:  # only the value of the next path is needed
            for i in live:
                out[i].append((None, 0.0, value[i]))
            break
        parts = []
        for p in np.unique(path):
            of = path == p
            keep, which = ranges(paths[p][2][live[of]], at[of])
            parts.append((paths[p][0][keep], paths[p][1][keep], live[of][which]))
        at_unit = np.array([paths[p][1][a] for p, a in zip(path, at)], np.int64)
        parts.append((turned, at_unit, live))
        inner = np.flatnonzero(~lattice.last[turned])
        later, which = ranges(at_unit + 1, words_upto[live + 1])
        units = np.concatenate([at_unit[inner], later])
        nodes = np.concatenate([lattice.end[turned[inner]], node[later]])
        order = np.argsort(units, kind="stable")
        units, nodes = units[order], nodes[order]
        walked, walk = lattice.walk(nodes, seeds[text_of[units]] + np.uint64((2 * turn + 2) << 48), in_text[units])
        parts.append((walked, units[walk], text_of[units[walk]]))
        begin = np.zeros(len(texts), np.int64)
        begin[live] = at - np.array([paths[p][2][i] for i, p in zip(live, path)]) + 1
        edge, unit, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(_short(owner), kind="stable")
        edge, unit, owner = edge[order], unit[order], owner[order]
    return [_with_inclusion(pieces, lattice, found, k) for found in out]


def _with_inclusion(pieces: Pieces, lattice: Lattice, found: list[tuple], k: int) -> list[tuple[np.ndarray, float, float]]:
    """The chance of each drawn path to exceed the first value that was not drawn."""
    limit = found[k][2] if len(found) > k else -np.inf
    return [(_piece_ids(pieces, lattice, edges), float(log), float(-np.expm1(-np.exp(min(log - limit, 700.0))))) for edges, log, _ in found[:k]]


def _piece_ids(pieces: Pieces, lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    ids = lattice.piece[edges]
    spelled = np.flatnonzero(ids < 0)
    if not len(spelled):
        return ids
    data = [pieces.byte[list(chr(lattice.codes[lattice.start[edges[i]]]).encode())] for i in spelled]
    return np.insert(np.delete(ids, spelled), np.repeat(spelled - np.arange(len(spelled)), [len(d) for d in data]), np.concatenate(data))


def sample_segmentations(docs: DataFrame, model: str, *, key: str = "doc_id", text: str = "text", k: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Add `segmentations`: up to k different ways to write each text in pieces of a SentencePiece model.

    Each has the piece ids, its log-probability, and `inclusion`, the chance that such a draw holds
    it. They are ordered by their noisy log-probability and depend on the row's key alone, not on
    partitions. A text with fewer segmentations has them all; a null or empty text has an empty
    one. `decodes_to_text` tells whether the last one spells the text again, which fails only where
    the model's normalisation changes it. `model` is the path of the model file, read on the driver.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    loaded: list[Pieces] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not loaded:
            loaded.append(Pieces(shared.value))
        seeds = mix(batch.column("_seed").to_numpy().view(np.uint64))
        found = draw_segmentations(loaded[0], [t or "" for t in batch.column(text).to_pylist()], seeds, k)
        flat = [one for row in found for one in row]
        ids = list_array(np.concatenate([[0], np.cumsum([len(x) for x, _, _ in flat])]), np.concatenate([x for x, _, _ in flat]).astype(np.int32))
        rows = pa.StructArray.from_arrays([ids, pa.array([x for _, x, _ in flat], pa.float64()), pa.array([x for _, _, x in flat], pa.float64())], names=_SEGMENTATION.names)
        decoded = loaded[0].library.decode([row[-1][0].tolist() for row in found])
        same = [a == (b or "") for a, b in zip(decoded, batch.column(text).to_pylist())]
        return [list_array(np.concatenate([[0], np.cumsum([len(x) for x in found])]), rows), same]

    seeded = docs.withColumn("_seed", F.xxhash64(F.col(quoted(key))))
    names = [c for c in docs.columns if keep is None or c in keep]
    return with_text_columns(seeded, text, FIELDS, compute, [*names, "_seed"], STEP_BYTES).drop("_seed")


def decode_pieces(rows: DataFrame, model: str, *, pieces: str = "pieces", out: str = "decoded") -> DataFrame:
    """Add the text that lists of piece ids spell; a null list gives null."""
    with open(model, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    loaded: list[sentencepiece.SentencePieceProcessor] = []

    @F.pandas_udf("string")
    def decode(ids):
        if not loaded:
            loaded.append(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        return ids.map(lambda x: None if x is None else loaded[0].decode(x.tolist()))

    return rows.withColumn(out, decode(F.col(quoted(pieces))))


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(spark.read.parquet(f"{sf_dir}/documents.parquet"), model, keep=["doc_id"])
