"""Scores texts by a word language model: deleted interpolation of pairs, words and a uniform share.

How often a word follows another is estimated from pair counts, from word counts and from the number of known words;
the three are mixed with weights that depend on how frequent the first word is. The weights are learned by
expectation-maximisation on documents whose words the counts leave out.

Counts never travel as a whole. Documents are dealt into blocks of bounded size. A block lists its distinct words and
pairs once each, however often they occur; ranges of their hashes are added up over all blocks, and each
block gets the totals back in the order in which it asked.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and about as many bytes of hashes in a range.
BLOCK_BYTES = 4 << 20
#: Stands for the end of a document, and for what precedes its first word.
END = np.uint64(0)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Steps of expectation-maximisation; the weights no longer move in the third digit after about 30.
STEPS = 60


def _hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest())


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(31))) * _MIX + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


class Block:
    """The tokens of a block's documents: words with A-Z in lower case, parted by ASCII white space, then one end each."""

    def __init__(self, docs: pa.Table, pair_bits: int):
        split = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"].combine_chunks()))
        words, lengths = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an edge leaves an empty word
        doc = np.repeat(np.arange(len(docs)), lengths)[filled]
        words = words.filter(pa.array(filled)).dictionary_encode()
        hashes = np.array([_hash(word) for word in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
        codes = np.full(len(words) + len(docs) + 1, END)
        codes[np.arange(len(words)) + doc + 1] = hashes[words.indices.to_numpy()]
        self.sizes = np.bincount(doc, minlength=len(docs)) + 1
        self.context = codes[:-1]
        unused = np.uint64(64 - pair_bits)
        pairs = _pairs(codes[:-1], codes[1:]) >> unused << unused
        #: Distinct words, then distinct pairs, each with the places where they occur.
        self.grams = [np.unique(x, return_inverse=True) for x in (codes[1:], pairs)]


def _pack(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones, and so on: ascending hashes and small counts then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _table(schema: pa.Schema, columns: list) -> pa.Table:
    return pa.Table.from_arrays([x if isinstance(x, pa.ChunkedArray) else pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"{x.name} {names[x.type]}" for x in schema)


_KEY = [("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64())]
_ASKED = pa.schema(_KEY + [(x, pa.binary()) for x in ("grams", "kept", "held")])
_SIZES = [(x, pa.int64()) for x in ("tokens_kept", "tokens_held", "known")]
_ANSWERS = pa.schema(_KEY + [(x, pa.binary()) for x in ("kept", "held")] + _SIZES)
_MODEL = pa.schema(_KEY[:2] + [("tokens", pa.int64()), ("known_words", pa.int64()), ("weights", pa.binary())])
_CELLS = pa.schema([(x, pa.float64()) for x in ("bucket", "pair_scale", "word_scale", "tokens", "pair", "word")] + _SIZES)
_SCORES = pa.schema([(x, pa.int64()) for x in ("id", "n_tokens", "n_known")] + [(x, pa.float64()) for x in ("base_score", "score")] + [("train_tokens", pa.int64())])


def _ask(ranges: int, pair_bits: int):
    """What a block needs to know: its words and pairs by hash range, with how often it has them itself in the
    documents that give counts (``kept``) and in those that set the weights (``held``)."""
    starts = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(docs: pa.Table) -> pa.Table:
        block = Block(docs, pair_bits)
        roles = [np.repeat(docs[role].to_numpy(), block.sizes) for role in ("train", "tune")]
        number, rows = docs["block"][0].as_py(), []
        for n, (grams, at) in enumerate(block.grams, 1):
            counts = [np.bincount(at[role], minlength=len(grams)) for role in roles]
            edges = np.searchsorted(grams, starts)
            for part, own in enumerate(zip(*(np.split(x, edges) for x in (grams, *counts)), strict=True)):
                if len(own[0]):
                    rows.append((n, part, number, *map(_pack, own)))
        return _table(_ASKED, list(zip(*rows, strict=True)))

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """The totals of one range over all blocks, for each block in its own order. One row more, without a block, has
    the range's tokens and known words."""
    grams, kept, held = ([_unpack(x.as_py()) for x in asked[name]] for name in ("grams", "kept", "held"))
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = [np.bincount(at, np.concatenate(x), len(found)).astype(np.int64) for x in (kept, held)]
    edges = np.cumsum([len(x) for x in grams])[:-1]
    rows = [(None, None, None, totals[0].sum(), totals[1].sum(), np.count_nonzero(totals[0] + totals[1]))]
    for block, *own in zip(asked["block"].to_pylist(), *(np.split(total[at], edges) for total in totals), strict=True):
        rows.append((block, *map(_pack, own), None, None, None))
    key = asked["n"][0].as_py(), asked["part"][0].as_py()
    return _table(_ANSWERS, list(zip(*(key + row for row in rows), strict=True)))


class Counts:
    """For each token of a block the totals of its word, of its pair and of the word before it."""

    def __init__(self, block: Block, answers: pa.Table, roles: tuple[str, ...]):
        answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
        totals = []
        for n in (1, 2):
            own = answers.filter(pc.field("n") == n)
            totals.append(sum(np.concatenate([_unpack(x.as_py()) for x in own[role]]) for role in roles).astype(np.int64))
        (words, at_word), (_, at_pair) = block.grams
        self.word, self.pair = totals[0][at_word], totals[1][at_pair]
        # An end comes before each first word, and is as frequent as documents are.
        places = np.searchsorted(words, block.context)
        self.before = np.where(block.context == END, totals[0][0], totals[0][np.minimum(places, len(words) - 1)])

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each token's context, and the share of the contexts that the token follows. Unseen contexts are in bucket 0."""
        return np.frexp(self.before.astype(float))[1], self.pair / np.maximum(self.before, 1)


def estimates(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, tokens: int, known: int) -> np.ndarray:
    """The three estimates of each token, from its pair's share and its word's count. One without a base gives way to the next."""
    uniform = np.full(len(word), 1 / (known + 1))
    word = word / tokens if tokens else uniform
    return np.stack([np.where(bucket > 0, pair, word), word, uniform])


def learn_weights(bucket: np.ndarray, count: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Mixture weights of each context bucket (64 x 3), by expectation-maximisation on groups of tokens: their
    bucket, their number and their three estimates. A bucket starts from the weights of all, which also count as one token."""
    def steps(weights: np.ndarray, place: np.ndarray, prior: np.ndarray) -> np.ndarray:
        for _ in range(STEPS):
            share = weights[place] * estimates
            share *= (count / share.sum(axis=1))[:, None]
            sums = prior + np.stack([np.bincount(place, x, len(weights)) for x in share.T], axis=1)
            weights = sums / sums.sum(axis=1, keepdims=True)
        return weights

    even = np.full((1, 3), 1 / 3)
    overall = steps(even, np.zeros(len(bucket), int), even)
    return steps(np.repeat(overall, 64, axis=0), bucket, overall)


def _tuning_cells(pair_bits: int):
    """Sums over the tokens of a tuning block in cells of like counts: some thousand cells, however many tokens. The
    rows without a block pass on the sizes of the corpus."""
    def cells(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return _table(_CELLS, [[None]] * 6 + [[pc.sum(answers[x]).as_py()] for x, _ in _SIZES])
        counts = Counts(Block(docs, pair_bits), answers, ("kept",))
        bucket, pair = counts.buckets()
        scales = [np.round(np.log2(np.maximum(x, 1e-18)) * 4) for x in (pair, counts.word)]
        cell, at = np.unique(np.stack([bucket, *scales]), axis=1, return_inverse=True)
        sums = [np.bincount(at.ravel(), x) for x in (np.ones(len(pair)), pair, counts.word)]
        return _table(_CELLS, [*cell, *sums] + [[None] * cell.shape[1]] * len(_SIZES))

    return cells


def _learn(cells: pa.Table) -> pa.Table:
    """The model: its sizes, and the mixture weights learned from all tuning cells. It goes to part 0 of the words,
    where every block has the end."""
    kept, held, known = (pc.sum(cells[x]).as_py() or 0 for x, _ in _SIZES)
    cells = cells.filter(pc.field("bucket").is_valid())
    bucket, count, pair, word = (cells[x].to_numpy() for x in ("bucket", "tokens", "pair", "word"))
    weights = learn_weights(bucket.astype(int), count, estimates(bucket, pair / count, word / count, kept, known).T)
    return _table(_MODEL, [[1], [0], [kept + held], [known], [weights.tobytes()]])


def _score(pair_bits: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        model = answers.filter(pc.field("weights").is_valid())
        tokens, known = (model[x][0].as_py() for x in ("tokens", "known_words"))
        weights = np.frombuffer(model["weights"][0].as_py()).reshape(-1, 3)
        block = Block(docs, pair_bits)
        counts = Counts(block, answers, ("kept", "held"))
        bucket, pair = counts.buckets()
        base = np.log10((counts.word + 0.5) / (tokens + 0.5 * (known + 1)))
        mixed = np.log10((weights[bucket].T * estimates(bucket, pair, counts.word, tokens, known)).sum(axis=0))
        first = np.cumsum(block.sizes) - block.sizes
        sums = [np.add.reduceat(x, first) for x in ((counts.word > 0).astype(np.int64), base, mixed)]
        return _table(_SCORES, [docs["id"], block.sizes, *sums, np.full(len(docs), tokens)])

    return score


def score_texts(docs: DataFrame, train: Column, tune: Column, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: row_id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` and ``score``: log10 probabilities of the whole text, by word counts with half a count added and by the model.

    ``train`` and ``tune`` mark the documents to learn from. Those under ``tune`` set the mixture weights while the others
    give the counts; for the scores both count. A null text counts as empty: an end only. A null mark means no. Rows are scored each
    for itself, also with a null or repeated id. With nothing to learn from, all tokens are as likely as an unknown word.

    All is one plan, in which the texts are dealt out to blocks once, both for counting and for scoring.
    """
    yes = lambda mark: F.coalesce(mark, F.lit(False))
    rows = docs.select(
        F.col(row_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        (yes(train) & ~yes(tune)).alias("train"), yes(tune).alias("tune"),
    )
    size = F.octet_length("text") + 1
    blocks, tuning = (1 + (x or 0) // BLOCK_BYTES for x in rows.agg(F.sum(size), F.sum(F.when(F.col("tune"), size))).first())
    place = F.xxhash64("id", "text")
    rows = rows.withColumn("block", F.when(F.col("tune"), -1 - F.pmod(place, F.lit(tuning))).otherwise(F.pmod(place, F.lit(blocks))))

    # So many bits that a pair is taken for another with a chance below 1 in 65,536, whatever the size of the corpus.
    bits = min(64, 16 + (blocks * BLOCK_BYTES).bit_length())

    by_block = rows.groupBy("block")
    answers = by_block.applyInArrow(_ask(blocks, bits), _ddl(_ASKED)).groupBy("n", "part").applyInArrow(_answer, _ddl(_ANSWERS))
    asked_to_tune = answers.where("block < 0 OR block IS NULL AND n = 1").groupBy("block")
    cells = rows.where("block < 0").groupBy("block").cogroup(asked_to_tune).applyInArrow(_tuning_cells(bits), _ddl(_CELLS))
    keys, sums = _CELLS.names[:3], _CELLS.names[3:]
    cells = cells.groupBy(*keys).agg(*(F.sum(x).alias(x) for x in sums)).withColumn("n", F.lit(1))
    model = cells.groupBy("n").applyInArrow(_learn, _ddl(_MODEL))
    answers = answers.where("block IS NOT NULL").join(F.broadcast(model), ["n", "part"], "left")
    scored = by_block.cogroup(answers.groupBy("block")).applyInArrow(_score(bits), _ddl(_SCORES))
    return scored.withColumnRenamed("id", row_id)
