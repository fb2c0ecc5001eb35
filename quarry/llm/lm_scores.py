"""Log probabilities of whole documents under a language model learned from the corpus.

The model predicts each word in two ways and mixes them evenly: by its subwords
after the text before it (``attention_lm``), and by its share in all words of the
training documents. Both parts learn from every training document: learners in
all tasks move the same weights, and the mean of their moves is where the next
round starts. Word counts are joined back by blocks of documents: a block sends each of its distinct words once, and gets its
count back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import attention_lm
from quarry.llm.labels import sampled_texts
from quarry.llm.word_ids import CompactWordIds
from quarry.llm.words import Words, code_words, column_of, steps, sums
from quarry.session import checkpointed

#: Bytes of text in one block of documents, about.
BLOCK_BYTES = 8 << 20
#: Words whose subwords are scored at once.
PART_WORDS = 1 << 18
START_ID, END_ID = 1, 2
#: Rounds of training; each document teaches in one of them.
ROUNDS = 2
#: Windows of one training step, and its size.
BATCH, RATE = 256, 7e-3
#: Parts in which weights travel, and tasks whose weights are averaged at once.
SLICES, TEAM = 16, 64


def subwords(model_file: str) -> CompactWordIds:
    """Ids of single words by a sentencepiece model file."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return CompactWordIds(lambda words: pieces.encode(words, num_threads=1))


def sequences(words: Words, ends: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and bounds: each text's ids after a start id, and before an end id."""
    bounds = ends[words.bounds]
    return (np.insert(ids, bounds[:-1], START_ID), np.insert(ids, bounds[1:], END_ID),
            bounds + np.arange(len(bounds)))


def first_learner(texts: list[str], model_file: str) -> attention_lm.Learner:
    """The attention part after a few whole texts; without any, after the empty one."""
    import sentencepiece

    words = code_words(pa.array(texts or [""], pa.string()))
    inputs, targets, bounds = sequences(words, *subwords(model_file).learn(words.vocabulary)(words.codes))
    size = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()
    return attention_lm.warm_up(inputs, targets, bounds, size)


def fit_attention(rows: DataFrame, first: attention_lm.Learner, model_file: str) -> attention_lm.AttentionModel:
    """Train the attention part on the whole text of all ``rows`` (id, text), from the weights of a first learner."""
    weights, counts, known = first.weights, first.counts, 0
    for k in range(ROUNDS):
        part = rows.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == k).select("text")
        moves = part.mapInArrow(_learn(weights, attention_lm.shares(counts), model_file), "team long, slice long, move binary, met binary")
        for keys in (["team", "slice"], ["slice"]):
            moves = moves.groupBy(*keys).applyInArrow(_average, moves.schema)
        found = sorted(moves.collect(), key=lambda r: r["slice"])  # one copy of the weights
        if found:
            move, met = (np.concatenate(x) for x in zip(*(_read_move(r["move"], r["met"]) for r in found)))
            weights, known = attention_lm.moved(weights, move), known + met[:len(counts)]
            counts = known
    return attention_lm.finished(weights, counts)


def _learn(weights: dict, share: np.ndarray, model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = attention_lm.Learner(weights, share)
        for batch in steps(batches, "text"):
            words = code_words(column_of(batch, "text"))
            ids = subwords_once(model_file).learn(words.vocabulary)
            learner.read(*sequences(words, *ids(words.codes)), BATCH, RATE)
        if learner.step:
            move = attention_lm.packed(learner.weights) - attention_lm.packed(weights)
            met = np.concatenate([learner.counts, np.full((len(move) - len(share), 2), learner.counts[:, 1].sum())])
            yield from _moves(TaskContext.get().partitionId() // TEAM, range(SLICES), np.array_split(move, SLICES),
                              np.array_split(met, SLICES)).to_batches()

    return run


def _average(table: pa.Table) -> pa.Table:
    moves, met = zip(*map(_read_move, table["move"].to_pylist(), table["met"].to_pylist()))
    move, total = attention_lm.mean_move(moves, met)
    return _moves(table["team"][0].as_py(), [table["slice"][0].as_py()], [move], [total])


def _moves(team: int, slices, moves: list[np.ndarray], met: list[np.ndarray]) -> pa.Table:
    return pa.table({"team": pa.array([team] * len(moves), pa.int64()), "slice": pa.array(slices, pa.int64()),
                     "move": [m.astype(np.float16).tobytes() for m in moves], "met": [m.tobytes() for m in met]})


def _read_move(move: bytes, met: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(met, np.float64).reshape(-1, 2)
    return np.frombuffer(move, np.float16).reshape(len(counts), -1).astype(np.float32), counts


def word_marks(vocabulary: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words, and the order and limits of their buckets."""
    digest = xxhash.xxh3_64_intdigest
    marks = np.fromiter(map(digest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64, len(vocabulary))
    bucket = (marks % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(marks)
    order = order[np.argsort(bucket[order], kind="stable")]
    return marks, order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def score_documents(docs: DataFrame, held_out: Column, model_file: str, sample_rows: int = 600, sample_bytes: int = 1 << 14,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; an end follows the last word and counts as one. ``base_score``
    is the log10 probability by smoothed word counts alone, ``score`` that of
    the whole model. Rows with ``held_out`` true teach the model nothing, all
    others teach both of its parts. The attention part starts from weights fitted
    to at most ``sample_rows`` of them of at most ``sample_bytes`` bytes. Null and empty texts are the end alone. Words are
    told apart by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = blocks = size // BLOCK_BYTES + 1
    teaching = rows.where("NOT held_out")
    model = fit_attention(teaching, first_learner(sampled_texts(teaching, sample_rows, sample_bytes, "id"), model_file), model_file)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "held_out"), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        words, known = code_words(_texts(table)), ~table["held_out"].to_numpy()
        counts = np.bincount(words.codes[np.repeat(known, words.counts)], minlength=len(words.vocabulary))
        marks, order, cuts = word_marks(words.vocabulary, buckets)
        block, ends = table["block"][0].as_py(), int(known.sum())
        full = [b for b in range(buckets) if cuts[b] < cuts[b + 1] or b == 0]
        return pa.table({"block": pa.array([block] * len(full), pa.int64()), "bucket": pa.array(full, pa.int64()),
                         "ends": pa.array([ends if b == 0 else 0 for b in full], pa.int64()),
                         "marks": [marks[order[cuts[b]:cuts[b + 1]]].tobytes() for b in full],
                         "counts": [_packed(counts[order[cuts[b]:cuts[b + 1]]]) for b in full]})

    def answer(table: pa.Table) -> pa.Table:
        marks = [np.frombuffer(m, np.uint64) for m in table["marks"].to_pylist()]
        every, at = np.unique(np.concatenate(marks), return_inverse=True)
        counts = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()])
        total = np.zeros(len(every), np.int64)
        np.add.at(total, at, counts)
        cuts = np.concatenate([[0], np.cumsum([len(m) for m in marks])])
        n = len(table)
        first = np.arange(n) == 0
        ends = sum(table["ends"].to_pylist())
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "tokens": pa.array(first * (int(total.sum()) + ends)), "distinct": pa.array(first * int((total > 0).sum())),
                         "ends": pa.array(first * ends), "counts": [_packed(total[at[a:b]]) for a, b in zip(cuts, cuts[1:])]})

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, bucket long, ends long, marks binary, counts binary")
    answers = checkpointed(asked.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, tokens long, distinct long, ends long, counts binary"))
    tokens, distinct, ends = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct"), F.sum("ends")).first())
    spread = np.log10(tokens + 0.5 * (distinct + (ends > 0) + 1))
    ended = np.log10(ends + 0.5) - spread

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        words = code_words(_texts(table))
        _, order, _ = word_marks(words.vocabulary, buckets)
        found = sorted(zip(counts["bucket"].to_pylist(), counts["counts"].to_pylist()))
        known = np.zeros(len(words.vocabulary), np.int64)
        known[order] = np.concatenate([_unpacked(c) for _, c in found])
        plain = np.log10(known + 0.5) - spread
        ids = subwords_once(model_file).learn(words.vocabulary)
        mixed, cuts = [], [0, *(np.flatnonzero(np.diff(words.bounds[1:] // PART_WORDS)) + 1).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            part = Words(words.bounds[a:b + 1] - words.bounds[a], words.codes[words.bounds[a]:words.bounds[b]], words.vocabulary)
            mixed.append(_mixed(model, part, ids, plain[part.codes], ended))
        return pa.table({"id": table["id"], "held_out": table["held_out"], "n_tokens": words.counts + 1,
                         "n_known": sums((known > 0)[words.codes], words.bounds).astype(np.int64) + int(ends > 0),
                         "base_score": sums(plain[words.codes], words.bounds) + ended, "score": np.concatenate(mixed)})

    kind = rows.schema["id"].dataType.simpleString()
    scored = (dealt.groupBy("block").cogroup(answers.select("block", "bucket", "counts").groupBy("block"))
              .applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


_SUBWORDS: dict[str, CompactWordIds] = {}


def subwords_once(model_file: str) -> CompactWordIds:
    """The subwords of this worker process, which remembers words from one block to the next."""
    if model_file not in _SUBWORDS:
        _SUBWORDS[model_file] = subwords(model_file)
    return _SUBWORDS[model_file]


def _mixed(model: attention_lm.AttentionModel, words: Words, ids, plain: np.ndarray, ended: float) -> np.ndarray:
    """The log10 probability of each text, mixed word by word."""
    ends, found = ids(words.codes)
    inputs, targets, bounds = sequences(words, ends, found)
    log = attention_lm.log_probabilities(model, inputs, targets, bounds) / np.log(10)
    last = bounds[1:] - 1
    by_word = sums(np.delete(log, last), ends)
    mix = lambda a, b: np.logaddexp(a * np.log(10), b * np.log(10)) / np.log(10) - np.log10(2)
    return sums(mix(by_word, plain), words.bounds) + mix(log[last], ended)


def _texts(table: pa.Table) -> pa.Array:
    return column_of(table.select(["text"]).combine_chunks().to_batches()[0], "text")


def _packed(counts: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(counts.astype(np.int64).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64)
