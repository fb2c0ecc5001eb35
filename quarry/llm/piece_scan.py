"""SentencePiece encoding and decoding, with documents of any length spread over many tasks.

A text is cut into the pieces of a vocabulary whose scores have the largest sum
(the Viterbi path of a unigram vocabulary). Short texts are cut in place. A giant
text becomes chunks that are solved at once:

1. Each chunk yields a transfer matrix. A state says how many characters the piece
   over the chunk's border reaches past it; an entry is the best score from one
   border's state to the next one's.
2. A parallel scan combines the matrices of a text by the max-plus product, which
   is associative, and so finds the state at every border of the best path.
3. Each chunk traces its own part of the path between its two states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.word_ids import CompactWordIds
from quarry.llm.words import column_of, steps
from quarry.session import checkpointed

#: Characters from which a text is cut into chunks, and characters of a chunk.
GIANT, CHUNK = 1 << 15, 1 << 14
#: Bytes of text that a task cuts into Python strings at once; these take many times the memory of the text.
STEP = 1 << 20
#: A place that no piece crosses: around a line break, before spaces, and between a Latin letter and a mark.
FIXED = re.compile(r"(?<=\n)|(?=\n)|(?<=[^ ])(?= )|(?<=[A-Za-zÀ-ɏ])(?=[.,!*%$&#|])")
#: Units of a text, each from one such place to a later one.
UNITS = re.compile(r"\n| *[A-Za-zÀ-ɏ]+(?=[.,!*%$&#|])| *[^ \n]+| +")
#: How far the score of an unknown character lies below the lowest piece.
UNKNOWN = 10.0
SPACE = "▁"


class Pieces:
    """The vocabulary of a sentencepiece model file that neither normalises texts nor merges their spaces.

    A unigram file holds log probabilities, which are used as they are. A BPE
    file (``ranked``) only ranks its pieces; their log probabilities then follow
    from the rank by Zipf's law.
    """

    def __init__(self, model_file: str, ranked: bool = True):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in ids if i not in special}
        if any(0 < m.start() < len(p) for p in self.ids for m in FIXED.finditer(p)) or len(self.bytes) < 256:
            raise ValueError("the vocabulary needs all bytes, and pieces within words")
        if ranked:
            share = 1 / (np.arange(len(self.ids)) + 2.7)
            self.scores = dict(zip(self.ids, np.log(share / share.sum()).tolist()))
        else:
            self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.unknown = min(self.scores.values()) - UNKNOWN
        self.longest = max(map(len, self.ids))
        # beginnings of pieces that are no pieces themselves have no score
        self.table = {p[:n]: None for p in self.ids for n in range(1, len(p))} | self.scores
        text = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = pa.array([text.get(i, b"") for i in ids], pa.binary())
        self.words = CompactWordIds(lambda units: [self._unit(u) for u in units])

    def _steps(self, text: str, start: int, end: int) -> tuple[list[float], list[int]]:
        """For each place, counted from ``start``: its best score from there, and where its last piece starts.

        Of equal paths to a place, the one with the longest last piece counts.
        """
        size = min(end + self.longest - 1, len(text)) - start
        best, back = [0.0] + [-np.inf] * size, [0] * (size + 1)
        table, low = self.table, -np.inf
        for i in range(end - start):
            here = best[i]
            if here == low:
                continue
            for j in range(i + 1, min(i + self.longest, size) + 1):
                score = table.get(text[start + i:start + j], low)
                if score is None or score == low:
                    if j == i + 1:
                        if here + self.unknown > best[j]:
                            best[j], back[j] = here + self.unknown, i
                    if score == low:
                        break
                elif here + score > best[j]:
                    best[j], back[j] = here + score, i
        return best, back

    def leave(self, text: str, start: int, end: int) -> np.ndarray:
        """Best scores from ``start`` to each first place at or after ``end``."""
        if start > end:  # one piece spans the whole way
            return np.where(np.arange(self.longest) == start - end, 0.0, -np.inf)
        found = self._steps(text, start, end)[0][end - start:]
        return np.array(found + [-np.inf] * (self.longest - len(found)))

    def path(self, text: str, start: int, end: int, state: int) -> list[int]:
        """Ids of the best pieces from ``start`` to ``state`` characters past ``end``."""
        if end + state <= start:
            return []
        back = self._steps(text, start, end)[1]
        at, out = end + state - start, []
        while at > 0:
            part = text[start + back[at]:start + at]
            found = self.ids.get(part)
            out += [found] if found is not None else [self.bytes[b] for b in reversed(part.encode())]
            at = back[at]
        return out[::-1]

    def _unit(self, unit: str) -> list[int]:
        return self.path(unit, 0, len(unit), 0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bounds and ids of whole texts; a text starts with a space of its own unless it is empty."""
        units = [UNITS.findall(" " + t) if t else [] for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(u) for u in units])]).astype(np.int64)
        ends, ids = self._of_units([u for us in units for u in us])
        return ends[bounds], ids

    def _of_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = pa.array(units, pa.string()).dictionary_encode()
        return self.words.learn(coded.dictionary)(coded.indices.to_numpy())

    def decode(self, bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of ids: exactly those that were encoded."""
        parts = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.text.take(pa.array(ids)))
        return pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)

    def borders(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and last place from ``start`` to ``end`` that no piece crosses; ``text`` has a character before ``start``."""
        fixed = lambda i: i == len(text) or FIXED.match(text, i)
        first = next((i for i in range(start, end + 1) if fixed(i)), None)
        return None if first is None else (first, next(i for i in range(end, first - 1, -1) if fixed(i)))

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Best scores from each state at ``start`` to each state at ``end``."""
        out = np.full((self.longest, self.longest), -np.inf)
        fixed = self.borders(text, start, end)
        if fixed:  # all paths meet there, and the scores between the two places are the same for each
            tail = self.leave(text, fixed[1], end)
        for state in range(self.longest):
            at = start + state
            if fixed and at <= fixed[0]:
                out[state] = self.leave(text, at, fixed[0])[0] + tail
            elif not fixed and at <= len(text):
                out[state] = self.leave(text, at, end)
        return out

    def trace(self, text: str, start: int, end: int, enter: int, leave: int) -> list[int]:
        """Ids of the best path between two states."""
        return self.traces([(text, start, end, enter, leave)])[0]

    def traces(self, chunks: list[tuple[str, int, int, int, int]]) -> list[list[int]]:
        """Ids of the best path through each (text, start, end, enter, leave) between its two states."""
        fixed = [self.borders(*c[:3]) for c in chunks]
        units = [UNITS.findall(c[0][f[0]:f[1]]) if f else [] for c, f in zip(chunks, fixed)]
        ends, ids = self._of_units([u for us in units for u in us])
        cuts = ends[np.cumsum([0] + [len(us) for us in units])]
        return [self.path(text, start + enter, f[0], 0) + ids[a:b].tolist() + self.path(text, f[1], end, leave) if f
                else self.path(text, start + enter, end, leave)
                for (text, start, end, enter, leave), f, a, b in zip(chunks, fixed, cuts, cuts[1:])]


_PIECES: dict[str, Pieces] = {}


def pieces_once(model_file: str) -> Pieces:
    """The vocabulary of this worker process, which remembers words from one task to the next."""
    if model_file not in _PIECES:
        _PIECES[model_file] = Pieces(model_file)
    return _PIECES[model_file]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of pairs of transfer matrices."""
    out = np.full(a.shape, -np.inf)
    for k in range(a.shape[2]):
        np.maximum(out, a[:, :, k, None] + b[:, k, None, :], out=out)
    return out


def border_states(matrices: np.ndarray) -> np.ndarray:
    """The state of the best path at the start of every chunk, and 0 at the end.

    After round k of the scan, each matrix spans 2 ** k chunks, until all reach the end.
    """
    ahead, span = matrices.copy(), 1
    while span < len(ahead):
        ahead[:-span] = combine(ahead[:-span], ahead[span:])
        span *= 2
    states = [0]
    for k in range(1, len(matrices)):
        states.append(int(np.argmax(matrices[k - 1, states[-1]] + ahead[k, :, 0])))
    return np.array(states + [0])


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", giant: int = GIANT,
                  chunk: int = CHUNK) -> DataFrame:
    """(id, ids, restored) for every row: piece ids, and whether decoding them gives the text back.

    Null and empty texts have no ids. Rows that repeat an id are encoded one by one.
    """
    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_once(model_file)
        for batch in steps(batches, "text", STEP):
            texts = column_of(batch, "text")
            bounds, ids = pieces.encode(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(bounds, ids), pc.equal(pieces.decode(bounds, ids), texts)],
                                             ["id", "ids", "restored"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    done = rows.where(F.length("text") < giant).mapInArrow(short, f"id {kind}, ids array<int>, restored boolean")
    return done.unionByName(_encode_giants(rows.where(F.length("text") >= giant), model_file, chunk)).withColumnRenamed("id", id_col)


def traced_chunks(pieces: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each chunk (row, id, part, size, text, enter, leave) of a text between its two states."""
    for batch in steps(batches, "text", STEP):
        rows, same = batch.to_pylist(), []
        found = pieces.traces([(r["text"], 1, 1 + r["size"], r["enter"], r["leave"]) for r in rows])
        for r, ids in zip(rows, found):
            back = pieces.decode(np.array([0, len(ids) + 1]), np.array([pieces.ids[" "], *ids]))[0].as_py()
            same.append(back == r["text"][1 + r["enter"]:1 + r["size"] + r["leave"]])
        yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], batch["part"], pa.array(found, pa.list_(pa.int32())),
                                          pa.array(same, pa.bool_())], ["row", "id", "part", "ids", "restored"])


def _encode_giants(rows: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """``encode_pieces`` for texts of several chunks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = pieces_once(model_file).longest
        for batch in steps(batches, "text", STEP):
            for row in batch.to_pylist():
                text, starts = "\n " + row["text"], range(1, len(row["text"]) + 2, chunk)
                yield pa.RecordBatch.from_pylist([
                    {"row": row["row"], "id": row["id"], "part": k, "size": min(chunk, len(text) - a),
                     "text": text[a - 1:a + chunk + longest]} for k, a in enumerate(starts)], schema=parts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_once(model_file)
        for batch in steps(batches, "text", STEP):
            found = [pieces.transfer(t, 1, 1 + n).tobytes() for t, n in zip(batch["text"].to_pylist(), batch["size"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["part"], pa.array(found, pa.binary())], ["row", "part", "matrix"])

    def join_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        size = pieces_once(model_file).longest
        states = border_states(np.stack([np.frombuffer(m).reshape(size, size) for m in table["matrix"].to_pylist()]))
        return pa.table({"row": table["row"], "part": table["part"], "enter": states[:-1], "leave": states[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from traced_chunks(pieces_once(model_file), batches)

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    kind = rows.schema["id"].dataType.simpleString()
    layout = f"row long, id {kind}, part long, size long, text string"
    parts = pa.schema([("row", pa.int64()), ("id", _arrow(rows)), ("part", pa.int64()), ("size", pa.int64()), ("text", pa.string())])
    # saved once, as both passes must see the same row numbers; the chunks of a text are dealt over the cluster
    chunks = checkpointed(numbered.mapInArrow(cut, layout).repartition("row", "part"))
    states = (chunks.mapInArrow(measure, "row long, part long, matrix binary")
              .groupBy("row").applyInArrow(join_up, "row long, part long, enter long, leave long"))
    traced = chunks.join(states, ["row", "part"]).mapInArrow(trace, f"row long, id {kind}, part long, ids array<int>, restored boolean")
    whole = traced.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("all"),
                                      F.min("restored").alias("restored"))
    return whole.select("id", F.flatten("all.ids").alias("ids"), "restored")


def _arrow(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)


def _lists(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text) from piece ids; null ids give the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_once(model_file)
        for batch in batches:
            lists = batch["ids"]
            bounds = lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([batch["id"], pieces.decode(bounds - bounds[0], lists.flatten().to_numpy())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
