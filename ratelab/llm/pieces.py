"""SentencePiece encoding and decoding with shared-prefix Viterbi.

Texts are cut at spaces into words marked with the space before them.  The
distinct words of a task are sorted, which walks their trie depth-first: a
word starts from the best paths of the letters that it shares with the word
before it, so common prefixes are scored once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratelab.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Distinct words whose pieces a task remembers.
REMEMBERED_WORDS = 200_000
# Words with more letters are encoded one by one, in about ten bytes a letter.
LONG_WORD = 5000
BYTE_SCORE = -20.0


@dataclass
class Vocabulary:
    """Pieces as a trie of letters; a node's "" entry is (id, score)."""

    trie: dict
    bytes_from: list[int]
    spelled: list[bytes]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    The scores of a merge model are negative merge ranks.  A piece's
    probability is taken to fall with its rank (Zipf's law), which gives the
    scores that the best path needs.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    trie: dict = {}
    bytes_from, spelled = [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            value = int(piece[1:-1], 16)
            bytes_from[value] = k
            spelled.append(bytes([value]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            spelled.append(b"")
        else:
            spelled.append(piece.replace(MARK, " ").encode())
            node = trie
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = (k, -log(2 + abs(min(model.get_score(k), 0.0))))
    return Vocabulary(trie, bytes_from, spelled)


def encode_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Best pieces of each marked word, as packed 32-bit ids."""
    root, bytes_from = vocabulary.trie, vocabulary.bytes_from
    out: dict[str, bytes] = {}
    previous = ""
    # Per letter position: best score, (where the last piece begins, its ids),
    # and vocabulary nodes that may still grow into a piece.
    scores, back, growing = [0.0], [(0, ())], [[]]
    for word in sorted(words):
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del scores[shared + 1:], back[shared + 1:], growing[shared + 1:]
        for at in range(shared, len(word)):
            letter = word[at]
            best, step, alive = -1e300, None, []
            if letter != MARK or at == 0:
                for begin, node in (*growing[at], (at, root)):
                    node = node.get(letter)
                    if node is not None:
                        alive.append((begin, node))
                        end = node.get("")
                        if end is not None and scores[begin] + end[1] > best:
                            best, step = scores[begin] + end[1], (begin, (end[0],))
            if not alive or alive[-1][0] != at or "" not in alive[-1][1]:
                raw = letter.encode()
                if scores[at] + BYTE_SCORE * len(raw) > best:
                    best, step = scores[at] + BYTE_SCORE * len(raw), (at, tuple(bytes_from[b] for b in raw))
            scores.append(best)
            back.append(step)
            growing.append(alive)
        ids, at = [], len(word)
        while at:
            at, piece = back[at]
            ids.append(piece)
        out[word] = np.array([k for piece in reversed(ids) for k in piece], dtype=np.int32).tobytes()
        previous = word
    return out


def encode_long_word(word: str, vocabulary: Vocabulary) -> bytes:
    """Best pieces of one marked word, as ``encode_words`` gives them.

    Only the scores that a piece still reaches back to are kept, and per letter
    the length and id of the piece that ends there.
    """
    root, bytes_from = vocabulary.trie, vocabulary.bytes_from
    lengths, pieces = array("i"), array("i")
    scores, growing = {0: 0.0}, []
    for at, letter in enumerate(word):
        best, length, piece, alive = -1e300, 0, 0, []
        if letter != MARK or at == 0:
            for begin, node in (*growing, (at, root)):
                node = node.get(letter)
                if node is not None:
                    alive.append((begin, node))
                    end = node.get("")
                    if end is not None and scores[begin] + end[1] > best:
                        best, length, piece = scores[begin] + end[1], at + 1 - begin, end[0]
        if not alive or alive[-1][0] != at or "" not in alive[-1][1]:
            spelled = scores[at] + BYTE_SCORE * len(letter.encode())
            if spelled > best:
                best, length, piece = spelled, 1, -1
        lengths.append(length)
        pieces.append(piece)
        scores[at + 1] = best
        growing = alive
        if at % 1000 == 999:
            first = min((begin for begin, _ in alive), default=at)
            scores = {k: score for k, score in scores.items() if k >= first}
    ids, at = array("i"), len(word)
    while at:
        piece = pieces[at - 1]
        # From the end to the start, so the bytes of a letter come backwards, too.
        ids.extend([piece] if piece >= 0 else [bytes_from[b] for b in reversed(word[at - 1].encode())])
        at -= lengths[at - 1]
    return np.frombuffer(ids, np.int32)[::-1].tobytes()


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that ``ids`` spell, without the mark put before the first word."""
    spelled, parts = vocabulary.spelled, []
    for low in range(0, len(ids), 100_000):
        parts.append(b"".join([spelled[k] for k in ids[low:low + 100_000].tolist()]))
    return b"".join(parts)[1:].decode(errors="replace")


class Encoder:
    """Encodes texts one batch at a time and remembers frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        marked = [[MARK + word for word in text.split(" ")] if text else [] for text in texts]
        new = set().union(*marked).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = set().union(*marked)
        long = {word for word in new if len(word) > LONG_WORD}
        self.known.update(encode_words(list(new - long), self.vocabulary))
        known = self.known | {word: encode_long_word(word, self.vocabulary) for word in long} if long else self.known
        return [b"".join([known[word] for word in words]) for words in marked]


def _slices(texts: list[str], letters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    low = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > letters:
            yield low, k
            low, size = k, 0
        size += len(text)
    if low < len(texts):
        yield low, len(texts)


RESULT_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each text, checked by decoding them.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``, which is
    true if the decoded ids give the text back exactly.  A null text has null
    ids, an empty one has none.  Each input row gives one row; columns besides
    ``doc_id`` and ``text`` are ignored.  The vocabulary is read once by the
    caller and sent to the tasks; its size is fixed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for whole in batches:
            column = whole.column("text").to_pylist()
            for low, high in _slices([x or "" for x in column]):
                texts = column[low:high]
                ids = [np.frombuffer(x, np.int32) for x in encoder.encode([x or "" for x in texts])]
                same = [None if t is None else decode(x, vocabulary.value) == t for x, t in zip(ids, texts)]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds), pa.array(np.concatenate(ids)), mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays(
                    [whole.column("doc_id").slice(low, high - low),
                     pa.array([None if t is None else len(x) for x, t in zip(ids, texts)], pa.int64()),
                     lists, pa.array(same, pa.bool_())],
                    ["doc_id", "n_tokens", "token_ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, RESULT_SCHEMA)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text``, spelled from stored ``token_ids``.

    Gives back what ``encode_documents`` was given.  Null ids give a null text,
    and ids that the model does not have spell nothing.  Each input row gives one
    row; other columns are ignored.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary.value.spelled)
        for batch in batches:
            texts = []
            for row in batch.column("token_ids"):
                ids = row.values.drop_null().to_numpy() if row.is_valid else None
                texts.append(None if ids is None else decode(ids[(ids >= 0) & (ids < size)], vocabulary.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every stored document."""
    return encode_documents(read_table(spark, base_dir, "documents"), default_model_file())
