"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Words, and pieces of words, whose token ids a task keeps before it starts afresh (about 50 MB each at most).
KNOWN_WORDS = 200_000

PIECES = ("doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Packer:
    """Bounded-space best-fit packing of one partition's documents.

    At most ``open_windows`` sequences are open at a time. A document's full
    windows become sequences of their own; the rest goes to the open sequence
    it fills best. If none has room, the fullest is topped up with the head of
    the document and closed. ``finish`` joins what the open sequences hold
    into full ones and cuts the last remainder into power-of-two lengths,
    which need no padding.
    """

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[list] = []  # [tokens held, [(document row, start, ids), ...]]
        self.pieces: list[tuple] = []

    def _close(self, held: list) -> None:
        offset = 0
        for doc, start, ids in held:
            self.pieces.append((doc, start, ids, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.window:
            self._close([(doc, start, ids[start:start + self.window])])
            start += self.window
        rest = len(ids) - start
        if not rest:
            return
        fits = [w for w in self.open if w[0] + rest <= self.window]
        if fits:
            best = max(fits, key=lambda w: w[0])
        elif len(self.open) < self.most:
            best = [0, []]
            self.open.append(best)
        else:
            fullest = max(self.open, key=lambda w: w[0])
            head = self.window - fullest[0]
            fullest[1].append((doc, start, ids[start:start + head]))
            self._close(fullest[1])
            fullest[0], fullest[1] = 0, []
            start, rest, best = start + head, rest - head, fullest
        best[0] += rest
        best[1].append((doc, start, ids[start:]))
        if best[0] == self.window:
            self._close(best[1])
            self.open.remove(best)

    def finish(self) -> None:
        left = [piece for w in sorted(self.open, key=lambda w: -w[0]) for piece in w[1]]
        self.open = []
        total = sum(len(ids) for _, _, ids in left)
        while total:
            size = self.window if total >= self.window else 1 << (total.bit_length() - 1)
            total -= size
            held = []
            while size:
                doc, start, ids = left.pop(0)
                if len(ids) > size:
                    left.insert(0, (doc, start + size, ids[size:]))
                    ids = ids[:size]
                held.append((doc, start, ids))
                size -= len(ids)
            self._close(held)


class _Known(dict):
    """Results of ``work`` by word, up to a bound; then it starts afresh."""

    def __init__(self, work: Callable[[str], bytes]):
        self.work = work

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        out = self[word] = self.work(word)
        return out


class WordEncoder:
    """Token ids of whole texts from a word-level tokenizer file, each distinct word worked out once.

    The file's pipeline has to be: NFC, white space to spaces, lower case; a
    split pattern that drops white space; byte-level symbols; a subword model.
    Nothing in it reaches across white space, so ids can be kept by word.
    """

    def __init__(self, file_text: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file_text)
        self.model = self.tokenizer.model
        settings = json.loads(file_text)
        steps = settings["pre_tokenizer"].get("pretokenizers", [{}])
        normal = [step["type"] for step in settings["normalizer"].get("normalizers", [])]
        if [step.get("type") for step in steps] != ["Split", "ByteLevel"] or normal != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a word-level tokenizer file")
        # In the file's regular expressions \s means Unicode white space.
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = [token["content"] for token in settings["added_tokens"]]
        # Byte-level symbols: printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in plain]
        self.symbols = {byte: 256 + at for at, byte in enumerate(others)}
        self.words = _Known(self._word)
        self.pieces = _Known(self._piece)

    def _piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.symbols)
        found = [token.id for token in self.model.tokenize(symbols)]
        return struct.pack(f"<{len(found)}I", *found)

    def _word(self, word: str) -> bytes:
        word = word if word.isascii() else unicodedata.normalize("NFC", word)
        word = word.lower() if "\u03a3" not in word else "".join(map(str.lower, word))
        if word.isalpha():  # letters alone are one piece
            return self.pieces[word]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self.pieces[word[:-1]] + self.pieces[word[-1]]
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(word)))

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian 32-bit integers."""
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def pack_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", window: int = 4096, open_windows: int = 64) -> DataFrame:
    """Pack every document's tokens, ended by ``end_id``, into sequences of at most ``window``.

    Returns one row per piece: ``ids`` holds its tokens as packed
    little-endian 32-bit integers, ``start`` counts its document's tokens
    before it, and (``sequence_id``, ``offset``) is its place. Sequences are
    full, but for the last few of each partition, whose lengths are powers of two.

    ``tokenizer_file`` names a word-level tokenizer file (one that ignores
    white space) on the machine that calls this. A null or empty text gives a
    piece with the end token alone; repeated rows are packed each; a null id is
    kept; an empty table gives no rows. Packing is per partition, without a
    shuffle, in the order the rows come: read them from files, so that a
    repeated task sees the same order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model.value)  # goes with the task, as its worker may serve other stages
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 40)

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            columns = [pa.array([p[0][0] for p in pieces], kind), pa.array([p[1] for p in pieces], pa.int64()),
                       pa.array([len(p[2]) for p in pieces], pa.int64()),
                       pa.array([p[2].tobytes() for p in pieces], pa.binary()),
                       pa.array([p[0][1] for p in pieces], pa.int64()),
                       pa.array([p[3] for p in pieces], pa.int64()), pa.array([p[4] for p in pieces], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens",
                                                        "sequence_id", "offset"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                    packer.add((doc, len(ids)), ids)
                yield rows(kind)
        if kind is not None:
            packer.finish()
            yield rows(kind)

    return docs.select(id_col, text_col).mapInArrow(packed, PIECES.format(id_type=id_type.simpleString()))
