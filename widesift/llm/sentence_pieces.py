"""Encode and decode with a SentencePiece BPE model, matching the reference library's ids exactly.

BPE repeatedly merges the highest-scoring adjacent pair. Its result is also the only sequence of
pieces in which every adjacent pair is *compatible*: running BPE on their concatenation returns the
same two pieces. A word can therefore be encoded from left to right. Take the longest Aho-Corasick
match at the current position, shorten it until it is compatible with the previous piece, and
backtrack if no prefix is. A bitset of failed positions keeps the running time linear.
"""

import re
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from widesift.errors import DataError
from widesift.llm.texts import PerWorker, select_id_and_text, map_texts, read_tokenizer
from widesift.llm.words import (
    WordCache,
    as_lists,
    as_numpy,
    build_split_table,
    split_at_boundaries,
)

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_PAIR_CACHE_SIZE = 300_000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_VALIDATION_TEXT = " Unbelievably,  tokenisers   disagree:\tÜbergrößen\n12345 \U0001f9ff counterrevolution "


def encode_texts(
    documents: DataFrame, model_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and EOS-terminated token ``ids``, without a shuffle.

    A null or empty text encodes to just the EOS id. Rows with a null or duplicate ``doc_id`` are
    preserved. ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass.
    """
    codec = _broadcast_codec(documents.sparkSession, model_path)
    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(
        select_id_and_text(documents), partial(_encode, codec, with_decoded), schema
    )


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    A null list is treated as empty and null ids are skipped. Out-of-vocabulary ids decode as the
    unknown piece. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(codec.get().decode(ids), pa.string())

    ids = coalesce(array_compact("ids"), array()).cast("array<long>")
    return encoded.select("doc_id", decode(ids).alias("text"))


def get_text_piece_ids(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    }


class Codec:
    """BPE encoder and decoder. SentencePiece only loads the model and normalises the input."""

    def __init__(self, model_bytes: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        vocab = get_text_piece_ids(model)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        self._ids = {
            piece: np.int32(piece_id).tobytes() for piece, piece_id in vocab.items()
        }
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        self._cuts = build_split_table(piece.encode() for piece in vocab)
        self._compatible: dict[tuple[str, str], bool] = {}
        self._words = WordCache(partial(map, self._encode_word))

        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in (piece for piece in vocab if len(piece) > 1):
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next((p for p in prefixes if p in vocab), piece[0])
        self._matcher.make_automaton()

        surfaces = [b""] * model.vocab_size()
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte_value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        for piece, piece_id in vocab.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_signal = np.array([not surface for surface in surfaces])
        self._word_starts = {
            i for piece, i in vocab.items() if piece.startswith(SPACE_MARKER)
        }

    def require_supported(self) -> None:
        """Raise ``DataError`` unless this is a BPE model with byte fallback and an EOS id."""
        model = self._model
        if model.eos_id() < 0 or not all(map(model.is_byte, self._byte_ids.tolist())):
            raise DataError("The SentencePiece model needs byte fallback and an end id")
        if self.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != [
            model.encode(_VALIDATION_TEXT, add_eos=True)
        ]:
            raise DataError("The SentencePiece model does not encode by merging pairs")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, first splitting at boundaries no piece can span."""
        normalised = pa.array(map(self._model.normalize, as_numpy(texts)), pa.string())
        words = split_at_boundaries(normalised, self._cuts)
        eos_bytes = np.int32(self._model.eos_id()).tobytes()
        packed = [
            ids + eos_bytes
            for ids in as_numpy(words.joined(self._words(words.distinct)))
        ]
        bounds = np.cumsum([0, *map(len, packed)]) // len(eos_bytes)
        return as_lists(np.frombuffer(b"".join(packed), np.int32), bounds)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        bounds = np.append(0, np.cumsum(id_lists.value_lengths().to_numpy()))
        # Control tokens such as EOS produce no text, but a UTF-8 sequence cannot span one.
        run_offsets = np.union1d(bounds, np.flatnonzero(self._is_signal[ids]) + 1)
        runs = as_numpy(
            pc.binary_join(as_lists(self._surfaces.take(ids), run_offsets), b"")
        )
        run_bounds = np.searchsorted(run_offsets, bounds).tolist()
        texts = []
        for start, end in zip(run_bounds, run_bounds[1:]):
            nonempty = [run for run in range(start, end) if runs[run]]
            text = "".join(_decode_utf8(runs[run]) for run in nonempty)
            has_dummy_prefix = (
                bool(nonempty) and ids[run_offsets[nonempty[0]]] in self._word_starts
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return texts

    def split_word(self, word: str) -> list[str]:
        """Split a word into pieces by backtracking. Each unknown character is a separate piece."""
        longest_match = list(word)
        for end_index, (offset, piece) in self._matcher.iter(word):
            longest_match[end_index - offset] = piece
        pair_cache = self._compatible
        next_prefix = self._shorter
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while True:
            end = position + len(piece)
            pair = (pieces[-1], piece)
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                pair
            )
            if is_valid or is_valid is None and self._check_pair(pair):
                pieces.append(piece)
                if end == len(word):
                    return pieces[1:]
                position, piece = end, longest_match[end]
            elif piece in next_prefix:
                piece = next_prefix[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _encode_word(self, word: str) -> bytes:
        get_id, byte_ids = self._ids.get, self._byte_ids
        return b"".join(
            [
                get_id(p) or byte_ids[list(p.encode())].tobytes()
                for p in self.split_word(word)
            ]
        )

    def _check_pair(self, pair: tuple[str, str]) -> bool:
        """Check and cache whether BPE reproduces the pair, merging by best score, then leftmost."""
        scores = self._scores
        symbols = list("".join(pair))
        while merges := [
            (-scores[left + right], index)
            for index, (left, right) in enumerate(zip(symbols, symbols[1:]))
            if left + right in scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        self._compatible[pair] = is_compatible = symbols == [
            piece for piece in pair if piece
        ]
        return is_compatible


def _broadcast_codec(spark: SparkSession, model_path: str | None) -> PerWorker:
    model_bytes = read_tokenizer(model_path, MODEL_FILE)
    Codec(model_bytes).require_supported()
    return PerWorker(spark, Codec, model_bytes)


def _encode(codec: PerWorker, with_decoded: bool, rows: pa.RecordBatch) -> dict:
    ids = codec.get().encode(rows["text"])
    return (
        {"ids": ids, "decoded": codec.get().decode(ids)}
        if with_decoded
        else {"ids": ids}
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
