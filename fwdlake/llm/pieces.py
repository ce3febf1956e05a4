"""SentencePiece encoding and decoding, using a Viterbi search that reuses states across common word prefixes.

Each task normalises its texts, splits them into words with their space markers and sorts the distinct words. Sorted
order is a depth-first traversal of their trie, so the forward states of a prefix stay on a stack and are reused by
every word with that prefix. Texts are never shuffled, and the ids match those of the `sentencepiece` library.

For a unigram model, the best path has the highest sum of piece scores. BPE scores are merge ranks and cannot be
meaningfully summed, so a BPE lattice is scored by transitions instead: one piece may follow another only if applying
BPE to their concatenation yields exactly those two pieces. Exactly one path remains, and it is the BPE encoding
(Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, count, islice, pairwise
from operator import ne
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fwdlake.errors import InvalidInputError
from fwdlake.llm.corpus import coalesce_to_empty
from fwdlake.llm.workers import Batches, build_list_array, map_batches, slices
from fwdlake.locations import Location

_SPACE_MARKER = "▁"
_WORD_PATTERN = re.compile(f"\n|{_SPACE_MARKER}*[^{_SPACE_MARKER}\n]+|{_SPACE_MARKER}+")
_VALIDATION_TEXT = (
    "  One of the 12 well-known\n\ttests,   déjà vu 日本語 \U0001f9ff\U0001f9ff. "
)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# Bytes of text per trie. A larger value would reuse more prefixes, but the distinct words must fit in memory.
_TRIE_BYTES = 16 << 20
_MAX_CACHED_TRANSITIONS = 1_000_000


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class PieceModel:
    """Tokenizer for a unigram or BPE model with byte fallback whose pieces do not cross word boundaries."""

    def __init__(self, definition: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=definition)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        self._ids = {
            sys.intern(processor.id_to_piece(piece_id)): piece_id
            for piece_id in regular_ids
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._unknown_score = min(self._scores.values()) - 10
        self._surfaces = pa.array(
            map(self._surface, range(len(processor))), pa.binary()
        )
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(processor))]
        )
        self._adds_mark = processor.normalize("a").startswith(_SPACE_MARKER)
        scores_are_ranks = all(score.is_integer() for score in self._scores.values())
        self._advance = (
            self._advance_by_merges if scores_are_ranks else self._advance_by_scores
        )
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)

    def _surface(self, piece_id: int) -> bytes:
        piece = self._library.id_to_piece(piece_id)
        if self._library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return (
            piece.replace(_SPACE_MARKER, " ")
            if piece in self._ids
            else self._library.decode([piece_id])
        ).encode()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as exactly these pieces. `left` is empty at the start of a word."""
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def _advance_by_merges(
        self, word: str, end: int, states: list
    ) -> tuple[str, float]:
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if start == end - 1 or piece in self._scores:
                transition_cache = self._may_follow[states[start][0]]
                if (is_allowed := transition_cache.get(piece)) is None:
                    is_allowed = transition_cache[sys.intern(piece)] = self._stay_apart(
                        states[start][0], piece
                    )
                if is_allowed:
                    return piece, 0.0
        raise AssertionError(f"no BPE path leads to {word[:end]!r}")

    def _advance_by_scores(
        self, word: str, end: int, states: list
    ) -> tuple[str, float]:
        # Match the library: sum scores in single precision and break ties in favour of the longer piece.
        best = word[end - 1], np.float32(
            states[-1][1] + self._scores.get(word[end - 1], self._unknown_score)
        )
        for start in range(end - 2, -1, -1):
            if (piece := word[start:end]) not in self._endings:
                break
            if (
                piece in self._scores
                and (score := np.float32(states[start][1] + self._scores[piece]))
                >= best[1]
            ):
                best = piece, score
        return best

    def _walk_trie(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's ids. `states[n]` holds the last piece and score of the best path over n characters."""
        states, previous_word = [("", 0.0)], ""
        for word in sorted_words:
            prefix_length = next(
                compress(count(), map(ne, word, previous_word)), len(previous_word)
            )
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(self._advance(word, end, states))
            reversed_ids = []
            end = len(word)
            previous_word = word
            while end:
                piece = states[end][0]
                try:
                    reversed_ids.append(self._ids[piece])
                except KeyError:
                    reversed_ids.extend(
                        self._byte_ids[byte] for byte in reversed(piece.encode())
                    )
                end -= len(piece)
            yield reversed_ids[::-1]

    def encode(self, texts: pa.StringArray) -> Iterator[pa.Array]:
        """Return the piece ids of each text, assembled lazily from the encodings of its words."""
        word_to_index = defaultdict(count().__next__)
        word_indices_per_text = [
            np.fromiter(
                map(
                    word_to_index.__getitem__,
                    _WORD_PATTERN.findall(self._library.normalize(text.as_py())),
                ),
                np.int32,
            )
            for text in texts
        ]
        if sum(map(len, self._may_follow.values())) > _MAX_CACHED_TRANSITIONS:
            self._may_follow.clear()
        words = sorted(word_to_index)
        sorted_encodings = pa.array(
            self._walk_trie(words), pa.list_(pa.int32()), size=len(words)
        )
        word_encodings = sorted_encodings.take(
            np.argsort(np.fromiter(map(word_to_index.get, words), np.int32))
        )
        return (
            word_encodings.take(word_indices).values
            for word_indices in word_indices_per_text
        )

    def decode(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        piece_ids = ids.to_numpy()
        if not ((piece_ids >= 0) & (piece_ids < len(self._surfaces))).all():
            return None
        is_control = self._is_control[piece_ids]
        # Bytes on either side of a control id do not combine into a character.
        lengths = np.diff([0, *np.flatnonzero(is_control), len(ids)])
        text = "".join(
            map(
                _decode_utf8,
                pc.binary_join(
                    build_list_array(self._surfaces.take(ids), lengths), b""
                ).to_pylist(),
            )
        )
        starts_with_marker = text and self._library.id_to_piece(
            int(piece_ids[is_control.argmin()])
        ).startswith(_SPACE_MARKER)
        return text[1:] if starts_with_marker and self._adds_mark else text

    def agrees_with_library(self) -> bool:
        """Check that encoding matches the `sentencepiece` library.

        Returns False for models with no byte fallback, pieces that cross word boundaries, or user-defined symbols.
        """
        sample_text = _VALIDATION_TEXT + " ".join(
            f"a{piece}b" for piece, score in self._scores.items() if score == 0
        )
        within_words = all(_WORD_PATTERN.fullmatch(piece) for piece in self._ids)
        return within_words and next(
            self.encode(pa.array([sample_text]))
        ).to_pylist() == self._library.encode(sample_text)


_get_cached_model = lru_cache(maxsize=1)(PieceModel)


def _broadcast_model(df: DataFrame, model_file: str | PathLike) -> Broadcast:
    definition = Location(df.sparkSession, model_file).read_bytes()
    if not _get_cached_model(definition).agrees_with_library():
        raise InvalidInputError(f"{model_file} cannot be applied word by word")
    return df.sparkSession.sparkContext.broadcast(definition)


def _encode_texts(
    batches: Batches, definition: Broadcast, verify: bool
) -> Iterator[tuple]:
    model = _get_cached_model(definition.value)
    for batch in slices(batches, "text", _TRIE_BYTES):
        encodings = model.encode(batch["text"])
        for chunk in slices([batch], "text"):
            texts, ids = chunk["text"], list(islice(encodings, chunk.num_rows))
            round_trip = [
                model.decode(piece_ids) == text.as_py() if verify else None
                for piece_ids, text in zip(ids, texts)
            ]
            lengths = list(map(len, ids))
            yield chunk["doc_id"], build_list_array(
                pa.concat_arrays(ids), lengths
            ), lengths, round_trip


def _decode_ids(batches: Batches, definition: Broadcast) -> Iterator[tuple]:
    model = _get_cached_model(definition.value)
    for batch in batches:
        yield batch["doc_id"], [model.decode(ids.values) for ids in batch["ids"]]


def encode_pieces(
    docs: DataFrame, model_file: str | PathLike, verify: bool = True
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id`, the piece `ids` (no BOS or EOS) and their count `n_pieces`.

    With `verify`, `round_trip` indicates whether decoding reproduces the text; otherwise it is null. It is false when
    the model's normalisation is lossy, as with a literal "▁". Null and empty texts have no pieces. Null ids
    and duplicate rows pass through, and other columns are ignored. Empty input returns no rows.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), coalesce_to_empty().alias("text")),
        _encode_texts,
        "doc_id bigint, ids array<int>, n_pieces bigint, round_trip boolean",
        definition=_broadcast_model(docs, model_file),
        verify=verify,
    )


def decode_pieces(encoded: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. The text is null if `ids` is null
    or contains a null or out-of-vocabulary id. Other columns are ignored.
    """
    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").try_cast("array<int>")
    )
    return map_batches(
        rows,
        _decode_ids,
        "doc_id bigint, text string",
        definition=_broadcast_model(encoded, model_file),
    )
