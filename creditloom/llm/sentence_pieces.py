"""SentencePiece encoding and decoding with a pretrained model.

An Aho-Corasick automaton over the vocabulary scans each text in a single pass. At each position, its
output links enumerate the pieces that end there, and a Viterbi search updates that position's best score.

For a unigram model, the highest-scoring path is the model's segmentation. A BPE model's scores are merge
ranks, so their sum is meaningless. Instead, a transition between two pieces is allowed only if applying
the merges would preserve that pair. Exactly one path consists of valid transitions, and it is the model's
segmentation.
"""

import math
import os
from array import array
from collections import deque
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import map_batches, map_texts, valid_text

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_NO_PIECE = -1
_SLICE_BYTES = 2**19
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_BYTES = 64


def build_automaton(
    pieces: dict[str, int],
) -> tuple[list[dict[str, int]], list[int], list[int], list[int]]:
    """Build an Aho-Corasick automaton, returning each state's transitions, failure link, piece id and output link.

    The output link points to the longest proper suffix that is a piece, or to the root (state 0) if there is none.
    """
    children, state_pieces = [{}], [_NO_PIECE]
    for piece, piece_id in pieces.items():
        state = 0
        for character in piece:
            if character not in children[state]:
                children[state][character] = len(children)
                children.append({})
                state_pieces.append(_NO_PIECE)
            state = children[state][character]
        state_pieces[state] = piece_id

    failure = [0] * len(children)
    output = [0] * len(children)
    queue = deque(children[0].values())
    while queue:
        state = queue.popleft()
        for character, child in children[state].items():
            suffix = failure[state]
            while suffix and character not in children[suffix]:
                suffix = failure[suffix]
            failure[child] = suffix = children[suffix].get(character, 0)
            output[child] = (
                suffix if state_pieces[suffix] != _NO_PIECE else output[suffix]
            )
            queue.append(child)
    return children, failure, state_pieces, output


@dataclass
class PieceModel:
    """A SentencePiece vocabulary and its automaton, with whitespace markers replaced by spaces.

    Fields hold only built-in types so that they can be broadcast.
    """

    pieces: dict[str, int]
    spellings: list[str]
    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    unknown_score: float
    follows_merges: bool
    adds_prefix: bool
    cuts_at_spaces: bool
    normalizer: bytes | None
    automaton: tuple
    known_words: dict[bytes, bytes] = field(default_factory=dict)
    known_steps: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, defaulting to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model. User-defined and unused pieces are not supported."""
        # Import lazily so that the other operators work without this optional dependency.
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported"
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported")

        piece_texts = [entry.piece.replace(SPACE_MARK, " ") for entry in model.pieces]
        pieces = {}
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        for piece_id, (entry, piece_text) in enumerate(
            zip(model.pieces, piece_texts, strict=True)
        ):
            if entry.type == piece_types.NORMAL:
                pieces[piece_text], surface = piece_id, piece_text.encode()
            elif entry.type == piece_types.BYTE:
                surface = bytes.fromhex(piece_text[3:5])
                byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                unknown_id = piece_id
                surface = trainer.unk_surface.encode()
            else:
                surface = b""
            surfaces.append(surface)
        scores = [entry.score for entry in model.pieces]
        return cls(
            pieces=pieces,
            spellings=piece_texts,
            surfaces=surfaces,
            scores=scores,
            byte_ids=[byte_ids[value] for value in sorted(byte_ids)],
            unknown_id=unknown_id,
            unknown_score=min(scores[piece_id] for piece_id in pieces.values())
            - UNKNOWN_PENALTY,
            follows_merges=trainer.model_type == trainer.BPE,
            adds_prefix=normalizer_spec.add_dummy_prefix,
            cuts_at_spaces=not any(
                " " in piece.lstrip(" ") or "\n" in piece for piece in pieces
            ),
            normalizer=(
                serialized
                if normalizer_spec.precompiled_charsmap
                or normalizer_spec.remove_extra_whitespaces
                else None
            ),
            automaton=build_automaton(pieces),
        )

    def _may_follow(self, prev_id: int, piece_id: int) -> bool:
        """Check whether applying BPE merges in rank order to two pieces' characters yields the same two pieces."""
        expected = (
            [self.spellings[piece_id]]
            if prev_id == _NO_PIECE
            else [self.spellings[prev_id], self.spellings[piece_id]]
        )
        symbols = list("".join(expected))
        while True:
            best_score, best_idx = -math.inf, None
            for i in range(len(symbols) - 1):
                merged_id = self.pieces.get(symbols[i] + symbols[i + 1])
                if merged_id is not None and self.scores[merged_id] > best_score:
                    best_score, best_idx = self.scores[merged_id], i
            if best_idx is None:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        if len(self.known_steps) >= _MAX_CACHE_ENTRIES:
            self.known_steps.clear()
        allowed = self.known_steps[prev_id * len(self.scores) + piece_id] = (
            symbols == expected
        )
        return allowed

    def segment(self, text: str) -> list[int]:
        """Return the token ids on the Viterbi path through normalized text. Ties prefer the longer last piece."""
        children, failure, state_pieces, output = self.automaton
        piece_texts = self.spellings
        scores = self.scores
        transition_cache = self.known_steps
        is_bpe = self.follows_merges
        path_scores = [0.0]
        last_ids = [_NO_PIECE]
        state = 0
        vocab_size = len(scores)
        for end, character in enumerate(text, 1):
            while state and character not in children[state]:
                state = failure[state]
            state = children[state].get(character, 0)
            best_score, best_id = -math.inf, _NO_PIECE
            match = state if state_pieces[state] != _NO_PIECE else output[state]
            while match:
                piece_id = state_pieces[match]
                match = output[match]
                start = end - len(piece_texts[piece_id])
                score = path_scores[start] + scores[piece_id]
                if score > best_score:
                    allowed = (
                        transition_cache.get(last_ids[start] * vocab_size + piece_id)
                        if is_bpe
                        else True
                    )
                    if allowed or (
                        allowed is None and self._may_follow(last_ids[start], piece_id)
                    ):
                        best_score, best_id = score, piece_id
            if best_id == _NO_PIECE or (character not in self.pieces and not is_bpe):
                if path_scores[-1] + self.unknown_score > best_score:
                    best_score = path_scores[-1] + self.unknown_score
                    best_id = _NO_PIECE
            path_scores.append(best_score)
            last_ids.append(best_id)

        ids, end = [], len(text)
        while end:
            if last_ids[end] != _NO_PIECE:
                ids.append(last_ids[end])
                end -= len(piece_texts[last_ids[end]])
                continue
            end -= 1
            if self.byte_ids:
                ids += [self.byte_ids[value] for value in reversed(text[end].encode())]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]

    def _word_ids(self, word: bytes) -> bytes:
        ids = array("i", self.segment(word.decode())).tobytes()
        if len(word) <= _MAX_CACHE_KEY_BYTES:
            if len(self.known_words) >= _MAX_CACHE_ENTRIES:
                self.known_words.clear()
            self.known_words[word] = ids
        return ids

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            from sentencepiece import SentencePieceProcessor

            normalized = SentencePieceProcessor(model_proto=self.normalizer).normalize(
                texts.to_pylist()
            )
            return pc.replace_substring(
                pa.array(normalized, pa.string()), SPACE_MARK, " "
            )
        if self.adds_prefix:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        return texts

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids. No piece spans two words, so each distinct word is segmented once."""
        data, offsets = arrays.flatten_bytes(self._normalized(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            if self.byte_ids:
                is_boundary[1:-1] |= (data[1:] == ord("\n")) | (data[:-1] == ord("\n"))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        word_cache = self.known_words
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            word_cache.get(word) or self._word_ids(word) for word in unique_words
        ]
        ids, id_offsets = arrays.unpacked(
            pa.array(encoded, pa.large_binary()).take(words.indices), np.int32
        )
        return arrays.to_list_array(
            ids, id_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the dummy prefix space added during encoding."""
        surfaces = pa.array(self.surfaces, pa.large_binary()).take(token_ids.flatten())
        data, offsets = arrays.flatten_bytes(surfaces)
        texts = arrays.to_binary_array(
            data,
            offsets[
                arrays.lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0))
            ],
        )
        if self.adds_prefix:
            return pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return texts


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text. Null or empty text has no tokens.
    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has no
    byte pieces. Unless the model normalizes its input, a literal U+2581 is treated as out of vocabulary
    rather than as a space, so that it survives decoding. Long text is encoded without truncation. Every
    input row gets a result, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def encode_batch(texts: pa.Array) -> list:
        tokenizer = PieceModel(**broadcast_model.value)
        ids = tokenizer.encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(tokenizer.decode(ids), texts.cast(pa.large_binary())),
        ]

    token_schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return map_texts(
        docs.select("doc_id", valid_text()),
        encode_batch,
        token_schema,
        slice_bytes=_SLICE_BYTES,
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``.

    Control pieces, null ids and null lists decode to the empty string, and byte pieces that are not
    valid UTF-8 decode to U+FFFD. An id outside the vocabulary raises an error.
    """
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(vars(model))

    def decode_batches(batches):
        tokenizer = PieceModel(**broadcast_model.value)
        for batch in batches:
            yield [batch["doc_id"], tokenizer.decode(batch["token_ids"])]

    decoded = map_batches(
        tokens.select("doc_id", "token_ids"), decode_batches, "doc_id long, text binary"
    )
    return decoded.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
