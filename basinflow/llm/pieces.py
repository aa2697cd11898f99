"""SentencePiece encoding and decoding with a forward pass over shared prefixes.

Texts are marked (a space becomes ``▁``) and cut into words that no piece can
cross.  The distinct new words of a batch are sorted, which makes them the
leaves of a trie in depth-first order: each word keeps the forward states of
the prefix that it shares with the word before and computes only the rest.

The state of a prefix is its last piece.  For unigram models that is the piece
on the path with the best score.  For BPE models it is the piece that merging
would leave at the end: the only one that stays apart from the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basinflow.llm.attribution import int_lists

MARK = "▁"
CACHED_WORDS = 800_000  # encoded words that a task keeps
PART_CHARS = 1_000_000  # characters whose words are held at once
UNKNOWN_PENALTY = 10.0  # what an unknown character costs below the worst piece of a unigram model

ONE = (1,)

Split = tuple[str, str]


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Words as long as needed for every piece to lie within one."""
    apart = ""  # letters that some piece joins with other characters
    for _ in range(2):
        inside = re.escape(apart)
        fine = re.compile(f"{MARK}*[^\\W\\d_{inside}]+|{MARK}*(?:[\\W\\d_{inside}](?<!{MARK}))+|{MARK}+")
        mixed = [p for p in pieces if not fine.fullmatch(p)]
        if not mixed:
            return fine
        apart = "".join(sorted({c for p in mixed for c in p if c.isalnum() and not c.isdecimal()}))
        if len(apart) > 50:
            break
    return re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceModel:
    """Pieces, scores and settings of a SentencePiece model file with the identity normaliser."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models with the identity normaliser are supported")
        kinds = proto.SentencePiece
        self.is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.prefix = MARK if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids, self.scores, self.byte_ids, self.unknown = {}, {}, {}, 0
        self.texts: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            text = b""
            if p.type == kinds.BYTE:
                text = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[text[0]] = i
            elif p.type == kinds.UNKNOWN:
                self.unknown, text = i, proto.trainer_spec.unk_surface.encode()
            elif p.type != kinds.CONTROL:
                text = p.piece.replace(MARK, " ").encode()
                self.ids[p.piece], self.scores[p.piece] = i, p.score
            self.texts.append(text)
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            sizes.setdefault(piece[-2:], {1}).add(len(piece))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}  # of the pieces with these last characters
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.words = _word_pattern(self.ids)
        self.encoded: dict[str, bytes] = {}
        self.codes = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.apart: dict[Split, bool] = {}
        self.splits: dict[str, Split] = {p: self._merge(p)[1] for p in self.ids} if self.is_bpe else {}

    def _merge(self, word: str) -> tuple[list[str], Split]:
        """Merge the best neighbours until none is left: the pieces, and the last two that were merged."""
        parts, last = list(word), ("", "")
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts, last
            last = (parts[at], parts[at + 1])
            parts[at : at + 2] = ["".join(last)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Goes back in time: undoes the later of the merges that made the two
        inner edges, and looks whether the edges would have merged with each
        other before that merge took place.
        """
        scores, splits = self.scores, self.splits
        until, at_right = -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > until or joined == until and at_right):
                return False
            made_left = scores[left] if len(left) > 1 else np.inf
            made_right = scores[right] if len(right) > 1 else np.inf
            if made_left == made_right == np.inf:
                return True
            if made_left < made_right:
                until, at_right, left = made_left, False, splits[left][1]
            else:
                until, at_right, right = made_right, True, splits[right][0]

    def _last_by_merging(self, word: str, end: int, last: list[str]) -> str:
        ids, known = self.ids, self.apart
        for size in self.sizes.get(word[max(0, end - 2) : end], ONE):
            start = end - size
            if start >= 0 and (piece := word[start:end]) in ids:
                left = last[start]
                if start == 0 or left not in ids:
                    return piece
                apart = known.get((left, piece))
                if apart is None:
                    apart = known[left, piece] = self._stay_apart(left, piece)
                if apart:
                    return piece
        return word[end - 1]

    def _last_by_score(self, word: str, end: int, best: list[float]) -> tuple[str, float]:
        found = word[end - 1]
        top = best[end - 1] + self.scores.get(found, self.unknown_score)
        for size in self.sizes.get(word[max(0, end - 2) : end], ONE):
            score = self.scores.get(word[end - size : end]) if size <= end else None
            if score is not None and best[end - size] + score > top:
                top, found = best[end - size] + score, word[end - size : end]
        return found, top

    def _code(self, piece: str) -> bytes:
        """Ids of a piece as bytes; an unknown character becomes its bytes if the model has them."""
        if piece in self.codes:
            return self.codes[piece]
        ids = [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of distinct words, from one depth-first walk over their prefixes."""
        out: dict[str, bytes] = {}
        last, best, before = [""], [0.0], ""
        for word in sorted(words):
            if self.is_bpe and MARK * 2 in word and len(word) < 100:
                # Runs of spaces have pieces of equal score, whose merges depend on their order.
                out[word] = b"".join(map(self._code, self._merge(word)[0]))
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                if self.is_bpe:
                    last.append(self._last_by_merging(word, end, last))
                else:
                    piece, score = self._last_by_score(word, end, best)
                    last.append(piece)
                    best.append(score)
            pieces, end = [], len(word)
            while end:
                pieces.append(self._code(last[end]))
                end -= len(last[end])
            out[word] = b"".join(reversed(pieces))
            before = word
        return out

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a very long marked text where a new word starts."""
        at = 0
        while len(text) - at > PART_CHARS:
            cut = re.compile(f"(?<=[^{MARK}]){MARK}").search(text, at + PART_CHARS)
            if not cut:
                break
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        out, held, size = [], [], 0

        def flush():
            words = [self.words.findall(part) for part in held]
            if len(self.encoded) > CACHED_WORDS:
                self.encoded.clear()
            if len(self.apart) > CACHED_WORDS:
                self.apart.clear()
            self.encoded |= self.encode_words(set().union(*words).difference(self.encoded))
            return [b"".join(map(self.encoded.__getitem__, w)) for w in words]

        owners: list[int] = []
        codes: list[list[bytes]] = [[] for _ in texts]
        for i, text in enumerate(texts):
            for part in self._parts((self.prefix + text.replace(" ", MARK)) if text else ""):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= PART_CHARS:
                    for owner, code in zip(owners, flush()):
                        codes[owner].append(code)
                    held.clear()
                    owners.clear()
                    size = 0
        for owner, code in zip(owners, flush()):
            codes[owner].append(code)
        for code in codes:
            out.append(np.frombuffer(b"".join(code), "<i4"))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """The model of a file's content, built once per process."""
    return PieceModel(model)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, token_ids, and round_trip.

    ``round_trip`` says whether decoding gives the text back, which fails only
    for texts that hold the mark ``▁`` itself.  Null and empty texts have no
    tokens.  Other columns are ignored, and repeated rows are encoded each.
    """
    with open(model_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = model.encode(texts)
            same = [model.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), int_lists(ids), pa.array(same, pa.bool_())],
                ["doc_id", "n_tokens", "token_ids", "round_trip"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of rows that hold token_ids; null ids give an empty text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def default_model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), default_model_path())
