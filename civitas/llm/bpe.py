"""Byte-pair encoding of whole texts, cut where no token can reach across.

Merges only ever build tokens of the vocabulary. Two neighbouring bytes that stand side by
side in no token can therefore never end up in one token, and the text may be cut between
them. The pieces are encoded independently, each distinct piece once, and their ids are
concatenated. The result equals that of encoding the text in one go.

Tokenizer files are those of the ``tokenizers`` library with a BPE model that marks word
ends, such as vocabularies for image captions: text is lower-cased, words, single digits
and runs of other symbols are encoded on their own, and white space is dropped.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHED_WORDS = 150_000
KEPT_LENGTH = 8
TEXTS_AT_ONCE = 200


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in set(printable) else chr(next(others)) for b in range(256)]


def _simple_words() -> re.Pattern:
    """The split pattern for texts of Latin letters below U+0180, where ``re`` is fastest."""
    kinds = {k: "".join(re.escape(chr(c)) for c in range(0x180) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
    space = r"\t-\r \x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{kinds['L']}]+|[{kinds['N']}]|[^{space}{kinds['L']}{kinds['N']}]+")


SIMPLE_TEXT = re.compile(r"[\x00-ſ]*")
SIMPLE_WORDS = _simple_words()


class PieceEncoder:
    """Encodes and decodes texts by a tokenizer file's contents."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        loaded = json.loads(definition)
        model = loaded["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        self.suffix = model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        split = loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.joined = self._joined_pairs(model["vocab"])
        plain = dict(loaded, added_tokens=[], normalizer=None, pre_tokenizer=None, post_processor=None)
        self.last = Tokenizer.from_str(json.dumps(plain)).model.tokenize
        self.inner = Tokenizer.from_str(json.dumps(dict(plain, model=dict(model, end_of_word_suffix=None)))).model.tokenize
        self.spelling = {b: letter for b, letter in enumerate(self.letters)}
        self.id_bytes = {t: i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self._learn_special()

    def _joined_pairs(self, vocabulary: dict[str, int]) -> np.ndarray:
        """Which pairs of neighbouring bytes some token contains."""
        number = {letter: b for b, letter in enumerate(self.letters)}
        joined = np.zeros((256, 256), bool)
        for token in vocabulary:
            values = [number[c] for c in token.removesuffix(self.suffix)]
            for pair in zip(values, values[1:]):
                joined[pair] = True
        return joined

    def _learn_special(self) -> None:
        for token, i in self.special.items():
            self.ids[token], self.decoded[token] = i.to_bytes(4, "little"), token + " "

    def cut_words(self, words: list[str]) -> set[int]:
        """Positions of the words that hold a certain cut: a pair of bytes that no token joins."""
        values = np.frombuffer("\n".join(words).encode(), np.uint8)
        left, right = values[:-1], values[1:]
        cuts = ~self.joined[left, right] & (left != 10) & (right != 10)
        return set(np.cumsum(left == 10)[cuts].tolist())

    def pieces(self, word: str) -> list[str]:
        """The word's bytes as letters, cut at every pair that no token joins."""
        values = word.encode()
        edges = [0, *[i + 1 for i, pair in enumerate(zip(values, values[1:])) if not self.joined[pair]], len(values)]
        spelled = values.decode("latin-1").translate(self.spelling)
        return [spelled[a:b] for a, b in zip(edges, edges[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before. Only a word's last piece carries the end-of-word mark."""
        cut = self.cut_words(words)
        for i, word in enumerate(words):
            if i in cut:
                *inner, last = self.pieces(word)
                tokens = [t.value for piece in inner for t in self.inner(piece)] + [t.value for t in self.last(last)]
            else:
                tokens = [t.value for t in self.last(word.encode().decode("latin-1").translate(self.spelling))]
            self.ids[word] = b"".join([self.id_bytes[t] for t in tokens])
            self.decoded[word] = " ".join(tokens) + " "

    def _split(self, text: str) -> list[str]:
        if SIMPLE_TEXT.fullmatch(text):
            return SIMPLE_WORDS.findall(text.lower())
        return self.words.findall(self.normalize(text))

    def _parts(self, text: str | None) -> list[str]:
        """The text's words in order, with special tokens as words of their own."""
        if not self.special_split or not self.special_split.search(text or ""):
            return self._split(text or "")
        parts = self.special_split.split(text)
        return [word for part in parts for word in ([part] if part in self.special else self._split(part))]

    def encode_batch(self, texts: Iterable[str | None], decode: bool = True) -> Iterator[tuple[memoryview, memoryview]]:
        """For each text, its ids as little-endian 32-bit integers and the decoded text in UTF-8.

        Decoding joins the tokens with spaces, special tokens included. Without ``decode`` the
        decoded texts are not built and come back empty. Null is empty text.
        Each distinct word of the batch is looked up once; the words' results are then laid
        side by side in the order of the text, from which each text takes its stretch.
        """
        lengths, columns = [], []
        for text in texts:
            words = self._parts(text)
            lengths.append(len(words))
            columns.append(pa.array(words, pa.large_string()))
        places = pa.chunked_array(columns, pa.large_string()).combine_chunks().dictionary_encode()
        distinct = places.dictionary.to_pylist()
        if len(self.ids) > CACHED_WORDS:
            self.ids, self.decoded = ({w: v for w, v in known.items() if len(w) < KEPT_LENGTH} for known in (self.ids, self.decoded))
            self._learn_special()
        self._learn([word for word in distinct if word not in self.ids])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        streams = []
        for known, kind in ((self.ids, pa.large_binary()), (self.decoded, pa.large_string()))[: 1 + decode]:
            laid = pa.array([known[word] for word in distinct], kind).take(places.indices)
            offsets = np.frombuffer(laid.buffers()[1], np.int64, len(laid) + 1) if len(laid) else np.zeros(1, np.int64)
            streams.append((memoryview(laid.buffers()[2] or b""), offsets[ends].tolist()))
        (ids, at), (decoded, begin) = streams if decode else (streams[0], (memoryview(b""), [0] * len(ends)))
        for i in range(len(lengths)):
            yield ids[at[i] : at[i + 1]], decoded[begin[i] : max(begin[i], begin[i + 1] - 1)]


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's contents; the folder defaults to the ``TOKENIZER_DIR`` variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def digests(spark: SparkSession, definition: str):
    """A column function from texts to ``n_tokens`` and two SHA-256 digests.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the decoded text in UTF-8.
    """
    shared = spark.sparkContext.broadcast(definition)
    encoders: list[PieceEncoder] = []

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        if not encoders:
            encoders.append(PieceEncoder(shared.value))
        rows = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for ids, decoded in encoders[0].encode_batch(texts.iloc[start : start + TEXTS_AT_ONCE]):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encode


def token_ids(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document (``doc_id``, ``text``).

    Texts are encoded and handed on a few at a time, so that a task's memory does not grow
    with the number of its texts. Null and empty texts have no ids; repeated rows are encoded
    like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                found = [np.frombuffer(ids, "<i4") for ids, _ in encoder.encode_batch(some["text"].to_pylist(), decode=False)]
                sizes = np.array([len(ids) for ids in found], np.int64)
                ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sizes), ids], ["doc_id", "n_tokens", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids array<int>")


def encode_documents(spark: SparkSession, docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document."""
    found = docs.select("doc_id", digests(spark, definition)(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; see ``encode_documents``."""
    return encode_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), read_definition())


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids: ``doc_id``, ``n_tokens`` and ``ids``, ready for training."""
    return token_ids(docs, read_definition())
