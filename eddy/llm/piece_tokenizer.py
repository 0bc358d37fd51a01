"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message.  It is parsed here field by field, and an equal
tokenizer is built from it: the normaliser, the metaspace marker for blanks, the piece scores
(as unigram scores, or as merge ranks for a BPE model) and the byte fallback.  Tasks encode
whole batches with several threads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, normalizers
from tokenizers.models import BPE, Unigram

from eddy.llm.inputs import read_corpus_table

MARK = "▁"
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
MODEL_FILE = "piece_bpe_32k.model"
#: Characters encoded at a time; bounds the memory of the encodings.
BLOCK = 1 << 18
#: Threads that encode one batch in a task.
THREADS = 2


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message; nested messages and strings as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_blanks: bool = True


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in message_fields(data):
        if number == 1:
            piece = dict(message_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode("utf-8"), score, piece.get(3, NORMAL)))
        elif number == 2:
            model.kind = dict(message_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            rules = dict(message_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.trim_blanks = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    ids = {text: i for i, (text, _, _) in enumerate(pieces)}
    found = []
    for text, score, kind in pieces:
        if kind == NORMAL:
            cuts = [(text[:k], text[k:]) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
            found += [(-score, ids[left], ids[right], left, right) for left, right in cuts]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model ``data``."""
    model = parse_model(data)
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    has_bytes = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == UNIGRAM:
        tokenizer = Tokenizer(Unigram([(text, score) for text, score, _ in model.pieces], unknown, has_bytes))
    elif model.kind == MERGES:
        vocab = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        tokenizer = Tokenizer(BPE(vocab, _merges(model.pieces), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=has_bytes))
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_blanks:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    ends = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return tokenizer


def piece_bytes(model: PieceModel) -> list[bytes]:
    """What each token id stands for in a text; control pieces stand for nothing."""
    plain = lambda text: text.replace(MARK, " ").encode("utf-8")
    return [{BYTE: lambda t: bytes([int(t[1:-1], 16)]), CONTROL: lambda t: b""}.get(kind, plain)(text) for text, _, kind in model.pieces]


def read_model(model_file: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def slices_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive slices of ``texts`` with about ``BLOCK`` characters."""
    upto = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // BLOCK
    starts = np.flatnonzero(np.diff(upto, prepend=-1))
    yield from zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


def task_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer of one task, set to work on a batch with several threads."""
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(THREADS))
    return build_tokenizer(model)


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """The token ids of each text; an empty text has none."""
    found = iter(tokenizer.encode_batch_fast([t for t in texts if t], add_special_tokens=False))
    return [next(found).ids if t else [] for t in texts]


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each list of token ids; null lists give an empty text."""

    @F.pandas_udf("string")
    def decoded(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = task_tokenizer(model)
        for lists in series:
            yield pd.Series(tokenizer.decode_batch([[] if x is None else list(x) for x in lists], skip_special_tokens=False), dtype=object)

    return decoded(ids)


def tokenize_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for every row of ``docs``.

    ``round_trip`` says whether the pieces, joined, are the text again.  Null texts are taken as empty
    and have no tokens.
    """
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.IntegerType()), T.StructField("round_trip", T.BooleanType())]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, parsed = task_tokenizer(model), parse_model(model)
        piece, before = piece_bytes(parsed), b" " if parsed.dummy_prefix else b""
        for batch in batches:
            for start, size in slices_of(batch.column(1)):
                part = batch.slice(start, size)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = encode_texts(tokenizer, texts)
                same = [b"".join([piece[i] for i in x]) == (before + t.encode("utf-8") if t else b"") for x, t in zip(ids, texts)]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "round_trip"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encoded, T.StructType([rows.schema["doc_id"], *fields]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokenize_documents(read_corpus_table(spark, tables_dir, "documents"), read_model())
