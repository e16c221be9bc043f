"""Byte-pair encoding with reuse of content-defined chunks.

A rolling hash cuts texts where their content says so, hence passages that
documents share are cut alike wherever they stand. Each worker encodes a chunk
once and reuses its ids. What a cut may have changed is then repaired: between
the last place before the cut and the first place after it where a token must
begin whatever surrounds it, the text is encoded again, so that both sides agree
with the encoding of the whole text. If a chunk has no such place, the stretch
grows until a later chunk has one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.textbytes import RangeHashes, text_slices

#: How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a single space between other characters a token always ends: no split pattern reaches over it.
SURE_BREAK = re.compile(r"(?<=\S) (?=\S)")

#: Seeded random value of each byte, for the rolling hash.
BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkedEncoder:
    """Encodes and decodes texts; workers build it once from the vocabulary it carries.

    ``chunk_bytes`` is the mean length of chunks (a power of two) and
    ``kept_bytes`` bounds the text whose ids a worker remembers; beyond it the
    worker starts anew, which costs time but changes no result.
    """

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int], chunk_bytes: int = 1024, kept_bytes: int = 32 << 20):
        self.vocabulary, self.special = vocabulary, special
        self.chunk_bytes, self.kept_bytes = chunk_bytes, kept_bytes
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    @property
    def encoding(self):
        if self._encoding is None:
            import tiktoken

            of = byte_alphabet()
            ranks = {bytes(of[c] for c in word): i for word, i in self.vocabulary.items() if word not in self.special}
            self._encoding = tiktoken.Encoding(
                "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
            )
            self._known, self._size = {}, 0
            self._words: dict[int, int] = {}
            words = self._encoding.n_vocab
            self._lengths = np.array([len(self._encoding.decode_single_token_bytes(i)) for i in range(words)])
        return self._encoding

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where chunks end: after every window of 16 bytes whose hash ends in zeros."""
        h = BYTE_VALUES[data]
        for width in (1, 2, 4, 8):
            turned = (h << np.uint32(width)) | (h >> np.uint32(32 - width))
            h[width:] ^= turned[:-width]
        found = np.flatnonzero((h & np.uint32(self.chunk_bytes - 1)) == 0) + 1
        found = found[found < len(data)]
        return found[(data[found] & 0xC0) != 0x80]  # not inside a character

    def chunk(self, chunk: bytes) -> tuple[str, np.ndarray | None, str]:
        """The text up to the chunk's first sure break, the ids up to its last one, and the rest."""
        known = self._known.get(chunk)
        if known is None:
            text = chunk.decode()
            first = SURE_BREAK.search(text)
            if first is None:
                known = text, None, ""
            else:
                last = first.start()
                at = text.rfind(" ")
                while at > last:
                    if SURE_BREAK.match(text, at):
                        last = at
                        break
                    at = text.rfind(" ", 0, at)
                known = text[: first.start()], np.array(self.encode(text[first.start() : last]), np.uint32), text[last:]
            if self._size > self.kept_bytes:
                self._known, self._size = {}, 0
            self._known[chunk] = known
            self._size += 4 * len(chunk)
        return known

    def encoded(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text of a slice."""
        assert self.encoding
        cuts = self.cuts(data)
        raw = data.tobytes()
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            inner = cuts[np.searchsorted(cuts, begin, "right") : np.searchsorted(cuts, end)].tolist()
            parts, open_text = [], ""
            for a, b in zip([begin, *inner], [*inner, end], strict=True):
                head, ids, tail = self.chunk(raw[a:b])
                open_text += head
                if ids is not None:
                    parts += [np.array(self.encode(open_text), np.uint32), ids]
                    open_text = tail
            parts.append(np.array(self.encode(open_text), np.uint32))
            yield np.concatenate(parts)


    def encoded_by_word(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each text's begin (with the total at the end).

        Cuts at every sure break, so each distinct stretch between two is encoded
        once and no join needs repair.
        """
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(starts), np.int64)
        assert self.encoding
        plain = (data > 32) & (data < 127)
        # Characters of two bytes are letters or signs from U+00C0 on; longer ones may be white space.
        wide = (data >= 0xC3) & (data < 0xE0)
        sure = np.zeros(len(data), bool)
        sure[1:-1] = (data[1:-1] == 32) & (plain[:-2] | np.concatenate([[False], wide[:-3]])) & (plain | wide)[2:]
        edges = np.zeros(len(data) + 1, bool)
        edges[starts] = True
        sure &= ~edges[:-1] & ~np.concatenate([[False], edges[:-2]]) & ~edges[1:]
        begin = np.flatnonzero(sure | edges[:-1])
        end = np.append(begin[1:], len(data))
        hashes, first, place = np.unique(RangeHashes(data).of(begin, end), return_index=True, return_inverse=True)
        if len(self._words) > 1 << 20 or not self._words:
            self._words, self._ids, self._ends = {}, np.empty(0, np.uint32), np.zeros(1, np.int64)
        keys = hashes.tolist()
        known = np.fromiter((self._words.get(k, -1) for k in keys), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        if len(new):
            raw, at = data.tobytes(), first[new]
            inner = sure[begin[at]] & np.append(sure, False)[end[at]]
            order = np.argsort(~inner, kind="stable")
            stretches = [raw[a:b] for a, b in zip(begin[at[order]].tolist(), end[at[order]].tolist(), strict=True)]
            joined = int(inner.sum())
            ids = np.array(self.encode(b"".join(stretches[:joined]).decode()), np.uint32)
            upto = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(x) for x in stretches[:joined]])) + 1
            others = [np.array(self.encode(x.decode()), np.uint32) for x in stretches[joined:]]
            counts = np.concatenate([np.diff(upto, prepend=0), [len(x) for x in others]]).astype(np.int64)
            known[new[order]] = np.arange(len(new)) + len(self._words)
            self._words.update(zip(hashes[new].tolist(), known[new].tolist(), strict=True))
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._ids = np.concatenate([self._ids, ids, *others])
        known = known[place]
        counts = self._ends[known + 1] - self._ends[known]
        ends = np.cumsum(counts)
        ids = self._ids[np.repeat(self._ends[known] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(begin, starts)]


def load_encoder(vocabulary_file: str) -> ChunkedEncoder:
    """The encoder of a byte-level vocabulary in the JSON format of the tokenizers library."""
    with open(vocabulary_file, encoding="utf-8") as f:
        model = json.load(f)
    return ChunkedEncoder(model["model"]["vocab"], {t["content"]: t["id"] for t in model["added_tokens"]})


def token_digests(docs: DataFrame, encoder: ChunkedEncoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, the number of tokens, and digests of the ids and of the text decoded from them.

    A null text is encoded as an empty one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                counts, id_hashes, text_hashes = [], [], []
                for ids in bpe.encoded(data, starts):
                    counts.append(len(ids))
                    id_hashes.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    text_hashes.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes), pa.array(text_hashes)],
                    names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        digests, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the vocabulary in ``TOKENIZER_DIR`` unless a file is named."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, load_encoder(vocabulary_file))
