"""Token ids of texts by a public byte-level BPE tokenizer, with repeated words encoded once.

Byte-level BPE with the usual split pattern never joins a visible character
with the white space after it, so a text may be cut before each run of white
space, and between a letter and a full stop or comma, and its chunks encoded
on their own. Chunks repeat heavily: each one is
looked up once for several megabytes of text, and each worker remembers the
ids of many as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .worker_memory import remembered

#: Unicode white space, as the split pattern of the tokenizer sees it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Stands before each chunk while texts are cut. Texts that hold it, or a special token, are encoded uncut.
_MARK = "\U0010ffff"
#: A space or line feed and a word.
_WORD = re.compile(f"[ \n][^{_SPACE}]+")
#: Chunks remembered per worker, and the longest one worth remembering.
CACHE_CHUNKS = 800_000
CACHE_LENGTH = 48
#: Unseen chunks handed to the tokenizer in one string.
JOINED = 128
#: Bytes of text cut at a time, about.
PART = 4 << 20


class ChunkIds(dict):
    """Maps a chunk to the bytes of its ids."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith(("Ġ", "Ċ")) for i in range(size)])
        self.uncut = "|".join([_MARK, *(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])

    def __missing__(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, chunks: list[str]) -> None:
        """Encode unseen chunks; words share a call, as an id that opens with white space starts each of them."""
        if len(self) + len(chunks) > CACHE_CHUNKS:
            self.clear()
        short = [c for c in chunks if len(c) <= CACHE_LENGTH]
        words = list(filter(_WORD.fullmatch, short))
        joined = ["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
        for k, found in enumerate(self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = (np.flatnonzero(self.opens[ids]) * 4).tolist() + [len(ids) * 4]
            data = ids.tobytes()
            self.update(zip(words[k * JOINED:(k + 1) * JOINED],
                            [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))
        for chunk in short:
            if chunk not in self:
                self[chunk] = self[chunk]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each whole text; null and empty texts have none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // PART
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        return [ids for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)
                for ids in self.encode_part(texts.slice(a, b - a))]

    def encode_part(self, texts: pa.Array) -> list[bytes]:
        chunks = cut(texts)
        coded = chunks.flatten().dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.get, names))
        unseen = [c for c, ids in zip(names, found, strict=True) if ids is None]
        if unseen:
            self.learn(unseen)
            found = [self[c] if ids is None else ids for c, ids in zip(names, found, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])[chunks.offsets.to_numpy()].tolist()
        data = ids.buffers()[2].to_pybytes()
        out = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        for k in np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)).tolist():
            out[k] = self.__missing__(texts[k].as_py())
        return out


def cut(texts: pa.Array) -> pa.ListArray:
    """Each text in chunks; a space or line feed that continues a run of white space does not start one."""
    for space in " \n":
        texts = pc.replace_substring(texts, space, _MARK + space)
    texts = pc.replace_substring_regex(texts, "([A-Za-z])([.,])", rf"\1{_MARK}\2")
    return pc.split_pattern(pc.replace_substring_regex(texts, f"([{_SPACE}]){_MARK}", r"\1"), _MARK)


def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """This worker's encoder for a tokenizer file of the tokenizers library."""
    return remembered(("token ids", tokenizer_file), lambda: ChunkIds(tokenizer_file))
