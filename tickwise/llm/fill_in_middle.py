"""Fill-in-middle training texts from seekable compressed texts.

A text is stored as independent zstandard frames of whole tokens, with the tokens
and characters up to the end of each frame. To cut a text at a token, only the
frame that holds the cut is decompressed; all others are moved as they are. The
result is a row of frames as well, which any zstandard reader takes as one text.

A token is a word with the white space before it, or the white space at the end
of a text. A prefix, a middle and a suffix are marked by ``<P>``, ``<M>`` and
``<S>``. The marks have frames of their own, by which a text is put back in order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_TOKENS = 4096
SEED = 42
PERCENT_CUT = 50
PERCENT_SUFFIX_FIRST = 80
MARKS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
ORDERS = {"psm": "PSM", "spm": "SPM"}


@functools.cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def packed(data: bytes) -> bytes:
    return _codec()[0].compress(data)


def unpacked(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def token_ends(data: bytes) -> np.ndarray:
    """Where each token of a UTF-8 text ends, in bytes."""
    b = np.frombuffer(data, np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    last = np.append(space[1:], True) & ~space
    if len(b):
        last[-1] = True
    return np.flatnonzero(last) + 1


def n_chars(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def frames_of(data: bytes, size: int = FRAME_TOKENS) -> tuple[list[bytes], list[int], list[int]]:
    """The frames of a text, and how many tokens and characters the text has up to the end of each."""
    ends = token_ends(data)
    cuts = [0, *ends[size - 1 : -1 : size].tolist(), len(data)] if len(ends) else [0]
    parts = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    tokens = [min((i + 1) * size, len(ends)) for i in range(len(parts))]
    return [packed(x) for x in parts], tokens, np.cumsum([n_chars(x) for x in parts], dtype=np.int64).tolist()


def span(frames: list[bytes], tokens: list[int], chars: list[int], start: int, end: int) -> tuple[list[bytes], int]:
    """The tokens from ``start`` up to ``end`` as frames, and their number of characters."""
    out, n = [], 0
    first = int(np.searchsorted(tokens, start, side="right"))
    for i in range(first, len(frames)):
        before = tokens[i - 1] if i else 0
        if before >= end:
            break
        if start <= before and tokens[i] <= end:
            out.append(frames[i])
            n += chars[i] - (chars[i - 1] if i else 0)
        else:
            data = unpacked(frames[i])
            ends = [0, *token_ends(data).tolist()]
            data = data[ends[max(start - before, 0)] : ends[min(end, tokens[i]) - before]]
            out.append(packed(data))
            n += n_chars(data)
    return out, n


def framed(documents: DataFrame, doc_id: str = "doc_id", size: int = FRAME_TOKENS) -> DataFrame:
    """(doc, frames, tokens, chars, marked): each text as compressed frames; ``marked`` tells that it holds one of the marks.

    A null or empty text has no frames. Repeated rows are kept, other columns ignored.
    """
    docs = documents.select(F.col(doc_id).alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [frames_of(x, size) for x in batch["data"]]
            frames, tokens, chars = ([x[i] for x in made] for i in range(3))
            marked = [any(m in x for m in MARKS.values()) for x in batch["data"]]
            yield pd.DataFrame({"doc": batch["doc"], "frames": frames, "tokens": tokens, "chars": chars, "marked": marked})

    return docs.mapInPandas(run, f"doc {docs.schema['doc'].dataType.simpleString()}, frames array<binary>, tokens array<long>, chars array<long>, marked boolean")


def _draws(doc: str, seed: int) -> list[int]:
    found = hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    return [int(found[i : i + 8], 16) for i in range(0, 32, 8)]


def arranged(texts: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc, n, form, prefix_chars, middle_chars, output): texts of :func:`framed`, half of them cut and put in another order.

    ``n`` counts the tokens and ``output`` holds the frames of the new text. Where
    and how a text is cut depends on its id and the seed alone. ``form`` is
    ``psm`` or ``spm``, after the order of the parts, or ``plain`` for texts that
    stay as they are, with no lengths of parts: empty ones, those that hold a
    mark, and those not drawn. Rows without an id are all cut by the same draw.
    """
    doc = F.coalesce(F.col("doc").cast("string"), F.lit("")).alias("name")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = {k: packed(v) for k, v in MARKS.items()}
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                frames, tokens, chars = list(row.frames), list(row.tokens), list(row.chars)
                n = int(tokens[-1]) if tokens else 0
                one, other, drawn, order = _draws(row.name, seed)
                if not n or row.marked or drawn % 100 >= PERCENT_CUT:
                    out.append((n, "plain", None, None, frames))
                    continue
                a, b = sorted((one % (n + 1), other % (n + 1)))
                parts = {k: span(frames, tokens, chars, *x) for k, x in {"P": (0, a), "M": (a, b), "S": (b, n)}.items()}
                form = "spm" if order % 100 < PERCENT_SUFFIX_FIRST else "psm"
                out.append((n, form, parts["P"][1], parts["M"][1], [x for k in ORDERS[form] for x in (marks[k], *parts[k][0])]))
            made = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield made.assign(doc=batch["doc"].to_numpy())[["doc", *made.columns]]

    id_type = texts.schema["doc"].dataType.simpleString()
    picked = texts.select("doc", doc, "frames", "tokens", "chars", "marked")
    return picked.mapInPandas(run, f"doc {id_type}, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def in_order(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the text that an arranged one was made from."""
    if form == "plain":
        return output
    places = [output.index(packed(MARKS[k])) for k in ORDERS[form]] + [len(output)]
    parts = {k: output[places[i] + 1 : places[i + 1]] for i, k in enumerate(ORDERS[form])}
    return parts["P"] + parts["M"] + parts["S"]


def texts_of(arrangement: DataFrame) -> DataFrame:
    """(doc, output, restored): the new text of each document and its old one, rebuilt from the new."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda frames: b"".join(map(unpacked, frames)).decode()
        for batch in batches:
            made = [(whole(x), whole(in_order(list(x), form))) for x, form in zip(batch["output"], batch["form"], strict=True)]
            yield pd.DataFrame({"doc": batch["doc"], "output": [x for x, _ in made], "restored": [x for _, x in made]})

    id_type = arrangement.schema["doc"].dataType.simpleString()
    return arrangement.select("doc", "form", "output").mapInPandas(run, f"doc {id_type}, output string, restored string")


def with_digests(arrangement: DataFrame) -> DataFrame:
    """Adds the SHA-256 of each new text and of the old one rebuilt from it, a frame at a time; drops the texts."""
    kept = [f for f in arrangement.schema if f.name != "output"]

    def digest(frames: list[bytes]) -> str:
        out = hashlib.sha256()
        for x in frames:
            out.update(unpacked(x))
        return out.hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(digest(x), digest(in_order(list(x), form))) for x, form in zip(batch["output"], batch["form"], strict=True)]
            yield batch.drop(columns="output").assign(output_sha256=[x for x, _ in made], restored_sha256=[x for _, x in made])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return arrangement.select(*[f.name for f in kept], "output").mapInPandas(run, f"{schema}, output_sha256 string, restored_sha256 string")
