"""Token ids of texts in compressed block files: range asymmetric numeral systems with one static table.

All blocks share one table of symbol frequencies. A block holds the ids of
whole documents, spread over interleaved coder states (lanes) that numpy moves
together. It starts from states of its own, a checkpoint, and carries the
checksum of its ids, so any block is decoded and checked alone. The blocks are
rows of Parquet files; ``file`` and ``block`` give their order.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 20
LANES = 1024
BLOCK_IDS = 1 << 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE, at least one for every id."""
    room = (1 << SCALE) - len(counts)
    freq = 1 + (counts.astype(float) / max(1, counts.sum()) * room).astype(np.int64)
    freq[np.argmax(freq)] += (1 << SCALE) - freq.sum()
    return freq


def encode_block(ids: np.ndarray, freq: np.ndarray) -> bytes:
    """The coder states of all lanes, then the words they gave off, in the order that decoding takes them."""
    start = (np.cumsum(freq) - freq).astype(np.uint64)
    freq = freq.astype(np.uint64)
    state, out = np.full(LANES, _LOW), []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        row = ids[at : at + LANES]
        x, f = state[: len(row)], freq[row]
        full = x >= (f << np.uint64(63 - SCALE))
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        state[: len(row)] = (x // f << np.uint64(SCALE)) + x % f + start[row]
    return state.astype("<u8").tobytes() + np.concatenate([np.empty(0, "<u4"), *out[::-1]]).tobytes()


class Decoder:
    def __init__(self, freq: np.ndarray):
        self.symbol = np.repeat(np.arange(len(freq)), freq)
        self.start, self.freq = (np.cumsum(freq) - freq).astype(np.uint64), freq.astype(np.uint64)

    def ids(self, data: bytes, n: int) -> np.ndarray:
        state, words = np.frombuffer(data, "<u8", LANES).copy(), np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
        out, at = np.empty(n, np.int64), 0
        for i in range(0, n, LANES):
            x = state[: min(LANES, n - i)]
            slot = x & np.uint64((1 << SCALE) - 1)
            s = out[i : i + LANES] = self.symbol[slot.astype(np.int64)]
            x = self.freq[s] * (x >> np.uint64(SCALE)) + slot - self.start[s]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            state[: len(x)] = x
        return out


# A word of Latin letters, which may end in ASCII punctuation. No two of its characters are ever normalized into one.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\\[-`{-~]*)")


class WordEncoder(dict):
    """Ids (little-endian 32-bit) of words; the tokenizer never joins what white space parts, so words are encoded once each.

    Most of the tokenizer's time goes into normalizing a word and cutting it into
    pieces. If it folds case, changes letters one by one and parts them from
    punctuation, words of letters are brought into that form here and go
    straight to its model.
    """

    def __init__(self, path: str, most: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        one, both = (self._ids(x) for x in ("a", "\ta \n a "))
        if both != one + one:
            raise ValueError("this tokenizer gives white space ids of its own, so words can't be encoded one by one")
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.letters = self.tokenizer.model, self._letters()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list[str]:
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _letters(self) -> dict[int, str] | None:
        """What the model gets for each letter; None if words of letters can't be given to it directly."""
        if any(_PLAIN.fullmatch(token.decode()) for token in self.added):
            return None
        every = [c for c in map(chr, range(256)) if c.isalpha() and _PLAIN.fullmatch(c)]
        pieces = {c: self._pieces(c) for c in every}
        one_by_one = self._pieces("".join(every)) == ["".join(x for c in every for x in pieces[c])]
        folded = all(pieces[c] == pieces[c.lower()] for c in every if c.isascii())
        apart = all(self._pieces(c + mark) == pieces[c] + self._pieces(mark) for c in every for mark in ".,")
        return {ord(c): "".join(pieces[c]) for c in every} if one_by_one and folded and apart else None

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        text = word.decode()
        plain = _PLAIN.fullmatch(text) if self.letters else None
        if plain is None or not plain[1]:
            ids = self._ids(text)
        elif plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            tokens = self.model.tokenize(text.translate(self.letters))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        if self.letters:
            folded = data.lower()  # of bytes, only A-Z change
            # The tokenizer finds its own tokens before it folds case, so folding must not make one.
            data = data if any(token in folded for token in self.added) else folded
        return b"".join(map(self.__getitem__, data.split()))


@functools.cache
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has a core
    return WordEncoder(path)


def encoded(documents: DataFrame, tokenizer: str, end: int, doc_id: str = "doc_id") -> DataFrame:
    """(doc, ids): each text's token ids as little-endian 32-bit numbers, closed by ``end``."""
    docs = documents.select(F.col(doc_id).alias("doc"), "text")
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield pd.DataFrame({"doc": part["doc"], "ids": [encoder.encode(text or "") + closing for text in part["text"]]})

    return docs.mapInPandas(run, f"doc {docs.schema['doc'].dataType.simpleString()}, ids binary")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end: int = 2, doc_id: str = "doc_id") -> None:
    """Encode all texts and write their ids in ascending id order into the new folder ``path``.

    ``path/blocks`` gets the blocks, ``path/table`` the frequencies. A null text
    counts as empty: it has the end id only. Rows without an id come first, and
    rows that share an id are ordered by a hash of their ids. Other columns are ignored.
    """
    spark = documents.sparkSession
    encoded(documents, tokenizer, end, doc_id).write.option("compression", "zstd").parquet(f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(end + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                more = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[at : at + 500]), "<u4"), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"id": found, "n": counts[found]})

    table = ids.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = table.toPandas()  # one row per id of the vocabulary
    counts = np.zeros(max(end, int(rows["id"].max()) if len(rows) else 0) + 1, np.int64)
    counts[rows["id"]] = rows["n"]
    freq = frequency_table(counts)
    spark.createDataFrame(pd.DataFrame({"frequencies": [freq.astype("<u4").tobytes()]}), "frequencies binary").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(freq)
    id_type = ids.schema["doc"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        file, block = TaskContext.get().partitionId(), 0
        docs, parts, held = [], [], 0

        def made() -> pd.DataFrame:
            data = b"".join(parts)
            lengths = [len(x) // 4 for x in parts]
            code = encode_block(np.frombuffer(data, "<u4").astype(np.int64), shared.value)
            return pd.DataFrame({"file": [file], "block": [block], "docs": [docs], "lengths": [lengths], "n_ids": [sum(lengths)], "crc32": [zlib.crc32(data)], "code": [code]})

        for batch in batches:
            for doc, x in zip(batch["doc"].astype(object).where(batch["doc"].notna(), None), batch["ids"], strict=True):
                docs.append(doc)
                parts.append(x)
                held += len(x) // 4
                if held >= BLOCK_IDS:
                    yield made()
                    docs, parts, held, block = [], [], 0, block + 1
        if docs:
            yield made()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.withColumn("hash", F.xxhash64("ids")).repartitionByRange(n, "doc", "hash").sortWithinPartitions("doc", "hash").drop("hash")
    ordered.mapInPandas(pack, f"file int, block int, docs array<{id_type}>, lengths array<long>, n_ids long, crc32 long, code binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc, start, ids): the documents of token files; ``start`` counts the ids of all documents before. Fails on a wrong checksum."""
    freq = np.frombuffer(spark.read.parquet(f"{path}/table").first()["frequencies"], "<u4").astype(np.int64)
    shared = spark.sparkContext.broadcast(freq)
    blocks = spark.read.parquet(f"{path}/blocks")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("file", "block", "n_ids").withColumn(
        "within", F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("file").orderBy("block"))), F.lit(0))
    )
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).withColumn("earlier", F.coalesce(F.sum("n").over(before(Window.orderBy("file"))), F.lit(0)))
    starts = sizes.join(files, "file").select("file", "block", (F.col("within") + F.col("earlier")).alias("start"))
    id_type = blocks.schema["docs"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = decoder.ids(row.code, row.n_ids).astype("<u4")
                if zlib.crc32(data.tobytes()) != row.crc32:
                    raise ValueError(f"block {row.block} of file {row.file} is damaged")
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame(
                    {"doc": pd.Series(list(row.docs), dtype=object), "start": row.start + ends - row.lengths, "ids": [x.tobytes() for x in np.split(data, ends[:-1])]}
                )

    picked = blocks.join(starts, ["file", "block"]).select("file", "block", "start", "n_ids", "crc32", "docs", "lengths", "code")
    return picked.mapInPandas(unpack, f"doc {id_type}, start long, ids binary")
