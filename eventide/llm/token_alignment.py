"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers see the whole text first. Where a token that begins with a space starts at the
same byte in both, the tokens before it end together, and the text is cut. This leaves short
windows of token ids, mostly single words, that come up again and again. Each pair of windows is
aligned once and then looked up by its ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.staging import staged
from eventide.llm.text_arrays import slices

#: The split pattern that belongs to the byte-level rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a task remembers before it starts afresh.
REMEMBERED = 300_000


class Tokens:
    """The bytes of each id of one tokenizer."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces])
        self.spaced = np.array([p.startswith(b" ") for p in pieces])

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


class ByteLevel(Tokens):
    """Byte-level BPE from a file of ranks. Strings of special tokens in a text are plain text."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + text), np.int32) for text in texts]


class Pieces(Tokens):
    """BPE with byte fallback from a model file, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        super().__init__([bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                          for i, name in enumerate(names)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.processor.encode(texts, num_threads=1)]


class Windows(dict):
    """Each pair of id windows, as bytes, with its groups as text and its links (a << 32 | b) as bytes."""

    def __init__(self, first: Tokens, second: Tokens):
        super().__init__()
        self.sides = [(tokens.lengths.tolist(), list(map(str, range(len(tokens.pieces))))) for tokens in (first, second)]

    def __missing__(self, window: tuple[bytes, bytes]) -> tuple[str, bytes]:
        (length_a, name_a), (length_b, name_b) = self.sides
        rest_a, rest_b = iter(array("i", window[0])), iter(array("i", window[1]))
        groups, links = [], array("q")
        for a in rest_a:
            b = next(rest_b)
            left, right = name_a[a], name_b[b]
            ahead = length_a[a] - length_b[b]  # by how many bytes the first side's tokens reach farther
            while ahead:
                if ahead > 0:
                    b = next(rest_b)
                    ahead -= length_b[b]
                    right += "," + name_b[b]
                else:
                    a = next(rest_a)
                    ahead += length_a[a]
                    left += "," + name_a[a]
            groups.append(left + "|" + right)
            links.append(a << 32 | b)
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[window] = ";".join(groups), links.tobytes()
        return found


def align(texts: list[str], first: Tokens, second: Tokens, windows: Windows) -> Iterator[tuple[int, int, str, np.ndarray]]:
    """For each text: how many tokens each side has, the groups as text, and the links. Nothing where bytes differ."""
    pairs = []
    for text, a, b in zip(texts, first.encode(texts), second.encode(texts)):
        spelled = (" " + text).encode("utf-8", "replace")
        whole = text != "" and first.spell(a) == spelled and second.spell(b) == spelled
        pairs.append((a, b) if whole else (a[:0], b[:0]))
    cuts, ids = [], []
    for side, tokens in enumerate((first, second)):
        flat = np.concatenate([pair[side] for pair in pairs])
        starts = np.cumsum(tokens.lengths[flat]) - tokens.lengths[flat]
        cuts.append((np.flatnonzero(tokens.spaced[flat]), starts))
        ids.append(flat.tobytes())
    both = np.zeros((2, 1 + max((starts.max(initial=0) for _, starts in cuts))), bool)
    for side, (marked, starts) in enumerate(cuts):
        both[side, starts[marked]] = True
    both = both.all(axis=0)
    at = [marked[both[starts[marked]]] for marked, starts in cuts]
    bounds = [[*(side * 4).tolist(), len(flat)] for side, flat in zip(at, ids)]
    found = [windows[ids[0][i:j], ids[1][k:m]] for i, j, k, m in zip(bounds[0], bounds[0][1:], bounds[1], bounds[1][1:])]
    # Every text begins with a space, so its first token opens a window.
    opening = np.searchsorted(at[0], np.cumsum([0, *(len(a) for a, _ in pairs)])).tolist()
    for (a, b), i, j in zip(pairs, opening, opening[1:]):
        yield len(a), len(b), ";".join([groups for groups, _ in found[i:j]]), np.frombuffer(b"".join([links for _, links in found[i:j]]), np.int64)


def align_tokenizers(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """The tokens of two tokenizers over each text, cut into groups wherever a token of both ends.

    Returns a row per row of ``docs``: doc_id, n_a and n_b (tokens), groups (``a1,a2|b1;a3|b2,b3``,
    ids in order) and links, the last token of each side in each group, packed as a << 32 | b.
    Texts that are null, empty, or that one of the tokenizers alters have no tokens. Repeated rows
    stay apart; other columns are ignored; an empty table gives no rows. The files are read here
    and sent to the tasks: ranks of byte-level BPE, and a model with byte fallback.
    """
    files = []
    for path in (rank_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)  # vocabularies: a few megabytes whatever the corpus

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = ByteLevel(shared.value[0]), Pieces(shared.value[1])
        windows = Windows(first, second)
        for batch in batches:
            for part in slices(batch):
                rows = list(align(part["text"].fillna("").tolist(), first, second, windows))
                yield pd.DataFrame(rows, columns=["n_a", "n_b", "groups", "links"]).assign(doc_id=part["doc_id"].to_numpy())[
                    ["doc_id", "n_a", "n_b", "groups", "links"]]

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        aligned, "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Written alignments (row, links and others) with n_links, n_best and count_sum in place of links.

    A pair's count is how many links of all texts hold it. ``n_best`` counts a row's links to
    which no other token of the first side is linked more often; ``count_sum`` adds their counts.
    """
    links = aligned.select("row", F.explode("links").alias("pair"))
    other = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = links.groupBy("pair").agg(F.count("*").alias("times")).withColumn("best", F.col("times") == F.max("times").over(other))
    # Of two tokens that end together, the bytes of one end with those of the other. So a
    # vocabulary's tokens times their lengths bound the pairs, however many texts there are.
    sums = links.join(F.broadcast(counts), "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("bigint")).alias("n_best"), F.sum("times").alias("count_sum"))
    counted = aligned.withColumn("n_links", F.size("links").cast("bigint")).drop("links")
    return counted.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, with a digest of the groups.

    ``tokenizers`` is the folder with the vocabulary files, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    written = staged(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "token-alignment")
    return with_link_counts(written).select(  # a group has one link, between the tokens that end it
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
