"""Token alignment against an alignment by byte offsets, with the first vocabulary read from its other file."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventide.llm.staging import staged
from eventide.llm.token_alignment import align_tokenizers, with_link_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="no tokenizer files")

# Texts made up for the test: control strings as plain text, odd spaces, other scripts, long runs.
TEXTS = ["A token is not a word.", "A token is not a word.", "", None, " ", "  two  spaces\t and\n\nlines ", "<s> a </s> <|endoftext|>",
         "Größe 価格は１２３円 😀‍", "changed ▁ by the second", "ab" * 3000, "=" * 5000 + " end", "don't isn't 12345 x=1;y=2"]


def expected(texts):
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    # The byte-level alphabet writes each byte as one character: printable ones as themselves, the others from 256 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(byte_of) == set(ByteLevel.alphabet())
    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        ends_a, ends_b = (list(accumulate(map(len, side))) for side in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            at, bt = ends_a.index(end, i), ends_b.index(end, j)
            groups.append(",".join(map(str, a[i:at + 1])) + "|" + ",".join(map(str, b[j:bt + 1])))
            links.append((a[at], b[bt]))
            i, j = at + 1, bt + 1
        rows.append((len(a), len(b), ";".join(groups), links))
    return rows


def test_alignment_by_byte_offsets(spark):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 7)], "doc_id int, text string, groups string, row int")
    aligned = align_tokenizers(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    want = expected(TEXTS)
    got = sorted((r.doc_id, r.n_a, r.n_b, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect())
    assert got == sorted([(i, *row) for i, row in enumerate(want)] + [(0, *want[0])])
    assert [row[0] > 0 for row in want] == [t not in ("", None, "changed ▁ by the second") for t in TEXTS]

    counted = with_link_counts(staged(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "links"), "alignment-test"))
    links = [row[3] for row in want] + [want[0][3]]
    times = Counter(link for row in links for link in row)
    best = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
    assert sorted(tuple(r) for r in counted.select("doc_id", "n_links", "n_best", "count_sum").collect()) == sorted(
        (i % len(TEXTS), len(row), sum(times[x] == best[x[1]] for x in row), sum(times[x] for x in row)) for i, row in enumerate(links))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokenizers(none, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model").count() == 0
