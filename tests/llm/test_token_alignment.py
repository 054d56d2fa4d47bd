"""Token links equal a byte-by-byte comparison with the reference tokenizer. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bedcast.llm.token_alignment import align_tokens
from tests.llm.corpus import ODD_TEXTS, copied_corpus

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def byte_of_character():
    """The printable character that stands for each byte in the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def expected(rows):
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_of_character()

    def spell_a(i):
        return bytes(letters[c] for c in a_model.id_to_token(i))

    def spell_b(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    texts, counts = [], Counter()
    for _, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if text and not b"".join(map(spell_a, a)) == b"".join(map(spell_b, b)) == (" " + text).encode():
            a = b = []
        ranges = []
        for ids, spell in ((a, spell_a), (b, spell_b)):
            ends = [0]
            for i in ids:
                ends.append(ends[-1] + len(spell(i)))
            ranges.append(ends)
        links, j = [], 0
        for i in range(len(a)):
            while ranges[1][j + 1] <= ranges[0][i]:
                j += 1
            k = j
            while k < len(b) and ranges[1][k] < ranges[0][i + 1]:
                links.append((a[i], b[k]))
                k += 1
        cuts = sorted(set(ranges[0]) & set(ranges[1]))
        groups = [
            ",".join(str(x) for x, e in zip(a, ranges[0][1:]) if low < e <= high) + "|" + ",".join(str(x) for x, e in zip(b, ranges[1][1:]) if low < e <= high)
            for low, high in zip(cuts, cuts[1:])]
        counts.update(links)
        texts.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (i, na, nb, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for (i, _), (na, nb, groups, links) in zip(rows, texts)]


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_equals_byte_comparison(spark, block):
    texts = [t for _, t in copied_corpus(6, 30)] + [
        "Plain words, don't they're 12345 unbelievable!", "<|endoftext|> and <s> are text </s>", "▁low line", "  　 spaces\t\n\n  here ", "漢字とかな 🙂🙃 é",
        "\x00\x01 control \x7f", "ß" * 50 + " " * 40 + "x", "\n", "   ", "a b", "ﬁ ligature Ａ"]
    rows = list(enumerate(texts)) + [(3, "an id twice"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_a int").repartition(4)
    found = align_tokens(docs, *FILES, block_bytes=block)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))


def test_long_text_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "many words " * 200_000), (2, "x" * 300_000), (3, " " * 300_000 + "y")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in align_tokens(docs, *FILES).collect()}
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] > 0 for r in found.values())
    assert align_tokens(docs.limit(0), *FILES).count() == 0
    assert [r["n_a"] for r in align_tokens(spark.createDataFrame([(1, None)], "doc_id long, text string"), *FILES).collect()] == [0]
