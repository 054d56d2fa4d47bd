"""Alignment of two tokenisations of the same texts.

Both tokenizers first encode the whole text. Where both have a token that starts with a space at the same byte, the
text can be cut: the tokens in front of it end together. The cuts leave short windows, about a word each, and a
window's alignment depends on its token ids alone, so each different window is aligned once for a block of texts.

How often two tokens overlap is counted over the whole corpus. Each block sends its different pairs of tokens to
the count, and gets back only the counts of these.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.text_arrays import blocks

BLOCK_BYTES = 1 << 20
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenizerPair:
    """Byte-level tokens A and pieces B; in arrays of both, B's ids come after all of A's."""

    bytewise: tiktoken.Encoding
    pieces: sentencepiece.SentencePieceProcessor
    token_bytes: list[bytes]
    first_piece: int
    #: Each token's id in decimal, followed by a comma, a bar or a semicolon.
    names: pa.Array

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text with a space in front; none if the tokens of A or B do not spell it."""
        if text:
            spelled, get = (" " + text).encode(), self.token_bytes.__getitem__
            a, b = self.bytewise.encode_ordinary(" " + text), self.pieces.encode(text)
            b = np.array(b, np.int32) + self.first_piece
            if b"".join(map(get, a)) == spelled and b"".join(map(get, b.tolist())) == spelled:
                return np.array(a, np.int32), b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(2)
def load_pair(ranks: bytes, model: bytes) -> TokenizerPair:
    """Both tokenizers from the contents of a rank file and a piece model."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [b""] * (max(known.values()) + 1)
    for token, rank in known.items():
        spelled[rank] = token
    first = len(spelled)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        spelled.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("▁", " ").encode())
    ids = [*range(first), *range(len(spelled) - first)]
    return TokenizerPair(
        tiktoken.Encoding("bytewise", pat_str=PATTERN, mergeable_ranks=known, special_tokens={}), pieces, spelled, first,
        pa.array([f"{i}{mark}" for mark in ",|;" for i in ids]))


def cut_windows(pair: TokenizerPair, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of windows in each text, each window's number among the different ones, and these: all tokens, and their sizes."""
    spaced = np.array([t[:1] == b" " for t in pair.token_bytes])
    sizes = np.array([len(t) for t in pair.token_bytes])
    in_text = [np.array([len(x) for x in side]) for side in (a, b)]
    a, b = np.concatenate(a), np.concatenate(b)
    if not len(a):
        return np.zeros(len(in_text[0]), np.int32), *(np.zeros(0, np.int32) for _ in range(3))
    at, bt = (np.cumsum(sizes[x]) - sizes[x] for x in (a, b))  # first byte of each token; both sides spell the same bytes
    shared = np.zeros(at[-1] + sizes[a[-1]], bool)
    shared[bt[spaced[b]]] = True
    cut = spaced[a] & shared[at]
    text_starts = (np.cumsum(in_text[0]) - in_text[0])[in_text[0] > 0]
    cut[text_starts] = True
    a_cuts = np.flatnonzero(cut)
    shared[:] = False
    shared[at[a_cuts]] = True
    b_cuts = np.flatnonzero(shared[bt])
    a_ends, b_ends = np.append(a_cuts[1:], len(a)), np.append(b_cuts[1:], len(b))
    tokens = np.empty(len(a) + len(b), np.int32)
    tokens[np.arange(len(a)) + np.repeat(b_cuts, a_ends - a_cuts)] = a
    tokens[np.arange(len(b)) + np.repeat(a_ends, b_ends - b_cuts)] = b
    spelled, ends = tokens.tobytes(), (4 * (a_ends + b_ends)).tolist()
    known: dict[bytes, int] = {}
    window = [known.setdefault(spelled[i:j], len(known)) for i, j in zip([0, *ends], ends)]
    per_text = np.zeros(len(in_text[0]), np.int32)
    per_text[in_text[0] > 0] = np.diff(np.append(np.searchsorted(a_cuts, text_starts), len(a_cuts)))
    return per_text, np.array(window, np.int32), np.frombuffer(b"".join(known), np.int32), np.array([len(k) // 4 for k in known], np.int32)


@dataclass(frozen=True)
class WindowAlignment:
    """Links between tokens that overlap, and the groups between bytes where tokens of both sides end."""

    window: np.ndarray  # of each link
    pairs: np.ndarray  # of each link: A's id in the upper half, B's in the lower
    a: np.ndarray  # tokens of each window
    b: np.ndarray
    groups: np.ndarray
    text: pa.Array  # groups as "a1,a2|b1;", one after the other


def align_windows(pair: TokenizerPair, tokens: np.ndarray, sizes: np.ndarray) -> WindowAlignment:
    length, window = np.array([len(t) for t in pair.token_bytes]), np.repeat(np.arange(len(sizes)), sizes)
    is_b = tokens >= pair.first_piece
    a, b = tokens[~is_b], tokens[is_b]
    a_ends, b_ends = np.cumsum(length[a]), np.cumsum(length[b])
    ends = np.union1d(a_ends, b_ends)
    i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    both = (a_ends[i] == ends) & (b_ends[j] == ends)
    of_link, cuts = window[~is_b][i], ends[both]
    last = np.zeros(len(tokens), np.int64)
    last[np.flatnonzero(~is_b)[i[both]]] = 1
    last[np.flatnonzero(is_b)[j[both]]] = 2
    group = np.empty(len(tokens), np.int64)
    group[~is_b], group[is_b] = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    order = np.argsort(2 * group + is_b, kind="stable")
    names = pair.names.take(pa.array((tokens + last * len(length))[order]))
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    count = len(sizes)
    return WindowAlignment(
        of_link, a[i].astype(np.int64) << 32 | (b[j] - pair.first_piece), np.bincount(window[~is_b], minlength=count), np.bincount(window[is_b], minlength=count),
        np.bincount(of_link[both], minlength=count), pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), names), ""))


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B), one row for each text.

    Texts are encoded with a space in front; names of special tokens in them are plain text. ``groups`` lists the ids
    between common ends, as ``a1,a2|b1;a3|b2,b3``. ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` of
    groups, and ``n_links`` of overlapping tokens. A pair's count is the number of links it has in all texts:
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts the links whose pair is the most frequent
    one of its B token, ties included.

    Null and empty texts, and texts that the tokens of A or B do not spell byte by byte, have zeros and no groups.
    Repeated rows and ids each count. Columns other than the id are not returned. The two files are read where this
    function is called, and their contents, a few MB, are sent to the tasks.
    """
    with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), pieces.read()))
    ids = T.ArrayType(docs.schema[id_col].dataType)
    ints, longs = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
    packed = T.BinaryType()  # compressed, as these pass through a shuffle
    kinds = {"ids": ids, "per_text": ints, "pairs": longs, "counts": longs, "windows": packed, "tokens": packed, "sizes": packed}
    encoded = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*files.value)
        for part in blocks(batches, text_col, block_bytes):
            sides = [pair.encode(text.as_py()) for text in part.column(text_col)]
            found = cut_windows(pair, [a for a, _ in sides], [b for _, b in sides])
            aligned = align_windows(pair, *found[2:])
            pairs, place = np.unique(aligned.pairs, return_inverse=True)
            uses = np.bincount(found[1], minlength=len(found[3]))
            counts = np.bincount(place, uses[aligned.window], len(pairs)).astype(np.int64)
            arrays = [part.column(id_col), *(pa.array(x) for x in (found[0], pairs, counts))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays]
            yield pa.RecordBatch.from_arrays([*lists, *(pa.array([zstandard.compress(x.tobytes())]) for x in found[1:])], names=encoded.names)

    table = saved(docs.select(id_col, text_col).mapInArrow(encode, encoded).withColumn("block", F.monotonically_increasing_id()), "token-windows")
    seen = table.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    of_piece = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # at most one row for each token of A
    totals = seen.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == F.max("total").over(of_piece))
    answers = seen.select("block", "pair").join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("answers"))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = T.StructType([docs.schema[id_col], *(T.StructField(n, T.LongType()) for n in names), T.StructField("groups", T.StringType())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*files.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name).slice(k, 1).flatten() for name in ("ids", "per_text", "answers")}
                windows, tokens, sizes = (np.frombuffer(zstandard.decompress(batch.column(n)[k].as_py()), np.int32) for n in ("windows", "tokens", "sizes"))
                aligned = align_windows(pair, tokens, sizes)
                pairs, total, best = (x.to_numpy(zero_copy_only=False) for x in row["answers"].flatten())
                order = np.argsort(pairs)
                place = order[np.searchsorted(pairs, aligned.pairs, sorter=order)] if len(pairs) else order
                sums = [aligned.a, aligned.b, aligned.groups, np.bincount(aligned.window, minlength=len(sizes))]
                for value in (best.astype(np.int64), total):
                    all_links = np.concatenate([[0], np.cumsum(value[place])])
                    link_ends = np.cumsum(sums[3])
                    sums.append(all_links[link_ends] - all_links[link_ends - sums[3]])
                bounds = np.concatenate([[0], np.cumsum(row["per_text"].to_numpy())])
                columns = [np.diff(np.concatenate([[0], np.cumsum(x[windows])])[bounds]) for x in sums]
                groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), aligned.text.take(pa.array(windows))), "")
                yield pa.RecordBatch.from_arrays([row["ids"], *(pa.array(x.astype(np.int64)) for x in columns), pc.utf8_rtrim(groups, ";")], names=result.names)

    return table.drop("pairs", "counts").join(answers, "block", "left").drop("block").mapInArrow(finish, result)


def document_token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_corpus(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
