"""Byte-level BPE encoding and decoding of whole document texts.

Spark spreads the documents; each task splits its texts into pre-tokens and hands those it does
not remember to an in-process DuckDB. There a recursive query keeps one row per word, its tokens
written as one character each, finds each word's pair of lowest rank with the merge table and
replaces it, leftmost first, until no pair can merge. Decoding joins ids with the vocabulary and
puts the tokens end to end.

Defined results: a null text counts as empty and has no tokens; repeated rows each get a row;
an empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import compress

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: How a text is split before merging; no merge crosses these borders.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that may begin a white-space character or another one that ends no run of blanks.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
#: ASCII letters, and the ASCII characters that end a run of letters.
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_NO_LETTER = ~_LETTER & (np.arange(256) < 128)
#: Bytes of distinct words in one recursive query, which bounds its memory.
WORD_BYTES_PER_QUERY = 100_000
#: Words whose ids a task remembers; beyond that it forgets those that came only once.
REMEMBERED = 200_000
#: Bytes of text that are encoded at once. An executor holds the pieces of so much text for each of its tasks.
TEXT_PER_ROUND = 1_000_000

ENCODE_SQL = """
WITH RECURSIVE step(word, text, done) AS (
  SELECT word, text, false FROM words
  UNION ALL (
  WITH live AS (SELECT word, text, string_split(text, '') AS ids FROM step WHERE NOT done),
  pairs AS (SELECT word, unnest(ids[:-2]) || unnest(ids[2:]) AS pair, unnest(range(len(ids) - 1)) AS place FROM live),
  best AS (
    SELECT word, min(merged) AS merged, arg_min(pair, merged::BIGINT << 32 | place) AS pair
    FROM pairs JOIN merges USING (pair) GROUP BY word)
  SELECT word, CASE WHEN pair IS NULL THEN text ELSE replace(text, pair, chr(merged)) END, pair IS NULL
  FROM live LEFT JOIN best USING (word)))
SELECT text FROM step WHERE done ORDER BY word
"""

DECODE_SQL = "SELECT token FROM ids LEFT JOIN vocabulary USING (id) ORDER BY place"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _joined(parts: pa.LargeBinaryArray, firsts: np.ndarray) -> pa.LargeBinaryArray:
    """The parts from each of firsts up to the next one, end to end."""
    ends = np.frombuffer(parts.buffers()[1], np.int64)[firsts]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(firsts) - 1, [None, pa.py_buffer(ends), parts.buffers()[2]])


def _letters(ids: np.ndarray) -> str:
    """One character for each id, in the order of the ids, without the zero character and surrogates."""
    codes = ids.astype("<u4") + 0x800
    return (codes + 0x800 * (codes >= 0xD800).astype("<u4")).tobytes().decode("utf-32-le")


def _ids(letters: str) -> np.ndarray:
    """The ids that _letters wrote."""
    codes = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    return codes - 0x800 - 0x800 * (codes >= 0xE000).astype("<u4")


class Codec:
    """Encodes and decodes distinct words with the tables of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        merges = np.array([(a, b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                           if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None], np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        #: The row of each remembered word, in order; the rows' packed ids and decoded bytes; whether the word came again in a later round.
        self.known: dict[str, int] = {}
        self.ids = self.decoded = pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        pairs = _letters(merges[:, :2].ravel())
        self._register("m", pair=[pairs[k : k + 2] for k in range(0, len(pairs), 2)], merged=pa.array(map(ord, _letters(merges[:, 2])), pa.int32()))
        self._register("v", id=pa.array(ranks.values(), pa.int32()), token=pa.array(ranks, pa.binary()))
        self.db.execute("CREATE TABLE merges AS FROM m")
        self.db.execute("CREATE TABLE vocabulary AS FROM v")

    def _register(self, name: str, **columns) -> None:
        self.db.register(name, pa.table(columns))

    def encode(self, words: list[bytes]) -> pa.LargeBinaryArray:
        """Packed token ids of each word."""
        out = [pa.array([], pa.large_binary())]
        first, sizes = 0, np.cumsum([0, *map(len, words)])
        while first < len(words):
            last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + WORD_BYTES_PER_QUERY, "right")) - 1)
            out.append(self._encode(words[first:last]))
            first = last
        return pa.concat_arrays(out)

    def _encode(self, words: list[bytes]) -> pa.LargeBinaryArray:
        letters = _letters(self.of_byte[np.frombuffer(b"".join(words), np.uint8)])
        ends = np.cumsum([0, *map(len, words)]).tolist()
        self._register("words", word=np.arange(len(words), dtype=np.int32), text=[letters[a:b] for a, b in zip(ends, ends[1:])])
        texts = [text for text, in self.db.execute(ENCODE_SQL).fetchall()]
        ends = 4 * np.cumsum([0, *map(len, texts)])
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(_ids("".join(texts)))])

    def decode(self, packed: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The bytes that each list of packed token ids stands for; ids outside the vocabulary give nothing."""
        all_ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
        self._register("ids", place=np.arange(len(all_ids), dtype=np.int32), id=all_ids)
        tokens = self.db.sql(DECODE_SQL).to_arrow_table().column(0).cast(pa.large_binary()).combine_chunks()
        return _joined(tokens, np.cumsum([0, *pc.divide(pc.binary_length(packed), 4).to_pylist()]))

    def look_up(self, pieces: list[str]) -> pa.LargeListArray:
        """The rows of `ids` and `decoded` that hold each piece's words; new words are learned first."""
        rows = np.array([self.known.get(piece, -1) for piece in pieces], np.int32)
        is_known = rows >= 0
        words = [self._split(pieces[k]) for k in np.flatnonzero(~is_known).tolist()]
        self.again[rows[is_known]] = True
        self._learn({word for row in words for word in row}.difference(self.known))
        n_words = np.ones(len(pieces), np.int64)
        n_words[~is_known] = list(map(len, words))
        of_known = np.repeat(is_known, n_words)
        found = np.empty(len(of_known), np.int32)
        found[of_known] = rows[is_known]
        found[~of_known] = [self.known[word] for row in words for word in row]
        return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(n_words)), found)

    def _split(self, piece: str) -> list[str]:
        letters = piece[1:] if piece[0] == " " else piece
        return [piece] if letters.isascii() and letters.isalpha() else self.split.findall(piece)

    def _learn(self, words: set[str]) -> None:
        if words:
            tokens = [word for word in words if word.encode() in self.ranks]  # a word that is a token is not taken apart
            others = list(words.difference(tokens))
            ids = pa.concat_arrays([pa.array([self.ranks[word.encode()].to_bytes(4, "little") for word in tokens], pa.large_binary()),
                                    self.encode([word.encode() for word in others])])
            self.known.update(zip(tokens + others, range(len(self.known), len(self.known) + len(words))))
            self.ids, self.decoded = pa.concat_arrays([self.ids, ids]), pa.concat_arrays([self.decoded, self.decode(ids)])
            self.again = np.append(self.again, np.zeros(len(words), bool))

    def forget(self) -> None:
        """Where more is remembered than REMEMBERED, keep only words that came again, or none if these are many."""
        if len(self.known) > REMEMBERED:
            kept = self.again if 2 * self.again.sum() < REMEMBERED else np.zeros(len(self.again), bool)
            self.known = {word: row for row, word in enumerate(compress(self.known, kept.tolist()))}
            self.ids, self.decoded = self.ids.filter(pa.array(kept)), self.decoded.filter(pa.array(kept))
            self.again = np.zeros(len(self.known), bool)

    def close(self) -> None:
        """Give all memory back."""
        self.db.close()
        self.known.clear()
        self.ids = self.decoded = None
        pa.default_memory_pool().release_unused()


def pieces_of(texts: pa.LargeBinaryArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts cut before each blank that belongs to the next word and after runs of letters, which no word crosses.

    Returns all pieces, and the number of pieces before each text and at the end.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[: max(len(data) - 1, 0)] = (data[:-1] == 32) & ~_MAYBE_SPACE[data[1:]]
    begins[1 : len(data)] |= _LETTER[data[:-1]] & _NO_LETTER[data[1:]]
    begins[edges] = True
    bounds = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(bounds, edges)


def _rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.LargeBinaryArray]]:
    """Keys and texts of a few documents at a time."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + TEXT_PER_ROUND, "right")))
            yield batch.column(0)[first:last], texts[first:last]
            first = last


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Columns: doc_id, n_tokens, token_ids (packed little-endian unsigned 32-bit integers, as
    numpy.frombuffer(ids, "<u4") reads them) and decoded (the bytes the ids stand for).
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # one vocabulary, of fixed size
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for keys, texts in _rounds(batches):
            pieces, firsts = pieces_of(texts)
            pieces = pieces.dictionary_encode()
            codec.forget()
            words = codec.look_up(pieces.dictionary.to_pylist()).take(pieces.indices)
            firsts = words.offsets.to_numpy()[firsts]
            ids, decoded = [_joined(parts.take(words.values), firsts).cast(pa.binary()) for parts in (codec.ids, codec.decoded)]
            n_tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([keys, n_tokens, ids, decoded], schema=schema)
        # The worker goes on to other tasks, which need the memory.
        codec.close()

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary, decoded binary")
