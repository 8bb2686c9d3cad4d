"""SentencePiece encoding and decoding of long texts, with a bounded window."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.words import mix, powers_of_base
from riverbed.session import table_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters read between two attempts to commit ids.
STRIDE = 256
#: Words up to this length are searched side by side, and texts in groups of about so many characters.
SHORT, GROUP = 24, 1 << 21
#: Texts that a task takes from Spark at once.  Their ids take more room than they do.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_LETTER = re.compile("[A-Za-zÀ-ɏ]")


class Pieces:
    """Pieces of a byte-pair model with byte fallback.

    A sequence of pieces is the model's encoding of a text exactly if each piece
    on its own and each adjacent pair is.  So every prefix of the text has one
    last piece, found from those of earlier prefixes as in a Viterbi search:
    the piece that forms a valid pair with the last piece before it.
    """

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_file=model)
        self.names = [known.id_to_piece(i) for i in range(known.get_piece_size())]
        self.bytes = [known.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(len(self.names)) if not (
            known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: known.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.ids = {name: i for name, i in self.ids.items() if self.merged(name) == [name]}
        #: What each piece adds to a decoded text.
        self.data = [b"" if known.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(self.names)]
        for code, i in enumerate(self.bytes):
            self.data[i] = bytes([code])
        #: The longest piece that ends with three given characters.
        self.reach: dict[str, int] = {}
        for name in self.ids:
            self.reach[name[-3:]] = max(len(name), self.reach.get(name[-3:], 0))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.kinds = self._cuts()
        names = list(self.ids)
        keys = _hashes("".join(names), np.cumsum([0, *map(len, names)]))
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.ids.values()), np.int64)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        #: The same by a hash of the three characters, for many words at once.
        self.reach_of = np.full(1 << 16, 2, np.uint8)
        tails = [name for name in names if len(name) > 2]
        codes = np.frombuffer("".join(name[-3:] for name in tails).encode("utf-32-le"), np.uint32).reshape(-1, 3)
        np.maximum.at(self.reach_of, _tail(codes[:, 0], codes[:, 1], codes[:, 2]), [len(name) for name in tails])
        self.pair_keys, self.pair_valid = np.array([-1]), np.array([False])
        self.sizes = np.array([len(data) for data in self.data])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_data = np.frombuffer(b"".join(self.data), np.uint8)

    def _cuts(self) -> np.ndarray:
        """The kind of each character of the first plane; a text may be cut where kinds change.

        0 is a space, which belongs to what follows.  Latin letters are a kind of
        their own unless a piece of the model mixes them with others.  A model
        with a space inside its pieces can't be cut at all.
        """
        kinds = np.ones(1 << 16, np.uint8)
        kinds[ord(SPACE)] = 0
        letters = [code for code in range(0x250) if _LETTER.match(chr(code))]
        mixed = any(len({bool(_LETTER.match(char)) for char in name.lstrip(SPACE)}) > 1 for name in self.ids)
        if not mixed:
            kinds[letters] = 2
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            kinds[:] = 1
        return kinds

    def merged(self, text: str) -> list[str]:
        """A short text's pieces: join the best-scored neighbours until none is a piece."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _pair(self, first: int, second: int) -> bool:
        """Whether two pieces stay apart when the text of both is encoded."""
        if first < 0 or second < 0:  # a character without a piece joins with nothing
            return True
        names = [self.names[first], self.names[second]]
        valid = self.pairs[first, second] = self.merged("".join(names)) == names
        return valid

    def stream(self, text: str) -> Iterator[int]:
        """The ids of ``text``, given out as soon as no later character can change them.

        ``last`` holds the last piece of each prefix since the newest committed
        boundary.  A later piece can start only within the longest piece's
        length of the end; once the paths back from all those places meet in
        one boundary, the ids before it are final and are dropped here.
        """
        ids, longest, reach, pairs = self.ids.get, self.longest, self.reach.get, self.pairs.get
        last, lengths = [0], [0]
        base = 0  # the boundary's place in the text; last[0] is the piece before it
        for end in range(1, len(text) + 1):
            here = end - base
            for length in range(min(reach(text[max(0, end - 3):end], 2), here), 0, -1):
                piece = ids(text[end - length:end])
                if piece is None:
                    if length > 1:
                        continue
                    piece = -1 - ord(text[end - 1])
                if length == end:
                    break
                before = last[here - length]
                valid = pairs((before, piece))
                if valid or valid is None and self._pair(before, piece):
                    break
            last.append(piece)
            lengths.append(length)
            if here >= STRIDE and end % STRIDE == 0:
                paths = set(range(here - longest + 1, here + 1))
                while len(paths) > 1:
                    at = max(paths)
                    paths.remove(at)
                    paths.add(at - lengths[at])
                boundary = paths.pop()
                yield from self._path(last, lengths, boundary)
                base += boundary
                del last[:boundary], lengths[:boundary]
                lengths[0] = 0
        yield from self._path(last, lengths, len(last) - 1)

    def _path(self, last: list[int], lengths: list[int], at: int) -> Iterator[int]:
        path = []
        while at > 0:
            path.append(last[at])
            at -= lengths[at]
        for piece in reversed(path):
            if piece >= 0:
                yield piece
            else:
                yield from (self.bytes[b] for b in chr(-1 - piece).encode("utf-8", "surrogatepass"))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null and empty texts have none.

        All paths meet at a cut, so the words between cuts are encoded on their
        own: each distinct word of a group of texts once.
        """
        group: list[str] = []
        size = 0
        for at, text in enumerate(texts, 1):
            group.append(SPACE + text.replace(" ", SPACE) if text else "")
            size += len(group[-1])
            if size >= GROUP or at == len(texts):
                yield from self._encode_group("".join(group), np.cumsum([0, *map(len, group)]))
                group, size = [], 0

    def _encode_group(self, text: str, bounds: np.ndarray) -> Iterator[np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds.take(codes, mode="clip")
        cut = np.zeros(len(codes) + 1, bool)
        cut[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 0)
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        if len(edges) < 2:
            yield from ([np.empty(0, np.int32)] * (len(bounds) - 1))
            return
        _, first, which = np.unique(_hashes(codes, edges), return_index=True, return_inverse=True)
        ids, counts = self._encode_words(text, codes, edges[first], edges[first + 1])
        sizes = counts[which]
        offsets = np.cumsum(counts) - counts
        ends = np.cumsum(sizes)
        out = ids[np.repeat(offsets[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        words = np.searchsorted(edges, bounds)
        yield from np.split(out, np.append(0, ends)[words[1:-1]])

    def _encode_words(self, text: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has.

        The same search as in ``stream``, for all short words at once: step by
        step each word's prefix of that length gets its last piece.
        """
        lengths = ends - starts
        short = np.flatnonzero(lengths <= SHORT)
        short = short[np.argsort(-lengths[short], kind="stable")]
        last = np.zeros((SHORT + 1, len(short)), np.int64)
        steps = np.zeros((SHORT + 1, len(short)), np.int64)
        sums, inverse = _sums(codes)
        reach = np.full(len(codes) + 1, 2, np.uint8)
        reach[3:] = self.reach_of[_tail(codes[:-2], codes[1:-1], codes[2:])]
        at = starts[short]
        for here in range(1, SHORT + 1):
            left = np.arange(np.count_nonzero(lengths[short] >= here))
            last[here, left] = -1  # stays so for a character without a piece: left to stream
            reached = np.minimum(reach[at[left] + here], here)
            for length in range(min(self.longest, here), 0, -1):
                tried = left[(reached[left] >= length) & (steps[here, left] == 0)]
                begin = at[tried] + here - length
                pieces = self._ids((sums[begin + length] - sums[begin]) * inverse[begin])
                found = np.flatnonzero(pieces >= 0)
                if length < here:
                    before = last[here - length, tried[found]]
                    found = found[(before >= 0) & self._valid(before, pieces[found])]
                last[here, tried[found]], steps[here, tried[found]] = pieces[found], length
        counts = np.zeros(len(starts), np.int64)
        place = np.arange(len(short))
        path, rest = [], lengths[short].copy()
        odd = (last < 0).any(axis=0)
        rest[odd] = 0
        while rest.any():
            path.append(np.where(rest > 0, last[rest, place], -1))
            rest -= np.where(rest > 0, steps[rest, place], 0)
        paths = np.array(path, np.int64).reshape(len(path), len(short))[::-1].T
        counts[short] = np.count_nonzero(paths >= 0, axis=1)
        others = np.flatnonzero(counts == 0)
        streamed = [np.fromiter(self.stream(text[starts[i]:ends[i]]), np.int32) for i in others]
        counts[others] = [len(found) for found in streamed]
        offsets = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int32)
        done = counts[short] * ~odd
        ids[np.repeat(offsets[short] - np.cumsum(done) + done, done) + np.arange(done.sum())] = paths[~odd][paths[~odd] >= 0]
        for i, found in zip(others, streamed):
            ids[offsets[i]:offsets[i] + len(found)] = found
        return ids, counts

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces with some hashes, or -1."""
        hashes = mix(hashes)
        ids = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        ids[maybe] = np.where(self.keys[at] == hashes[maybe], self.key_ids[at], -1)
        return ids

    def _valid(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces stays apart; new pairs are tried once and remembered."""
        keys = first * len(self.names) + second
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        new = np.unique(keys[(self.pair_keys[at] != keys) & (first >= 0)])
        if len(new):
            valid = [self._pair(*divmod(key, len(self.names))) for key in new.tolist()]
            where = np.searchsorted(self.pair_keys, new)
            self.pair_keys = np.insert(self.pair_keys, where, new)
            self.pair_valid = np.insert(self.pair_valid, where, valid)
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return self.pair_valid[at]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of some ids, without the space that encoding puts first."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        data = self.all_data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()
        return data.removeprefix(b" ")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


def _tail(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return ((first * np.uint32(31) + second) * np.uint32(2654435761) + third * np.uint32(40503)) >> np.uint32(16)


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which any stretch's hash follows, and what to multiply by at its start."""
    powers, inverse = powers_of_base(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[:-1], out=sums[1:])
    return sums, inverse


def _hashes(text: str | np.ndarray, edges: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) if isinstance(text, str) else text
    sums, inverse = _sums(codes)
    return mix((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]])


def encode_pieces(docs: DataFrame, model: str, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add the SentencePiece ids of each text, and whether they decode to the same text.

    ``model`` is the path of a byte-pair model with byte fallback.  It is read
    here and sent to the tasks, as its size doesn't depend on the texts.  The
    ids equal those of the SentencePiece library, whatever the length of the
    text.  ``into`` (replaced if the table has it) holds ``ids`` and
    ``restored``; null and empty texts have no ids and count as restored.  A
    text with the character that stands for a space comes back with a space.

    A session that hands tasks more than ``BATCH_ROWS`` rows at once is set to
    that number, so that long texts and their ids fit beside each other.
    """
    settings = docs.sparkSession.conf
    if not 0 < int(settings.get(_BATCH_SETTING)) <= BATCH_ROWS:
        settings.set(_BATCH_SETTING, BATCH_ROWS)
    held = docs.sparkSession.sparkContext.broadcast(Pieces(model))

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = held.value
        for texts in batches:
            ids = list(pieces.encode(texts))
            restored = [pieces.decode_bytes(found) == (text or "").encode("utf-8", "surrogatepass")
                        for found, text in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "restored": restored})

    return docs.withColumn(into, F.pandas_udf(encode, "ids array<int>, restored boolean")(text))


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text of a column of ids; a null list gives null."""
    held = docs.sparkSession.sparkContext.broadcast(Pieces(model))

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series([None if found is None else held.value.decode(found) for found in lists], dtype=object)

    return docs.withColumn(into, F.pandas_udf(decode, "string")(ids))


def run_encode_documents(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Ids of every text of ``documents``; the model is by default the one in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    encoded = encode_pieces(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.restored",
                          "pieces.ids")
