"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.words import mix, powers_of_base
from riverbed.session import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters searched side by side; a longer text is searched on its own.
GROUP = 1 << 20
#: Bytes up to which a word's ranks are scanned; longer ones would take quadratic time.
SHORT = 256
#: What may follow an apostrophe as a word of its own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Letters and numbers that Unicode 16 added, first and last of each range.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0))
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))

_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_NONE = np.iinfo(np.int32).max


def _character_kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kinds[code] = {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(code))[0], _OTHER)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = _SPACE
    for kind, ranges in ((_LETTER, NEW_LETTERS), (_NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            kinds[first:last + 1] = kind
    return kinds


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the tokenizer's file: itself if it can be seen."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in seen else next(hidden)) for byte in range(256)]


class BytePairs:
    """The merges and the vocabulary of a byte-level tokenizer file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            settings = json.load(source)
        known = settings["model"]["vocab"]
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        characters = _byte_characters()
        byte_of = {character: byte for byte, character in enumerate(characters)}
        data = {known[name]: bytes(map(byte_of.get, name)) for name in known if name not in special}
        data.update({number: name.encode() for name, number in special.items()})
        self.data = [data.get(number, b"") for number in range(max(data) + 1)]
        self.sizes = np.array([len(d) for d in self.data])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_data = np.frombuffer(b"".join(self.data), np.uint8)
        self.special = special
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")"
                                   if special else "(?!)")
        self.byte_ids = np.array([known[character] for character in characters], np.int64)
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in settings["model"]["merges"]]
        keys = np.array([known[a] * len(self.data) + known[b] for a, b in merges], np.int64)
        #: The id that the merge of each rank makes.
        self.merged = np.array([known[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[_slots(self.keys)] = True
        self.kinds = _character_kinds()

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text.  The name of a special token in a text becomes its id."""
        parts = [self.specials.split(text or "") for text in texts]
        found = self._encode_plain([part for split in parts for part in split[::2]])
        for split in parts:
            ids = [next(found) if at % 2 == 0 else np.array([self.special[part]]) for at, part in enumerate(split)]
            yield ids[0] if len(ids) == 1 else np.concatenate(ids)

    def _encode_plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        group: list[str] = []
        size = 0
        for at, text in enumerate(texts, 1):
            group.append(text)
            size += len(text)
            if size >= GROUP or at == len(texts):
                yield from self._encode_group(group)
                group, size = [], 0

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Encode each distinct word of some texts once, and put the ids where the words stand."""
        text = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        if not text:
            yield from ([np.empty(0, np.int64)] * len(texts))
            return
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edges = self.word_edges(codes, bounds)
        powers, inverse = powers_of_base(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers[:-1], out=sums[1:])
        hashes = mix((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]])
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        places = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=places[1:])
        data = np.frombuffer(text.encode(), np.uint8)
        ids, counts = self._encode_words(data, places[edges[first]], places[edges[first + 1]])
        sizes = counts[which]
        ends = np.cumsum(sizes)
        offsets = np.cumsum(counts) - counts
        out = ids[np.repeat(offsets[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        yield from np.split(out, np.append(0, ends)[np.searchsorted(edges, bounds[1:-1])])

    def word_edges(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start, and the end of the last one.

        Runs of letters, numbers and other characters are words, with the one
        blank before them.  Further white space is a word of its own, and so is
        an ending such as ``'s`` that no blank or other sign precedes.
        """
        kinds = self.kinds[codes]
        start = np.zeros(len(codes) + 1, bool)
        start[1:-1] = kinds[1:] != kinds[:-1]
        start[bounds] = False
        after = np.flatnonzero(start)
        after = after[kinds[after - 1] == _SPACE]
        start[after - 1] = True
        start[after[codes[after - 1] == 32]] = False
        start[bounds] = True
        quotes = np.flatnonzero(start[:-1] & (codes == ord("'")))
        limits = bounds[np.searchsorted(bounds, quotes, "right")]
        for ending in ENDINGS:
            fits = quotes + 1 + len(ending) <= limits
            for place, letter in enumerate(ending, 1):
                fits[fits] = codes[quotes[fits] + place] == ord(letter)
            start[quotes[fits] + 1] = False
            start[quotes[fits] + 1 + len(ending)] = True
        return np.flatnonzero(start)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        lengths = ends - starts
        counts = np.zeros(len(starts), np.int64)
        done = []
        order = np.argsort(lengths, kind="stable")
        for words in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length = lengths[words[0]]
            if length <= SHORT:
                done += self._merge(words, self.byte_ids[data[starts[words][:, None] + np.arange(length)]])
            else:
                done += [(np.array([word]), self._merge_long(self.byte_ids[data[starts[word]:ends[word]]])[None])
                         for word in words]
        for words, parts in done:
            counts[words] = parts.shape[1]
        offsets = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int64)
        for words, parts in done:
            ids[offsets[words][:, None] + np.arange(parts.shape[1])] = parts
        return ids, counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merge of neighbours, or a number above all ranks."""
        keys = left * len(self.data) + right
        ranks = np.full(keys.shape, _NONE, np.int32)
        maybe = np.nonzero(self.maybe[_slots(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        ranks[maybe] = np.where(self.keys[at] == keys[maybe], self.ranks[at], _NONE)
        return ranks

    def _merge(self, words: np.ndarray, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length side by side, a row each; give out those that are finished.

        Each step finds every row's least rank, deletes the boundary there and
        looks up the ranks of the new part with its neighbours, so that all
        rows get shorter by one.
        """
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(ranks)), at]
            finished = least == _NONE
            if finished.any():
                yield words[finished], parts[finished]
                words, parts, ranks, at, least = (a[~finished] for a in (words, parts, ranks, at, least))
                if not len(words):
                    return
            rows = np.arange(len(words))
            parts[rows, at] = self.merged[least]
            width = parts.shape[1] - 1
            parts = parts[np.arange(width + 1) != at[:, None] + 1].reshape(len(words), width)
            ranks = ranks[np.arange(width) != at[:, None]].reshape(len(words), width - 1)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 1)
            ranks[before, at[before] - 1] = self._ranks(parts[before, at[before] - 1], parts[before, at[before]])
            ranks[after, at[after]] = self._ranks(parts[after, at[after]], parts[after, at[after] + 1])
        yield words, parts

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The same for one long word, with its ranks in a heap."""
        found = self._ranks(parts[:-1], parts[1:])
        heap = [(int(found[at]), int(at)) for at in np.flatnonzero(found != _NONE)]
        heapq.heapify(heap)
        ids, ranks = parts.tolist(), found.tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        ranks.append(_NONE)
        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[gone] = int(self.merged[rank]), -1, _NONE
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self._rank(ids[left], ids[right]) if right < len(ids) else _NONE
                    if ranks[left] != _NONE:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([number for number in ids if number >= 0])

    def _rank(self, left: int, right: int) -> int:
        key = left * len(self.data) + right
        at = int(np.searchsorted(self.keys, key))
        return int(self.ranks[at]) if at < len(self.keys) and self.keys[at] == key else _NONE

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        data = self.all_data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])]
        return data.tobytes().decode("utf-8", "replace")


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def encode_byte_pairs(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "tokens",
                      decoded: str | None = None) -> DataFrame:
    """Add the byte-level BPE ids of each text, packed as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer's JSON file.  It is read here and
    sent to the tasks, as its size doesn't depend on the texts.  The ids equal
    those of the tokenizers library without special tokens added; the name of a
    special token within a text becomes that token.  Null and empty texts get
    an empty value, and ``into`` is replaced if the table has it.

    ``numpy.frombuffer(tokens, "<u4")`` gives the ids of a row, and four bytes
    are one id.  ``decoded`` names one more column, for the text that the ids
    give back.  Each distinct word of a group of texts is encoded once, however
    often it stands there.
    """
    held = docs.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = held.value
        for texts in batches:
            rows = [(ids.astype("<u4").tobytes(), pairs.decode(ids) if decoded else None) for ids in pairs.encode(texts)]
            yield pd.DataFrame(rows, columns=["tokens", "decoded"], dtype=object)

    found = docs.withColumn("_pairs", F.pandas_udf(encode, "tokens binary, decoded string")(text)).withColumn(
        into, F.col("_pairs.tokens"))
    return (found.withColumn(decoded, F.col("_pairs.decoded")) if decoded else found).drop("_pairs")


def decode_byte_pairs(docs: DataFrame, tokenizer: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Add the text of packed ids; a null value gives null."""
    held = docs.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([None if ids is None else held.value.decode(np.frombuffer(ids, "<u4")) for ids in packed],
                            dtype=object)

    return docs.withColumn(into, F.pandas_udf(decode, "string")(tokens))


def run_byte_pair_report(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document.

    The tokenizer is by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return encode_byte_pairs(docs, tokenizer, decoded="decoded").select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
