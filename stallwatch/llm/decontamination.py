"""Detect benchmark questions and answers in training text using an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from stallwatch.llm.arrays import lengths_to_offsets, merge_ranges
from stallwatch.llm.frames import map_texts, read_table, utf8, row_as_struct
from stallwatch.llm.words import ALPHANUMERIC_RULE, TokenizedTexts
from stallwatch.workspace import drop_materialized, materialize

WINDOW_WORDS = 10
AUTOMATON_TEXT_BYTES = 1 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
_SCAN_RESULT_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find the spans of each document that match a `window`-word n-gram of a benchmark item.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer. A
    field shorter than `window` must match in full. Matching ignores ASCII case, whitespace and
    ASCII punctuation.

    All n-grams are loaded into one automaton, and each text is scanned once, without a shuffle. A
    task needs about 500 bytes of memory per byte of benchmark, so a benchmark larger than
    `automaton_text_bytes` is split across several scans, with the same result.

    Returns each input row as the struct `row`, with `n_words`, `n_hit`, the distinct `item_ids` as
    sorted strings, and the matched `spans`: half-open ranges, as both word indices and code point
    offsets in the original text. A null or empty text, in either table, has no words. An item with
    a null id still produces matches but is omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*map(utf8, fields))).alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.length("text") + zeroifnull(F.length("item_id")) + 1)
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / automaton_text_bytes)

    def scan_shard(shard_id: int) -> Column:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        texts = [(item_id, bytes(text)) for item_id, text in shard.distinct().collect()]
        return map_texts(
            "row.text",
            lambda: _ContaminationScanner(texts, window),
            _SCAN_RESULT_SCHEMA,
        )

    scanned = docs.select(row_as_struct(docs)).withColumn("found", scan_shard(0))
    materialized = scanned
    for shard_id in range(1, num_shards):
        previous = materialized
        materialized = materialize(scanned)
        drop_materialized(previous)
        scanned = materialized.select(
            "row",
            _merge_scan_results(col("found"), scan_shard(shard_id)).alias("found"),
        )
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "found.spans", zero, lambda acc, s: acc + s["end_word"] - s["first_word"]
    )
    return scanned.select("row", "found.*", n_hit.alias("n_hit"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents with no `find_contamination` match, keeping the input schema."""
    return (
        find_contamination(docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matched words and matched benchmark items for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


class _NormalisedText(TokenizedTexts):
    """Normalized words joined into `text`, one character per byte.

    `spaces` holds the offset of the space before each word.
    """

    def __init__(self, texts: Sequence[bytes]):
        super().__init__(texts, ALPHANUMERIC_RULE)
        keep_mask = np.frombuffer(
            self.data.tobytes().translate(ALPHANUMERIC_RULE), bool
        ).copy()
        keep_mask[0] = keep_mask[self.ends] = True
        self.spaces = lengths_to_offsets(self.ends - self.starts + 1)
        chars = self.data[keep_mask]
        chars[self.spaces] = ord(" ")
        self.text = chars.tobytes().decode("latin-1")

    def passage(self, first_word: int, end_word: int) -> str:
        """Return a range of words, padded with a space on each side so only whole words match."""
        return self.text[self.spaces[first_word] : self.spaces[end_word] + 1]


class _ContaminationScanner:
    """Callable that scans texts with an automaton built from the n-grams of benchmark items."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = _NormalisedText([text for _, text in items])
        ids_by_ngram = defaultdict(set)
        for (item_id, _), first_word, end_word in zip(
            items, words.bounds, words.bounds[1:]
        ):
            if length := min(window, end_word - first_word):
                for start in range(first_word, end_word - length + 1):
                    ids_by_ngram[words.passage(start, start + length)].add(item_id)
        self.item_ids = [tuple(ids - {None}) for ids in ids_by_ngram.values()]
        self.lengths = np.array([ngram.count(" ") - 1 for ngram in ids_by_ngram])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(ids_by_ngram):
            self.automaton.add_word(ngram, ngram_id)
        self.automaton.make_automaton()

    def __call__(self, texts: list[bytes]) -> pa.Array:
        words = _NormalisedText(texts)
        item_ids, spans = zip(
            *(self._scan(words, text_index) for text_index in range(len(texts)))
        )
        span_type = pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])
        columns = {
            "n_words": pa.array(np.diff(words.bounds)),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(span_type)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _scan(
        self, words: _NormalisedText, text_index: int
    ) -> tuple[list[str], Iterable[tuple]]:
        first_word, end_word = words.bounds[text_index : text_index + 2]
        matches = (
            list(self.automaton.iter(words.passage(first_word, end_word)))
            if self.item_ids
            else []
        )
        if not matches:
            return [], []
        match_ends, ngram_ids = np.array(matches).T
        ends = np.searchsorted(words.spaces, match_ends + words.spaces[first_word])
        starts, ends = merge_ranges(ends - self.lengths[ngram_ids], ends)
        byte_start, byte_end = words.origins[text_index : text_index + 2]
        byte_to_char = lengths_to_offsets(
            (words.data[byte_start:byte_end] & 0xC0) != 0x80
        )
        offsets = (
            byte_to_char[words.starts[starts] - byte_start],
            byte_to_char[words.ends[ends - 1] - byte_start],
        )
        item_ids = {
            item_id
            for ngram_id in np.unique(ngram_ids)
            for item_id in self.item_ids[ngram_id]
        }
        return sorted(item_ids), list(
            zip(starts - first_word, ends - first_word, *offsets)
        )


def _merge_scan_results(left: Column, right: Column) -> Column:
    """Combine two scan results for the same text, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        ends = [
            greatest(last[name], span[name]).alias(name) for name in ("end_word", "end")
        ]
        merged = last.withField("end_word", ends[0]).withField("end", ends[1])
        replaced = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        can_merge = span["first_word"] <= last["end_word"]
        return when(can_merge, replaced).otherwise(array_append(acc, span))

    sorted_spans = sort_array(concat(left["spans"], right["spans"]))
    return struct(
        left["n_words"].alias("n_words"),
        sort_array(array_union(left["item_ids"], right["item_ids"])).alias("item_ids"),
        aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_span).alias("spans"),
    )
