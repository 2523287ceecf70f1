"""Line-level deduplication of boilerplate and copied passages, using only Spark built-ins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stallwatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    total_span_length,
    document_key,
    merge_spans,
    read_table,
    materialize_with_cleanup,
    row_as_struct,
)
from stallwatch.operators.joins import lookup

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Remove every line in a window of `window_size` consecutive lines that occurred earlier.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by `doc_id`, then by
    line number, so duplicates within a document are also removed. Windows containing only blank
    lines never count as duplicates.

    Returns each input row as the struct `row`, with the remaining `text`, `n_lines`, `n_removed`
    and the removed `spans` (zero-based, half-open line ranges). A null text stays null and has no
    lines; a text with fewer than `window_size` lines is unchanged.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    duplicate_spans = merge_spans(
        _find_duplicate_windows(docs, window_size), DOCUMENT_KEY_COLUMNS
    )
    # Use explode because a downstream filter would inline a plain column expression and split the
    # text again for every retained range.
    lines = explode(array(split("row.text", "\n"))).alias("lines")
    split_docs = (
        docs.select(row_as_struct(docs), *document_key())
        .join(duplicate_spans, DOCUMENT_KEY_COLUMNS, "left")
        .select("row", coalesce("spans", array()).alias("spans"), lines)
    )
    n_lines = zeroifnull(array_size("lines"))
    retained_bounds = array_prepend("spans.end", 0), array_append(
        "spans.start", n_lines
    )
    retained_slices = zip_with(
        *retained_bounds, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return split_docs.select(
        "row",
        array_join(flatten(retained_slices), "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        "spans",
    )


def drop_duplicate_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Apply `dedup_lines`, preserving the input columns and updating `n_chars` if present.

    A document is dropped only if lines were removed from it and nothing but whitespace remains.
    """
    deduplicated = dedup_lines(docs, window_size).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        length_if_unchanged = when(col("n_removed") == 0, col("row.n_chars"))
        row = row.withField("n_chars", length_if_unchanged.otherwise(new_length))
    return deduplicated.select(row.alias("row")).select("row.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate three-line windows removed, plus removal counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_spans = size("spans").cast("long").alias("n_spans")
    return dedup_lines(docs).select(
        "row.doc_id", "text", "n_lines", "n_removed", n_spans
    )


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return all but the first occurrence of each window. Shuffles 128-bit hashes, not text."""
    lines = docs.select(*document_key(), split("text", "\n").alias("lines"))
    n_windows = greatest(array_size("lines") - (window_size - 1), lit(0))
    windows = arrays_zip(
        *(F.slice("lines", i + 1, n_windows).alias(str(i)) for i in range(window_size))
    )
    window_text = concat_ws("\n", *(col("run")[str(i)] for i in range(window_size)))
    window_hashes = materialize_with_cleanup(
        lines.select(*DOCUMENT_KEY_COLUMNS, posexplode(windows).alias("start", "run"))
        .filter(window_text.rlike(r"\S"))
        .select(
            xxhash64(window_text).alias("high"),
            xxhash64(lit(1), window_text).alias("low"),
            struct(*DOCUMENT_KEY_COLUMNS, "start").alias("place"),
        )
    )
    duplicate_hashes = (
        window_hashes.groupBy("high", "low")
        .agg(F.min("place").alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = lookup(window_hashes, duplicate_hashes, ["high", "low"]).filter(
        "place != first"
    )
    return duplicates.select("place.*").withColumn("end", col("start") + window_size)
