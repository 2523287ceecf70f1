"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words get positive scores and tags negative scores, based on how often each token kind occurs inside
the article on labelled pages (following Pasternack and Roth, "Extracting article text from the web
with maximum subsequence segmentation", 2009). A linear scan then finds the contiguous region with
the largest sum.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from stallwatch.llm.arrays import as_bytes
from stallwatch.llm.frames import bounded_sample, map_texts, read_table, utf8
from stallwatch.llm.html_tokens import (
    ARTICLE,
    BLOCKS,
    FURNITURE,
    HEADER,
    HEADLINE,
    LAYOUT_BLOCKS,
    LINK,
    MAIN,
    Token,
    tokenize,
)

TAG_COST = 3.25
PRIOR_TOKENS = 20
TRAINING_PAGES = 2000

# Prior probability of being in the main text region, per zone, for: words, link words, formatting
# tags and layout tags. "inset" is boilerplate inside the page's content container, and "furniture"
# is any other boilerplate.
_PRIORS = {
    "article": (0.99, 0.05, 0.98, 0.95),
    "plain": (0.99, 0.05, 0.95, 0.3),
    "inset": (0.001, 0.001, 0.98, 0.98),
    "outside": (0.001, 0.001, 0.05, 0.05),
    "furniture": (0.001, 0.001, 0.05, 0.05),
}
_TOKEN_KINDS = ("word", "link word", "inline", "a", *sorted(BLOCKS))

# Score per tag, or per word of a text token, keyed by (zone, kind).
Weights = Mapping[tuple[str, str], float]


def fit_weights(labelled: DataFrame) -> Weights:
    """Fit token weights from `html` and its `main_text` label, which has one block per line.

    Pages whose label is null or not found in the HTML are ignored. Rare token kinds stay close to
    their prior weight, so an empty training set still yields usable defaults.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, label in zip(*map(as_bytes, batch.columns)):
                counts.update(_Page(html).evidence(label.decode(errors="replace")))
        if counts:
            columns = zip(*((*key, n) for key, n in counts.items()))
            yield pa.record_batch(
                list(map(list, columns)), ["zone", "kind", "inside", "n"]
            )

    examples = labelled.select(
        utf8("html").alias("html"), utf8("main_text").alias("label")
    )
    partial_counts = examples.mapInArrow(
        count_features, "zone string, kind string, inside boolean, n long"
    )
    totals = partial_counts.groupBy("zone", "kind", "inside").sum("n").collect()
    counts = Counter({(zone, kind, inside): n for zone, kind, inside, n in totals})

    def compute_weight(zone: str, kind: str) -> float:
        prior_index = {"word": 0, "link word": 1, "a": 3}.get(
            kind, 3 if kind in LAYOUT_BLOCKS else 2
        )
        inside = counts[zone, kind, True]
        outside = counts[zone, kind, False]
        prob = (inside + PRIOR_TOKENS * _PRIORS[zone][prior_index]) / (
            inside + outside + PRIOR_TOKENS
        )
        return prob if prior_index < 2 else TAG_COST * (prob - 1)

    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in _PRIORS
        for kind in _TOKEN_KINDS
    }


def label_by_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Label up to `sample_size` pages with their `<article>` text, or null if they have none."""
    sampled = bounded_sample(pages.select("html").dropna(), sample_size)
    return sampled.withColumn("main_text", _map_pages("html", _Page.marked_text))


def extract_main_text(html: Column | str, weights: Weights) -> Column:
    """Return the blocks that overlap a page's highest-scoring region, one per line, in page order.

    Character references are decoded and whitespace within a block is collapsed. Ads and other
    boilerplate inside the region are excluded. A null page, or one without prose, returns "". Ties
    go to the first region.
    """
    return _map_pages(html, lambda page: page.best_text(weights))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on pages with an `<article>`."""
    pages = read_table(spark, data_dir, "pages")
    text = extract_main_text("html", fit_weights(label_by_markup(pages)))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum subarray as a slice; empty if no score is positive."""
    best_sum = 0.0
    best_slice = slice(0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum = running_sum
            best_slice = slice(start, end)
    return best_slice


def _map_pages(html: Column | str, func: Callable[["_Page"], str | None]) -> Column:
    def apply(pages: list[bytes]) -> pa.Array:
        return pa.array([func(_Page(page)) for page in pages], pa.string())

    return map_texts(html, lambda: apply, "string")


class _Page:
    """A tokenized page, with each token's size (word count, or 1 for a tag), zone and kind."""

    def __init__(self, html: bytes):
        self.tokens = tokenize(html.decode("utf-8-sig", errors="replace"))
        self.sizes = [
            1 if token.tag else len(token.text.split()) for token in self.tokens
        ]
        self.container = self._container()
        zones = {
            flags: self._zone(flags) for flags in {token.marks for token in self.tokens}
        }
        self.features = [
            (zones[token.marks], _token_kind(token)) for token in self.tokens
        ]

    def best_text(self, weights: Weights) -> str:
        region = find_max_subarray(
            weights[f] * size for f, size in zip(self.features, self.sizes)
        )
        block_ids = {token.block for token in self.tokens[region]}
        return "\n".join(
            _extract_block_texts(
                [t for t in self.tokens if t.block in block_ids]
            ).values()
        )

    def marked_text(self) -> str | None:
        if self.container != ARTICLE:
            return None
        return "\n".join(
            _extract_block_texts([t for t in self.tokens if t.marks & ARTICLE]).values()
        )

    def evidence(self, label: str) -> Counter:
        """Sum token sizes by zone, kind and whether the token is inside the labelled region.

        The page is also counted as if it had no content container, to provide training data for
        pages without one. Insets are always excluded from the extracted text, so that zone is not
        counted and keeps its prior.
        """
        label_lines = {" ".join(line.split()) for line in label.split("\n")}
        label_blocks = [
            block_id
            for block_id, text in _extract_block_texts(self.tokens).items()
            if text in label_lines
        ]
        counts = Counter()
        for token, size, (zone, kind) in zip(self.tokens, self.sizes, self.features):
            if label_blocks and size:
                last_block = label_blocks[-1] + (
                    token.tag in BLOCKS and token.tag not in LAYOUT_BLOCKS
                )
                is_boilerplate = _is_boilerplate(token.marks)
                inside = label_blocks[0] <= token.block <= last_block and bool(
                    token.tag or not is_boilerplate
                )
                for training_zone in (
                    {"furniture"} if is_boilerplate else {zone, "plain"}
                ):
                    counts[training_zone, kind, inside] += size
        return counts

    def _container(self) -> int:
        """Return the flag of the page's content container (`ARTICLE` or `MAIN`), or 0 if none.

        A container must hold the headline or more than a quarter of the prose words.
        """
        word_counts = Counter()
        for token, size in zip(self.tokens, self.sizes):
            if (
                size
                and _token_kind(token) == "word"
                and not _is_boilerplate(token.marks)
            ):
                word_counts[token.marks] += size
        for container in (ARTICLE, MAIN):
            inside = [flags for flags in word_counts if flags & container]
            if (
                any(f & HEADLINE for f in inside)
                or 4 * sum(map(word_counts.get, inside)) > word_counts.total()
            ):
                return container
        return 0

    def _zone(self, flags: int) -> str:
        if _is_boilerplate(flags):
            return "inset" if flags & self.container else "furniture"
        if self.container and not flags & self.container:
            return "plain" if flags & HEADLINE else "outside"
        return "article" if self.container == ARTICLE else "plain"


def _is_boilerplate(flags: int) -> bool:
    is_content_headline = flags & HEADLINE and flags & (ARTICLE | MAIN)
    return bool(flags & FURNITURE or (flags & HEADER and not is_content_headline))


def _token_kind(token: Token) -> str:
    if token.tag:
        return token.tag if token.tag in BLOCKS or token.tag == "a" else "inline"
    return "link word" if token.marks & (LINK | HEADLINE) == LINK else "word"


def _extract_block_texts(tokens: Sequence[Token]) -> dict[int, str]:
    """Return the non-boilerplate text of each block, keyed by block index."""
    parts_by_block = defaultdict(list)
    for token in tokens:
        if token.text and not _is_boilerplate(token.marks):
            parts_by_block[token.block].append(token.text)
    texts = {
        block_id: " ".join("".join(parts).split())
        for block_id, parts in parts_by_block.items()
    }
    return {block_id: text for block_id, text in texts.items() if text}
