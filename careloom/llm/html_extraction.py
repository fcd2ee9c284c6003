"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words get positive scores and tags negative ones, based on how often each token kind appears in the
content of labelled pages. A linear scan then finds the contiguous region with the highest total.
See Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009).

A token's weight also depends on its zone: inside or outside the content declared by the page's
markup, or on a page with no declared content. Pages that declare their content can be used as
training data. On other pages, anything beyond the element containing the headline and body text
counts as outside.
"""

import math
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, make_valid_utf8

from careloom.llm.blocks import to_struct_array
from careloom.llm.frames import arrow_function, with_struct_fields
from careloom.llm.html_tokens import Page, Token

INSIDE = "inside"
OUTSIDE = "outside"
HEADED = "headed"
UNDECLARED = "undeclared"

# Prior probabilities that a token is content.
NEUTRAL_PROBABILITY = 0.5
LINK_TEXT_PROBABILITY = 0.1

TOKEN_COUNTS_SCHEMA = (
    "array<struct<zone string, kind string, is_content boolean, n long>>"
)
TOKEN_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "zone": pa.string(),
            "kind": pa.string(),
            "is_content": pa.bool_(),
            "n": pa.int64(),
        }
    )
)


class TokenWeights:
    """Token scores estimated from (zone, kind, is_content, word or tag count) tuples."""

    def __init__(self, counts: Iterable[tuple[str, str, bool, int]]):
        self._in_content = Counter()
        self._seen = Counter()
        for zone, kind, is_content, n in counts:
            for context in ((zone, kind), (zone, None), (None, kind)):
                self._in_content[context] += n * is_content
                self._seen[context] += n
        self._chances: dict[tuple[str, str], float] = {}

    def score(self, zone: str, token: Token) -> float:
        """Score each word by its content probability, and each tag by its log probability."""
        context = zone, token.kind
        if context not in self._chances:
            self._chances[context] = self._smoothed(context, self._prior(*context))
        probability = self._chances[context]
        return probability * token.words if token.text else math.log(probability)

    def main_text(self, source: str) -> str:
        page = Page(source)
        region = find_max_score_region(
            self.score(_get_token_zone(page, token), token) for token in page.tokens
        )
        if not region:
            return ""
        block_ids = list(accumulate(token.ends_block for token in page.tokens))
        first_block = block_ids[region[0]]
        last_block = block_ids[region[-1]]
        lines = (
            " ".join("".join(token.text for _, token in block_tokens).split())
            for block_id, block_tokens in groupby(
                zip(block_ids, page.tokens), itemgetter(0)
            )
            if first_block <= block_id <= last_block
        )
        return "\n".join(filter(None, lines))

    def _prior(self, zone: str, kind: str) -> float:
        """Back off to other zones or kinds to estimate a prior for token kinds rare in this zone."""
        if zone in (INSIDE, OUTSIDE):
            return self._smoothed((zone, None), NEUTRAL_PROBABILITY)
        if kind == "link text":
            return self._smoothed((None, kind), LINK_TEXT_PROBABILITY)
        kind_prior = self._smoothed((None, kind), NEUTRAL_PROBABILITY)
        # Raise the prior under a headline so tags rare in other articles don't truncate this one.
        return (1 + kind_prior) / 2 if zone == HEADED else kind_prior

    def _smoothed(self, context: tuple, prior: float) -> float:
        return (self._in_content[context] + prior) / (self._seen[context] + 1)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages that declare their content (e.g. with <article>), adding its `html` offsets."""

    def find_content_spans(sources: pa.Array) -> pa.Array:
        spans = [Page(source.as_py()).declared or range(0) for source in sources]
        return to_struct_array(
            content_start=pa.array([span.start for span in spans], pa.int64()),
            content_end=pa.array([span.stop for span in spans], pa.int64()),
        )

    content_span = arrow_function(
        find_content_spans, "content_start long, content_end long"
    )(_html_source())
    return with_struct_fields(pages, content_span).filter("content_end > content_start")


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on pages labelled with `content_start` and `content_end`.

    Offsets are code point positions in `html`, end-exclusive. Pages with a null offset are ignored.
    The set of token kinds is fixed, so only a few hundred aggregates are collected to the driver.
    With no training pages, link text gets a low content probability and all other tokens get 0.5.
    """

    def count_tokens(sources: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = map(range, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [_tally(s.as_py(), span) for s, span in zip(sources, spans)],
            TOKEN_COUNTS_ARROW_TYPE,
        )

    offset_columns = ["content_start", "content_end"]
    return TokenWeights(
        labelled_pages.dropna(subset=offset_columns)
        .select(
            inline(
                arrow_function(count_tokens, TOKEN_COUNTS_SCHEMA)(
                    _html_source(), *offset_columns
                )
            )
        )
        .groupBy("zone", "kind", "is_content")
        .agg(F.sum("n"))
        .collect()
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add `text` with one line per block that overlaps the highest-scoring region of `html`.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles
    and elements marked up as menus, adverts, forms, notices or comments are excluded, even within
    the region. Null pages and pages with no remaining words produce an empty string.
    """

    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (weights.main_text(source.as_py()) for source in sources), pa.string()
        )

    return pages.withColumn("text", arrow_function(extract, "string")(_html_source()))


def find_max_score_region(scores: Iterable[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm), empty if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _html_source() -> Column:
    return make_valid_utf8(coalesce("html", lit("")))


def _get_token_zone(page: Page, token: Token) -> str:
    if page.declared is not None:
        return INSIDE if token.position in page.declared else OUTSIDE
    if page.headed is not None:
        return HEADED if token.position in page.headed else OUTSIDE
    return UNDECLARED


def _tally(source: str, content_span: range) -> list[tuple[str, str, bool, int]]:
    page, counts = Page(source), Counter()
    for token in page.tokens:
        context = (
            _get_token_zone(page, token),
            token.kind,
            token.position in content_span,
        )
        counts[context] += token.words if token.text else 1
    return [(*context, n) for context, n in counts.items()]
