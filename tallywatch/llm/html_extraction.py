"""Extract the main text of web pages with two-pass, rule-based block classification, following Pomikálek (2011).

The first pass classifies each block independently by length, stop-word density and link density. The
second resolves ambiguous blocks from their nearest good or bad neighbours. Markup serves as a prior: blocks
marked up as navigation, ads, forms or comments are bad. Within a declared article, low stop-word density
only makes a block ambiguous, since articles can also contain lists, code and other languages.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallywatch.llm.columns import with_struct_fields
from tallywatch.llm.html_blocks import TextBlock, ContentLevel, parse_blocks
from tallywatch.llm.tasks import Columns, make_struct_udf
from tallywatch.llm.words import to_python_strings

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their
    they this to was we were which will with you
    au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas pour que qui se son sont sur un
    une à
    als auch auf aus das dem den der die ein eine er es für im ist mit nicht sich sie sind und von wird zu
    al como con del el las lo los más no para pero por su sus una y
    """.split())


class BlockLabel(Enum):
    """The first-pass classification of a block."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters."""

    stop_words: Collection[str] = STOP_WORDS
    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6

    def main_text(self, html: str) -> str:
        """Return the good blocks, one per line, restricted to declared content if it has at least half their text."""
        good_blocks = []
        for content_level, group in groupby(
            parse_blocks(html), key=lambda block: block.place.content
        ):
            # Skip ads and link lists inside declared content so that they do not count as bad neighbours.
            labelled = [(block, self.classify(block)) for block in group]
            labelled = [
                (block, label)
                for block, label in labelled
                if not (content_level and label is BlockLabel.BAD)
            ]
            good_mask = resolve(
                [label for _, label in labelled],
                edge=BlockLabel.GOOD if content_level else BlockLabel.BAD,
            )
            good_blocks += [
                block for (block, _), is_good in zip(labelled, good_mask) if is_good
            ]
        candidates = [
            "\n".join(
                block.text for block in good_blocks if block.place.content >= min_level
            )
            for min_level in reversed(ContentLevel)
        ]
        return next(text for text in candidates if 2 * len(text) >= len(candidates[-1]))

    def classify(self, block: TextBlock) -> BlockLabel:
        """Classify a block independently of its neighbours (first pass)."""
        context = block.place
        link_threshold = (
            self.max_article_link_density if context.content else self.max_link_density
        )
        if (
            context.frame
            or context.form
            or block.link_density > link_threshold
            or ("©" in block.text and not context.content)
        ):
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.NEAR_GOOD if context.heading else BlockLabel.SHORT
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(".,;:!?") in self.stop_words for word in words
        ) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.good_length
        ):
            return BlockLabel.GOOD
        if stop_density >= self.low_stop_density or context.heading:
            return BlockLabel.NEAR_GOOD
        return (
            BlockLabel.SHORT
            if context.content or len(block.text) < self.good_length
            else BlockLabel.BAD
        )


def resolve(labels: Sequence[BlockLabel], edge: BlockLabel) -> list[bool]:
    """Return whether each block is good (second pass). ``edge`` is the label assumed beyond both ends.

    A near-good block is good if either of its nearest resolved neighbours is good, or if no block is labelled
    good. Short blocks are resolved next, and are good only if both nearest resolved neighbours are good.
    """
    no_good_blocks = BlockLabel.GOOD not in labels
    for ambiguous_label, rule in ((BlockLabel.NEAR_GOOD, any), (BlockLabel.SHORT, all)):
        prev_labels, next_labels = _forward_fill_labels(labels, edge), reversed(
            _forward_fill_labels(labels[::-1], edge)
        )
        accept_all = no_good_blocks and ambiguous_label is BlockLabel.NEAR_GOOD
        good_mask = (
            accept_all or rule(neighbour is BlockLabel.GOOD for neighbour in neighbours)
            for neighbours in zip(prev_labels, next_labels)
        )
        resolved_labels = (
            BlockLabel.GOOD if is_good else BlockLabel.BAD for is_good in good_mask
        )
        labels = [
            resolved if label is ambiguous_label else label
            for label, resolved in zip(labels, resolved_labels)
        ]
    return [label is BlockLabel.GOOD for label in labels]


def _forward_fill_labels(
    labels: Sequence[BlockLabel], edge: BlockLabel
) -> list[BlockLabel]:
    filled = accumulate(
        labels,
        lambda prev, label: (
            label if label in (BlockLabel.GOOD, BlockLabel.BAD) else prev
        ),
        initial=edge,
    )
    return list(filled)[1:]


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, and its length in code points as ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Null or empty pages, and
    pages with no good blocks, produce an empty string. Long pages are not truncated. Rows are processed
    independently, regardless of other columns, with no shuffle. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return {
            "text": [
                thresholds.main_text(html) for html in to_python_strings(html_batch)
            ]
        }

    extracted = make_struct_udf(
        pages.sparkSession, extract_batch, pa.schema({"text": pa.string()})
    )("html")
    return with_struct_fields(pages, extracted).withColumn(
        "n_chars", length("text").cast("long")
    )
