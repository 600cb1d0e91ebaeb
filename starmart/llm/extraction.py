"""Extract the main text of web pages using tag-path ratios.

Follows Wu et al., "Web news extraction via path ratios" (CIKM 2013). Content is concentrated in a few tag
paths with a lot of text and punctuation per node, while menus and notices have little. Both ratios are
smoothed over the path tree, so that a short heading or list inherits the score of neighboring
paragraphs. Their product is then compared with that of the highest-scoring path on the page.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from starmart.llm.batches import map_texts
from starmart.llm.frames import text_or_empty
from starmart.llm.html_blocks import HEADING_TAGS, TextBlock, ParsedPage, TagPath

# Sentence punctuation of Latin, Arabic, Devanagari and East Asian text.
_PUNCTUATION = re.compile("[.,;:!?،؟।。，、；：！？]")
# Elements that structure body text. Ratios propagate through them without damping.
_FLOW_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption".split()
)
_LANDMARK_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article main content post entry story".split())
_NON_WRAPPER_NAMES = frozenset(
    "nav header footer aside comment comments related hidden".split()
)

# Damping factors for a ratio propagating out of its container and between inner containers, respectively.
_LEAVING, _WITHIN = 0.55, 0.9
# Ratio multiplier for markup that indicates main content.
_CONTENT_HINT_WEIGHT = 4.0


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A path is content if its combined score is at least ``threshold`` times the page's highest. Its blocks are
    joined with spaces in document order, with character references decoded and whitespace collapsed.

    Null, empty or boilerplate-only HTML yields empty text. Pages of any length or depth are parsed in full,
    even with unclosed tags. Tied paths are all kept. Rows are processed independently with no shuffle,
    so duplicate rows and null ids or URLs pass through. Other columns are ignored, and an empty
    input produces an empty result.
    """
    html_df = pages.select(col("page_id").cast("long"), "url", text_or_empty("html"))
    text_df = map_texts(
        html_df,
        partial(_extract_batch, threshold=threshold),
        "page_id long, url string, text string",
        "html",
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(source: str, threshold: float = 0.35) -> str:
    """Extract the main text from a single HTML page."""
    page = ParsedPage(source)
    for path, text, link_chars in page.blocks:
        path.blocks += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.punctuation += len(_PUNCTUATION.findall(text))
    priors, in_landmark = _compute_path_priors(page.paths)
    text_ratios, punct_ratios = {}, {}
    for path, prior in priors.items():
        # Each ratio is the path's total multiplied by its mean per node.
        text_ratios[path] = (
            prior * (path.chars - path.link_chars) ** 2 / max(path.blocks, 1)
        )
        punct_ratios[path] = prior * (1 + path.punctuation**2 / max(path.blocks, 1))
    text_ratios, punct_ratios = _smooth_ratios(
        text_ratios, in_landmark
    ), _smooth_ratios(punct_ratios, in_landmark)
    scores = {path: text_ratios[path] * punct_ratios[path] for path in priors}
    min_score = threshold * max(scores.values(), default=0.0)

    def is_content(block: TextBlock) -> bool:
        path = block.path
        score = scores.get(block.path, 0.0)
        if path.tag == "h1":
            # The headline is often just outside the element that contains the paragraphs.
            return score > 0 and (
                path in in_landmark
                or score >= min_score * _LEAVING**2
                and not block.link_chars
            )
        return score >= min_score > 0 and (
            path.tag == "p" and path in in_landmark or not _is_menu(block)
        )

    return " ".join(block.text for block in page.blocks if is_content(block))


def _is_menu(block: TextBlock) -> bool:
    """Check if link density exceeds 50% for the path or, since layouts reuse ``td`` and ``div``, for such a block."""
    path = block.path
    return (
        2 * path.link_chars > path.chars
        or path.tag in ("td", "div")
        and 2 * block.link_chars > len(block.text)
    )


def _extract_batch(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    texts = [
        extract_page_text(source, threshold) for source in batch["html"].to_pylist()
    ]
    return batch.drop_columns("html").append_column(
        "text", pa.array(texts, pa.string())
    )


def _compute_path_priors(
    paths: list[TagPath],
) -> tuple[dict[TagPath, float], set[TagPath]]:
    """Return prior weights for candidate content paths, parents first, and the paths inside a landmark.

    If the headline is in a landmark (``article`` or ``main``), paths outside the innermost one are excluded.
    """
    candidates = _drop_boilerplate_paths(paths)
    landmark_by_path = {None: None}
    for path in candidates:
        landmark_by_path[path] = (
            path if path.tag in _LANDMARK_TAGS else landmark_by_path[path.parent]
        )
    headlines = [path for path in candidates if path.tag == "h1" and path.chars]
    article = next(
        (landmark_by_path[path] for path in headlines if landmark_by_path[path]), None
    )
    title_parents = {path.parent for path in headlines[-1:]}
    priors = {}
    for path in candidates:
        if path is (article or paths[0]) or path.parent in priors:
            has_hint = (
                path.tag in _LANDMARK_TAGS
                or path in title_parents
                or not path.names.isdisjoint(_CONTENT_WORDS)
            )
            priors[path] = min(
                priors.get(path.parent, 1.0)
                * (_CONTENT_HINT_WEIGHT if has_hint else 1.0),
                _CONTENT_HINT_WEIGHT**4,
            )
    return priors, {
        path
        for path in priors
        if landmark_by_path[path] and path.tag not in _LANDMARK_TAGS
    }


def _drop_boilerplate_paths(paths: list[TagPath]) -> list[TagPath]:
    """Drop boilerplate paths and their descendants.

    A form or "with-sidebar" layout that wraps the article and most of the page is not treated as
    boilerplate. Headings in an article's header are also kept.
    """
    subtree_chars = {path: path.chars for path in paths}
    article_containers = {
        path for path in paths if path.tag == "h1" or path.tag in _LANDMARK_TAGS
    }
    article_containers = article_containers or {
        path for path in paths if not path.names.isdisjoint(_CONTENT_WORDS)
    }
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in article_containers:
            article_containers.add(path.parent)
    is_header = {paths[0]: False}
    for path in paths[1:]:
        if (
            path.parent not in is_header
            or is_header[path.parent]
            and path.tag not in HEADING_TAGS
        ):
            continue
        is_wrapper = (
            path in article_containers
            and 2 * subtree_chars[path] > subtree_chars[paths[0]]
        )
        if (
            not path.is_furniture
            or is_wrapper
            and _NON_WRAPPER_NAMES.isdisjoint({path.tag, *path.names})
        ):
            is_header[path] = False
        elif (
            "header" in (path.tag, *path.names)
            and path.parent.tag in _LANDMARK_TAGS
            and not path.chars
        ):
            is_header[path] = True
    return list(is_header)


def _smooth_ratios(
    ratios: Mapping[TagPath, float], in_landmark: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate ratios up and down the path tree, damping at each container and keeping the maximum per path."""
    smoothed = dict(ratios)
    _, *descendants = ratios
    for path in reversed(descendants):
        is_paragraph = path.tag in _FLOW_TAGS or path.elements > 1 and path.blocks > 1
        damping = 1.0 if is_paragraph else _WITHIN if path in in_landmark else _LEAVING
        smoothed[path.parent] = max(smoothed[path.parent], damping * smoothed[path])
    for path in descendants:
        smoothed[path] = max(
            smoothed[path],
            smoothed[path.parent] * (1.0 if path.tag in _FLOW_TAGS else _WITHIN),
        )
    return smoothed
