"""Main content extraction from web pages using tag path ratios (based on Wu et al., 2013).

Article paragraphs share a tag path from the root and have high text and punctuation density, unlike menus and
notices. Text and punctuation counts are aggregated per path, and their ratios are combined into one score.
Scores are then smoothed across nearby paths, and paths above a threshold are classified as content. Smoothing
retains the headings, lists and short paragraphs inside the article.
"""

from collections import defaultdict
from math import cbrt

from pyspark.sql import DataFrame

from tierwatch.llm.batches import with_arrow_columns, sanitize_text
from tierwatch.llm.html_blocks import Block, TagPath, parse_blocks

THRESHOLD = 0.75
_PUNCTUATION = ".,;:!?。，、；：！？"
# Elements that appear within body text and are never treated as the article container.
_PARAGRAPH_TAGS = {"p", "pre", "h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_TAGS = {"blockquote", "dd", "dl", "li", "ol", "ul"}
_DECAY_FACTOR = 0.3
_MAX_LINK_DENSITY = 0.7
# Score multiplier for paths inside an element marked up as main content.
_CONTENT_BONUS = 20.0


def _score_text_density(path: TagPath, blocks: list[Block]) -> float:
    """Score a path by the geometric mean of text per block and text and punctuation per container, excluding links.

    Comments and teasers can be as long as paragraphs, but score lower because each has its own container.
    """
    text = "".join(block.text for block in blocks)
    non_link_chars = len(text) - sum(block.link_chars for block in blocks)
    punctuation_count = 1 + sum(map(text.count, _PUNCTUATION)) * non_link_chars / len(
        text
    )
    num_containers = path.parent.elements if path.parent else 1
    score = cbrt(
        non_link_chars
        / len(blocks)
        * non_link_chars
        / num_containers
        * punctuation_count
        / num_containers
    )
    return score * _CONTENT_BONUS if path.in_content else score


def _is_link_list(path: TagPath, blocks: list[Block]) -> bool:
    link_density = sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )
    return link_density > _MAX_LINK_DENSITY and not (
        path.in_content and path.tag == "h1"
    )


def _smooth_scores(paths: list[TagPath], scores: dict[int, float]) -> list[float]:
    """Assign each path the highest score propagated to any of its enclosing elements.

    A path's score applies in full within the element containing all its blocks, and within an element marked up
    as main content. Beyond those, it decays with each level.
    """
    smoothed = [0.0] * len(paths)
    for path_id, score in scores.items():
        container = (
            paths[path_id].parent
            if paths[path_id].tag in _PARAGRAPH_TAGS
            else paths[path_id]
        )
        while container.parent and (
            container.elements > 1
            or container.parent.in_content
            or container.tag in _LIST_TAGS
        ):
            container = container.parent
        smoothed[container.number] = max(smoothed[container.number], score)
    for path in reversed(paths[1:]):
        smoothed[path.parent.number] = max(
            smoothed[path.parent.number], smoothed[path.number] * _DECAY_FACTOR
        )
    for path in paths[1:]:
        smoothed[path.number] = max(smoothed[path.number], smoothed[path.parent.number])
    return smoothed


def main_blocks(html: str, threshold: float = THRESHOLD) -> list[Block]:
    """Return the blocks whose smoothed path score is at least ``threshold`` times the maximum, in document order.

    An ``h1`` title immediately before the first selected block is included regardless of its position in the tree.
    """
    blocks, paths = parse_blocks(html)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path.number].append(block)
    scores = {
        path_id: _score_text_density(paths[path_id], path_blocks)
        for path_id, path_blocks in blocks_by_path.items()
        if not (paths[path_id].is_barred or _is_link_list(paths[path_id], path_blocks))
    }
    smoothed = _smooth_scores(paths, scores)
    min_score = threshold * max(scores.values(), default=0)
    content_path_ids = {path_id for path_id in scores if smoothed[path_id] >= min_score}
    selected = [
        i for i, block in enumerate(blocks) if block.path.number in content_path_ids
    ]
    if (
        selected
        and selected[0]
        and (prev_path := blocks[selected[0] - 1].path).tag == "h1"
        and prev_path.number in scores
    ):
        selected.insert(0, selected[0] - 1)
    return [blocks[i] for i in selected]


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the main content of each full page, one block per line, with boilerplate removed.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages yield an empty string. Paths with tied scores are all kept. Pages are processed independently, so
    duplicate rows get the same text and no shuffle is needed.
    """

    def extract_batch(batch) -> list:
        return [
            [
                "\n".join(block.text for block in main_blocks(html, threshold))
                for html in batch.to_pylist()
            ]
        ]

    return with_arrow_columns(
        pages, sanitize_text(html_col), extract_batch, "text string"
    )
