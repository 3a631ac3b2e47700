"""Compute numeric features for each text block from its own counts, its neighbors' and its position in the page.

The article region (`story` in feature names) is a heuristic guess at the element containing the article: the one
around the title, or else around the densest prose. It is only a feature, so the classifier learns how much it matters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import repeat

from tallystar.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, Block, Region

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "placement",
    "story_mark",
    "depth_in_story",
    "container_share",
    "branch_clutter",
    "story_own_share",
    "tag_share",
    "before_title",
    "heading_rank",
    "in_running_text",
    "ends_sentence",
)
# Minimum fractions of a page's prose: following a title, and inside an article region with and without a title.
TITLE_SHARE = 0.1
TITLED_STORY_SHARE = 0.25
UNTITLED_STORY_SHARE = 0.6
# Decay factor for prose counted toward a title, applied once per intervening menu entry or ad.
INTERRUPTION = 0.6
SENTENCE_TERMINATORS = '.!?…。"”'
LABEL_WORD_LIMIT = 8

# Maps each region to its innermost enclosing boilerplate region, if any.
BoilerplateMap = dict[Region | None, Region | None]


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the `FEATURES` of each block of one page, in linear time regardless of nesting depth.

    `placement` is 1 inside the article region, -1 outside it, and 0 if it spans the whole page. `container_share` is
    the fraction of prose directly in the block's parent element, and `tag_share` the fraction in blocks with the same
    tag. `branch_clutter` is the fraction of blocks that are links or short labels within the child of the article
    region that contains the block. `heading_rank` is 1 for a heading, 2 for an `h1` and 3 for the title.
    """
    if not blocks:
        return []
    regions = _sort_regions_by_depth(blocks)
    title = _find_title(blocks, _find_boilerplate(regions, None))
    boilerplate = _find_boilerplate(regions, title and title.region)
    prose_words = [
        0 if boilerplate[block.region] or block is title else block.unlinked_words
        for block in blocks
    ]
    direct_words = _sum_by_key((block.container for block in blocks), prose_words)
    total_words = sum(prose_words) or 1
    article = _find_article_region(
        title, direct_words, _sum_by_subtree(regions, blocks, prose_words)
    )
    branches = {}
    for region in regions:
        if region.parent is article or region.parent in branches:
            branches[region] = branches.get(region.parent, region)

    words_by_tag = _sum_by_key((block.tag for block in blocks), prose_words)
    title_index = blocks.index(title) if title else 0
    block_counts = _sum_by_subtree(regions, blocks, repeat(1))
    link_or_label_counts = _sum_by_subtree(
        regions, blocks, map(_is_link_or_label, blocks)
    )
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            boilerplate[block.region] is not None,
            (
                0
                if not article.parent
                else 1 if block.region is article or block.region in branches else -1
            ),
            article.mark,
            block.container.depth - article.depth if block.container in branches else 0,
            direct_words[block.container] / total_words,
            (
                link_or_label_counts[branch] / block_counts[branch]
                if (branch := branches.get(block.region))
                else 0
            ),
            direct_words[article] / total_words,
            words_by_tag[block.tag] / total_words,
            index < title_index,
            (block.tag in HEADING_TAGS) + (block.tag == "h1") + (block is title),
            block.tag in TEXT_TAGS,
            block.text[-1] in SENTENCE_TERMINATORS,
        )
        for index, block in enumerate(blocks)
    ]


def _is_link_or_label(block: Block) -> bool:
    is_label = (
        block.words <= LABEL_WORD_LIMIT
        and block.tag not in TEXT_TAGS
        and block.text[-1] not in SENTENCE_TERMINATORS
    )
    return is_label or block.link_density > 0.5


def _sort_regions_by_depth(blocks: list[Block]) -> list[Region]:
    seen: dict[Region, None] = {}
    for block in blocks:
        region = block.region
        while region and region not in seen:
            seen[region], region = None, region.parent
    return sorted(seen, key=lambda region: region.depth)


def _find_boilerplate(
    regions: list[Region], title_region: Region | None
) -> BoilerplateMap:
    """Map regions to their enclosing boilerplate, ignoring wrappers (e.g. a form) around the title or `main`."""
    title_ancestors = set(title_region.lineage()) if title_region else set()
    boilerplate: BoilerplateMap = {None: None}
    for region in regions:
        if region in title_ancestors or region.tag == "main" and not region.set_apart:
            boilerplate[region] = None
        else:
            boilerplate[region] = (
                region if region.is_furniture else boilerplate[region.parent]
            )
    return boilerplate


def _find_title(blocks: list[Block], boilerplate: BoilerplateMap) -> Block | None:
    """Return the `h1` followed by the most prose. One inside boilerplate must outweigh the rest of the page's prose."""
    scores, heading, weight = Counter(), None, 0.0
    for block in blocks:
        if block.tag == "h1" and not block.region.set_apart:
            heading, weight = block, 1.0
        elif (
            heading
            and boilerplate[block.region] is boilerplate[heading.region]
            and block.link_density < 0.5
        ):
            scores[heading] += weight * block.unlinked_words
        else:
            weight *= INTERRUPTION
    total_words = sum(
        block.unlinked_words for block in blocks if not boilerplate[block.region]
    )

    def rank_heading(heading: Block) -> tuple[bool, bool, float]:
        outside_boilerplate = not boilerplate[heading.region]
        in_article = bool(heading.region.article)
        min_share = (
            0
            if outside_boilerplate and in_article
            else TITLE_SHARE if outside_boilerplate or in_article else 1
        )
        return (
            scores[heading] >= min_share * total_words,
            outside_boilerplate and in_article,
            scores[heading],
        )

    best = max(scores, key=rank_heading, default=None)
    return best if best and rank_heading(best)[0] else None


def _find_article_region(
    title: Block | None, direct_words: Counter[Region], subtree_words: Counter[Region]
) -> Region:
    total_words = direct_words.total()
    if title:
        anchor, min_words = title.region, TITLED_STORY_SHARE * total_words
    else:
        candidates = [
            region
            for region in direct_words
            if subtree_words[region.article] > TITLED_STORY_SHARE * total_words
        ]
        anchor, min_words = (
            max(candidates or direct_words, key=direct_words.get),
            UNTITLED_STORY_SHARE * total_words,
        )
    if (article := anchor.article) and subtree_words[article] > (
        article.tag != "article"
    ) * TITLED_STORY_SHARE * total_words:
        return article
    # Skip `section` and `header` elements, which contain only part of an article.
    return next(
        region
        for region in anchor.lineage()
        if not region.parent
        or subtree_words[region] >= min_words
        and region.tag not in ("section", "header")
    )


def _sum_by_key(keys: Iterable[Hashable], values: Iterable[float]) -> Counter:
    sums = Counter()
    for key, value in zip(keys, values):
        sums[key] += value
    return sums


def _sum_by_subtree(
    regions: list[Region], blocks: list[Block], values: Iterable[float]
) -> Counter[Region]:
    """Sum the per-block values for each region, including blocks in its descendants."""
    sums = _sum_by_key((block.region for block in blocks), values)
    for region in reversed(regions[1:]):
        sums[region.parent] += sums[region]
    return sums
