"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share one tag path from the root, with long, heavily punctuated text; the
paths of menus and notices have little text or punctuation. Text length and punctuation counts are
aggregated per path, as totals and per-node averages, and fused into one score. Smoothing propagates
scores between nearby paths in the tree, which retains an article's headings, lists and short lines.
The main text consists of the blocks whose paths score above a fraction of the page's top score.

Pages are processed independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import with_struct_fields
from tillworks.llm.html_blocks import CONTAINERS, HEADINGS, Block, Page, TagPath
from tillworks.llm.html_names import (
    CONTENT_NAMES,
    HEADER_NAMES,
    BOILERPLATE_NAMES,
    name_words,
)
from tillworks.llm.texts import decode_texts

# A path must exceed this fraction of the top score. Propagated scores decay at each container.
THRESHOLD = 0.6
DECAY = 0.5
# Score multipliers for paths inside content tags and for paths in the region below the title.
CONTENT_TAG_WEIGHT = 1000
TITLED_WEIGHT = 4
# Outside an article element, a path above this link density is treated as a menu.
MAX_LINK_DENSITY = 0.6
# Inside an article element, a menu must have its own container and exceed this link density.
MAX_BOXED_LINK_DENSITY = 0.9
# Two blocks of at least this many characters below the title indicate a body, not a summary.
PROSE_LENGTH = 80

# Semantic tags for main content and for boilerplate.
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog address".split())

_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؟।]")


def extract(pages_df: DataFrame) -> DataFrame:
    """Add the main `text` of each full `html` page and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A null, empty or boilerplate-only page yields an empty string. Rows are processed
    independently and are not deduplicated. Existing `text` and `n_chars` columns are overwritten.
    """

    @F.arrow_udf("text string, n_chars long")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        texts = [extract_main_text(page) for page in decode_texts(markup)]
        columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_chars"])

    return with_struct_fields(pages_df, extract_text_udf("html"))


def extract_main_text(markup: str) -> str:
    page = Page(markup.removeprefix("\ufeff"))
    layout = _Layout(page)
    blocks = [block for block in page.blocks if block.path not in layout.surrounding]
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    if not blocks_by_path:
        return ""

    scores, list_paths = _score_paths(blocks_by_path, blocks, layout)
    smoothed_scores = layout.smooth(scores, list_paths)
    best_path = max(scores, key=scores.get)
    selected_paths = {
        path
        for path, group in blocks_by_path.items()
        if smoothed_scores[path] > THRESHOLD * scores[best_path]
        and (
            layout.region[path].tag == "article"
            or _link_density(group) <= MAX_LINK_DENSITY
        )
    }
    selected_paths -= layout.stranded_headings(selected_paths)

    # Headings lack punctuation and score poorly, so also keep those that are followed by content.
    main_blocks, is_selected = [], False
    for block in reversed(blocks):
        is_title = is_selected and layout.can_title(
            block.path, main_blocks[-1].path, best_path
        )
        if is_selected := block.path in selected_paths or is_title:
            main_blocks.append(block)
    return "\n".join(block.text for block in reversed(main_blocks))


def _score_paths(
    blocks_by_path: dict[TagPath, list[Block]], blocks: list[Block], layout: _Layout
) -> tuple[dict[TagPath, float], set[TagPath]]:
    """Return each path's fused score, weighted by page position, and the paths of list entries.

    If an article body follows the title, a repeated container elsewhere is treated as a list of
    comments or teasers, unless it is a `section`. Such a list is scored as a single entry.
    """
    h1_indices = [i for i, block in enumerate(blocks) if block.path.tag == "h1"]
    title_idx = max(
        h1_indices, key=lambda i: blocks[i].path in layout.marked, default=len(blocks)
    )
    blocks_after_title = [
        block for block in blocks[title_idx:] if block.path.tag not in HEADINGS
    ]
    body_region = (
        layout.region[blocks_after_title[0].path] if blocks_after_title else None
    )
    prose_blocks = (
        block for block in blocks_after_title if len(block.text) >= PROSE_LENGTH
    )
    has_body = (
        sum(layout.region[block.path] is body_region for block in prose_blocks) >= 2
    )

    scores, list_paths = {}, set()
    for path, group in blocks_by_path.items():
        region = layout.region[path]
        item = path.parent if path.parent and path.parent.tag == "li" else region
        if (
            has_body
            and item.instances > 1
            and region is not body_region
            and item.tag != "section"
        ):
            scores[path] = _fused_ratios(
                group, 1 if item.tag == "article" else item.instances
            )
            list_paths.add(path)
        else:
            weight = CONTENT_TAG_WEIGHT if path in layout.marked else 1
            scores[path] = (
                _fused_ratios(group)
                * weight
                * (TITLED_WEIGHT if region is body_region else 1)
            )
    return scores, list_paths


def _fused_ratios(blocks: list[Block], num_entries: int = 1) -> float:
    """Return a weighted geometric mean of text length and punctuation, per entry and per node."""
    length = sum(len(block.text) - block.link_length for block in blocks)
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    per_entry, per_node = (
        (length / n) ** 2 * (punct_count / n) for n in (num_entries, len(blocks))
    )
    return (per_entry**3 * per_node) ** (1 / 12)


def _link_density(blocks: list[Block]) -> float:
    return sum(block.link_length for block in blocks) / sum(
        len(block.text) for block in blocks
    )


class _Layout:
    """Structural classification of a page's tag paths.

    `region` maps each path to its innermost container; a whole `article` counts as one region.
    `marked` holds the paths in `article` or `main`, and `surrounding` holds the boilerplate paths.
    """

    def __init__(self, page: Page):
        root, *subpaths = page.paths
        self._page = page
        self.region = {root: root}
        self.marked = set()
        self.surrounding = set()
        self._names = {path: name_words(path.names) for path in page.paths}
        text_blocks = [block for block in page.blocks if block.path.tag not in HEADINGS]
        self._length = self._within(
            (block.path, len(block.text)) for block in text_blocks
        )
        self._link_length = self._within(
            (block.path, block.link_length) for block in text_blocks
        )
        self._around_title = self._within(
            (path.parent, 1) for path in subpaths if path.tag == "h1"
        )
        self._around_content = self._within(
            (p.parent, 1) for p in subpaths if self._is_content(p)
        )

        for path in subpaths:
            outer = self.region[path.parent]
            is_layout_cell = path.tag == "td" and (path.children or path.names)
            opens_region = (
                path.tag in CONTAINERS or is_layout_cell
            ) and outer.tag != "article"
            self.region[path] = path if opens_region else outer
            if CONTENT_TAGS & {path.tag, path.role} or path.parent in self.marked:
                self.marked.add(path)
            if self._surrounds_content(path):
                self.surrounding.add(path)
        self._regions = [path for path in subpaths if self.region[path] is path]

    def _within(self, path_values: Iterable[tuple[TagPath, int]]) -> Counter[TagPath]:
        """Sum the values over each path's subtree, omitting subtrees that have no values."""
        totals = Counter()
        for path, value in path_values:
            totals[path] += value
        for path in reversed(self._page.paths):
            if path.parent and path in totals:
                totals[path.parent] += totals[path]
        return totals

    def _signs(self, path: TagPath) -> set[str]:
        return self._names[path] & BOILERPLATE_NAMES | {path.tag} & BOILERPLATE_TAGS

    def _is_content(self, path: TagPath) -> bool:
        return not CONTENT_NAMES.isdisjoint({path.tag, *self._names[path]})

    def _surrounds_content(self, path: TagPath) -> bool:
        """Return whether the path is boilerplate.

        A form, or a class such as `sidebar-layout`, that contains the title is only a wrapper.
        """
        if (
            path.tag == "main"
            or path.tag in HEADINGS
            and self._heads_article(path.parent)
        ):
            return False
        if (
            path.parent in self.surrounding
            or self._is_menu(path)
            or self._is_comment(path)
        ):
            return True
        signals = self._signs(path) - (HEADER_NAMES if path.tag in HEADINGS else set())
        if not signals or path.tag in BOILERPLATE_TAGS - {"form"}:
            return bool(signals)
        has_most_text = 2 * self._length[path] > self._length[self._page.paths[0]]
        if has_most_text and path in self._around_content:
            signals -= HEADER_NAMES | {"form"}
        return bool(signals & HEADER_NAMES if path in self._around_title else signals)

    def _is_menu(self, path: TagPath) -> bool:
        is_candidate = path.tag in CONTAINERS and path not in self._around_title
        is_link_dense = (
            self._link_length[path] > MAX_BOXED_LINK_DENSITY * self._length[path]
        )
        return is_candidate and is_link_dense and not self._is_content(path)

    def _is_comment(self, path: TagPath) -> bool:
        """Return whether the path is a user comment, which HTML marks up as a nested `article`."""
        outer = self.region[path.parent]
        is_nested_article = path.tag == outer.tag == "article"
        return (
            is_nested_article
            and outer in self._around_title
            and path not in self._around_title
        )

    def _heads_article(self, path: TagPath) -> bool:
        in_article = path in self.marked or self._names[path] & CONTENT_NAMES - {"main"}
        is_header = (
            self._signs(path) == {"header"} and path.parent not in self.surrounding
        )
        return is_header and bool(in_article)

    def _holding_only(self, paths: set[TagPath]) -> set[TagPath]:
        """Return the paths whose subtrees have all their non-heading text on the given paths."""
        text_blocks = (
            block for block in self._page.blocks if block.path.tag not in HEADINGS
        )
        matched_lengths = self._within(
            (b.path, len(b.text)) for b in text_blocks if b.path in paths
        )
        return {
            path
            for path, length in matched_lengths.items()
            if length == self._length[path]
        }

    def _lists(self, list_paths: set[TagPath]) -> set[TagPath]:
        """Return wrappers with only comments or teasers. In a `section`, only articles count."""
        wrappers = self._holding_only(
            {path for path in list_paths if path.tag != "pre"}
        )
        articles = self._holding_only(
            {p for p in list_paths if self.region[p].tag == "article"}
        )
        return articles | {
            p for p in wrappers if p.instances == 1 and p.tag != "section"
        }

    def _enclosed(
        self, best_path: TagPath, list_wrappers: set[TagPath]
    ) -> set[TagPath]:
        """Return the containers nested in the main content, excluding articles and lists.

        If `best_path` is inside a content tag, those tags define the main content. Otherwise it is
        that path's container plus any container with a content name.
        """
        enclosed = set()
        for inner in self._regions:
            outer = self.region[inner.parent]
            if best_path in self.marked:
                in_content = outer in self.marked
            else:
                is_body_region = (
                    outer is self.region[best_path] and outer.parent is not None
                )
                in_content = (
                    is_body_region or outer in enclosed or self._is_content(outer)
                )
            if in_content and inner.tag != "article" and inner not in list_wrappers:
                enclosed.add(inner)
        return enclosed

    def smooth(
        self, scores: dict[TagPath, float], list_paths: set[TagPath]
    ) -> dict[TagPath, float]:
        """Raise each score to its region's maximum, or to the decayed maximum of another region.

        A container counts as part of the enclosing content if it is unnamed, has a content name, or
        is nested in the main content. On pages that do not tag their content, sections and code
        listings are continuations: they inherit the scores of neighboring text and sections.
        """

        def is_content_part(region: TagPath) -> bool:
            return not region.names or not CONTENT_NAMES.isdisjoint(self._names[region])

        best_path = max(scores, key=scores.get)
        list_wrappers = self._lists(list_paths)
        enclosed = self._enclosed(best_path, list_wrappers)
        continuations = set()
        if best_path not in self.marked:
            sections = {r for r in self._regions if r.tag == "section"} - list_wrappers
            continuations = sections | self._holding_only(
                {p for p in scores if p.tag == "pre"}
            )

        max_score = defaultdict(float)
        continuation_score = defaultdict(float)
        for path, score in scores.items():
            max_score[self.region[path]] = max(max_score[self.region[path]], score)
        for inner in reversed(self._regions):
            outer = self.region[inner.parent]
            no_decay = (
                is_content_part(inner)
                and inner.tag != "article"
                and self._is_content(outer)
            )
            weight = 1 if no_decay or inner in enclosed else DECAY
            max_score[outer] = max(max_score[outer], weight * max_score[inner])
            if inner in continuations:
                continuation_score[outer] = max(
                    continuation_score[outer], max_score[inner]
                )
        for inner in self._regions:
            outer = self.region[inner.parent]
            no_decay = (
                inner in enclosed or is_content_part(inner) and outer.parent is not None
            )
            max_score[inner] = max(
                max_score[inner], (1 if no_decay else DECAY) * max_score[outer]
            )
            if inner in continuations:
                max_score[inner] = max(
                    max_score[inner], max_score[outer], continuation_score[outer]
                )
        return {path: max_score[self.region[path]] for path in scores}

    def stranded_headings(self, selected_paths: set[TagPath]) -> set[TagPath]:
        """Return selected headings whose parent's text was all dropped, e.g. "Related stories"."""
        retained = self._within(
            (path, 1) for path in selected_paths if path.tag not in HEADINGS
        )
        return {
            path
            for path in selected_paths
            if path.tag in HEADINGS
            and self._length[path.parent]
            and path.parent not in retained
            if path.parent not in self._around_title
            and not self._heads_article(path.parent)
        }

    def can_title(
        self, path: TagPath, next_path: TagPath, content_path: TagPath
    ) -> bool:
        """Return whether `path` is a heading in the content's parent region or a sibling region.

        An `h1` qualifies anywhere, provided the text that follows has no heading of its own.
        """
        if path.tag == "h1" and next_path.tag not in HEADINGS:
            return True
        outer = self.region.get(self.region[content_path].parent)
        is_nearby = outer in (
            self.region[path],
            self.region.get(self.region[path].parent),
        )
        return (
            path.tag in HEADINGS
            and is_nearby
            and outer is not None
            and outer.parent is not None
        )
