"""Detect boilerplate lines in a page, regardless of their text density.

User comments and long notices have text-to-tag ratios as high as an article's. They are detected
by element name or structure instead, and then count as markup when the ratios are computed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np

from lendcurve.llm.html_lines import HEADING_TAGS, Element, Line

# A line with a higher fraction of link text is treated as a menu entry.
MAX_LINK_DENSITY = 0.7
# Minimum number of links that counts as a menu.
MIN_MENU_LINKS = 3
# Maximum length of a byline (author name and date).
MAX_BYLINE_CHARS = 80

_POST_TAGS = ("article", "div", "li", "section")
_SENTENCE_ENDS = (".", "!", "?", "。")


class LinePrefixSums:
    """Prefix sums of a per-line value, for constant-time range queries."""

    def __init__(self, values: Iterable[int]) -> None:
        self._sums = list(accumulate(values, initial=0))

    def between(self, start: int, end: int) -> int:
        """Return the sum over the lines in ``[start, end)``."""
        return self._sums[end] - self._sums[start]

    def inside(self, element: Element) -> int:
        """Return the sum over the lines of an element."""
        return self.between(element.first_line, element.end_line)


def menu_links(line: Line) -> int:
    """Count the menu entries in a line: every link in a row of links, otherwise one or zero."""
    is_link_row = line.links >= MIN_MENU_LINKS and 2 * line.link_chars > len(line.text)
    if is_link_row and not line.text.endswith(_SENTENCE_ENDS):
        return line.links
    is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return int(not is_prose and line.link_chars > MAX_LINK_DENSITY * len(line.text))


def content_candidate_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the lines outside boilerplate, link lists and comment threads."""
    char_sums = LinePrefixSums(
        len(line.text) * (not line.block.is_furniture) for line in lines
    )
    title_sums = LinePrefixSums(line.block.tag == "h1" for line in lines)

    def is_page_wrapper(suspect: Element, block: Element) -> bool:
        has_main = block.main is not None and block.main.suspect is suspect
        has_most_text = 2 * char_sums.inside(suspect) > char_sums.between(0, len(lines))
        has_title = (
            title_sums.inside(suspect) > 0 and suspect.end_line - suspect.first_line > 1
        )
        return has_main or (has_title and has_most_text)

    def is_candidate(line: Line) -> bool:
        block = line.block
        is_boilerplate = block.is_furniture or (
            block.suspect and not is_page_wrapper(block.suspect, block)
        )
        return not is_boilerplate and not menu_links(line)

    candidate_mask = np.array([is_candidate(line) for line in lines], bool)
    for thread in list(_find_comment_threads(lines, candidate_mask, title_sums)):
        candidate_mask[thread] = False
    return candidate_mask


def _find_comment_threads(
    lines: Sequence[Line], candidate_mask: np.ndarray, title_sums: LinePrefixSums
) -> Iterator[slice]:
    """Yield line slices for comment threads: runs of posts that follow other text.

    A post is an element that starts with a byline. Posts form a thread if they fill their own
    container or are several containers with the same structure. A single post also needs a
    heading, since an article body may start with a byline too.
    """
    byline_mask = [_is_byline(line) for line in lines]
    heading_mask = [line.block.tag in HEADING_TAGS for line in lines]
    prose_sums = LinePrefixSums(
        ok and not (a or b)
        for ok, a, b in zip(candidate_mask.tolist(), byline_mask, heading_mask)
    )
    post_groups: dict[tuple, list[Element]] = defaultdict(list)
    last_title_idx = 0
    for idx, line in enumerate(lines):
        if line.block.tag == "h1":
            last_title_idx = idx
        elif byline_mask[idx] and prose_sums.between(last_title_idx, idx):
            post = line.block
            while post.first_line == idx and not (
                post.tag in _POST_TAGS and prose_sums.inside(post)
            ):
                post = post.parent
            if post.first_line == idx and not title_sums.inside(post):
                base_name = post.name.partition(" ")[0].rstrip("0123456789")
                post_groups[
                    post.outer_box, post.tag, base_name, post is line.block
                ].append(post)

    for (container, *_), posts in post_groups.items():
        start = posts[0].first_line
        end = posts[-1].end_line
        if not prose_sums.between(
            container.first_line, start
        ) and not title_sums.inside(container):
            has_only_posts = not prose_sums.between(end, container.end_line)
            if len(posts) > 1 or (
                heading_mask[container.first_line] and has_only_posts
            ):
                yield slice(container.first_line, container.end_line)
        elif len(posts) > 1 and posts[0].tag != "li":
            yield from (slice(post.first_line, post.end_line) for post in posts)


def _is_byline(line: Line) -> bool:
    """Check for a short non-sentence line that has inline markup or sits directly in a div."""
    if len(line.text) > MAX_BYLINE_CHARS or line.text.endswith(_SENTENCE_ENDS):
        return False
    has_markup = line.link_chars > 0 or line.inline_tags > 1
    return line.block.tag == "div" or (
        has_markup and line.block.tag not in {"td", "th", *HEADING_TAGS}
    )
