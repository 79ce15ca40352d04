"""Extract the main text of web pages using text-to-tag ratios (after Weninger et al., 2010).

Each line's text-to-tag ratio is smoothed with its neighbours', and the lines are clustered into
dense and sparse groups. The densest region is then extended to the element that contains it and
its title, and to dense sibling containers, so that an article keeps its lead, its short paragraphs
and all parts of its body.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lendcurve.llm.html_furniture import (
    MAX_BYLINE_CHARS,
    MIN_MENU_LINKS,
    LinePrefixSums,
    content_candidate_mask,
    menu_links,
)
from lendcurve.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from lendcurve.llm.texts import text_or_empty, make_vectorized_udf, with_struct_fields

# The standard deviation of the smoothing kernel, in lines.
SIGMA = 1.0
# Maximum number of lines spanned by a title, subtitle and date.
HEAD_LINES = 3
# Weight multiplier for dense text that directly follows a title.
TITLE_BONUS = 3


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add ``text``: the article in each full ``html`` page, with blocks joined by single spaces.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Null, empty and boilerplate-only pages produce an empty string, and malformed markup is parsed
    on a best-effort basis. Ties between equally dense regions go to the first. For an article of a
    sentence or two, a much longer container with no boilerplate markers may be selected instead.
    """
    text = make_vectorized_udf(partial(_extract_batch_texts, sigma=sigma), "string")(
        text_or_empty("html")
    )
    return with_struct_fields(pages, struct(text.alias("text")))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalising the kernel at both ends."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the higher of two minimum-variance clusters; all true for constant input."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    counts = np.arange(1, len(values))
    sums = sorted_values.cumsum()[:-1]
    separation = (sums - counts * sorted_values.mean()) ** 2 / (
        counts * (len(values) - counts)
    )
    return values >= sorted_values[1 + separation.argmax()] - 1e-9


def _extract_batch_texts(pages: pa.Array, sigma: float) -> list[str]:
    return [_extract_page_text(parse_lines(html), sigma) for html in pages.to_pylist()]


def _extract_page_text(lines: Sequence[Line], sigma: float) -> str:
    candidate_mask = content_candidate_mask(lines)
    if not candidate_mask.any():
        return ""
    char_counts = candidate_mask * np.array(
        [max(len(line.text) - line.link_chars, 1) for line in lines]
    )
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    # Use a log scale so that one very long paragraph does not form its own cluster.
    dense_mask = upper_cluster_mask(np.log1p(smooth(ratios, sigma))) & candidate_mask
    weights = char_counts * (dense_mask if dense_mask.any() else candidate_mask)
    raw_dense_mask = upper_cluster_mask(np.log1p(ratios))
    # On a page that is mostly prose, clustering splits the prose itself, so also count long lines.
    prose_mask = raw_dense_mask | (np.maximum(ratios, weights) > MAX_BYLINE_CHARS)
    region = _find_content_region(lines, candidate_mask, weights, prose_mask)
    content_indices = _drop_inline_boilerplate(lines, region, weights, raw_dense_mask)
    return " ".join(lines[idx].text for idx in content_indices)


def _find_titles(lines: Sequence[Line], candidate_mask: np.ndarray) -> list[int]:
    """Return h1 line indices, falling back to h2. Skip site names (headings above a menu)."""
    indices_by_tag: dict[str, list[int]] = {"h1": [], "h2": []}
    links_ahead = 0
    for idx, line in reversed(list(enumerate(lines))):
        if not candidate_mask[idx]:
            links_ahead += menu_links(line)
            continue
        if line.block.tag in indices_by_tag and (
            links_ahead < MIN_MENU_LINKS or line.block.article
        ):
            indices_by_tag[line.block.tag].append(idx)
        links_ahead = 0
    return (indices_by_tag["h1"] or indices_by_tag["h2"])[::-1]


def _find_content_region(
    lines: Sequence[Line],
    candidate_mask: np.ndarray,
    weights: np.ndarray,
    prose_mask: np.ndarray,
) -> list[int]:
    """Return line indices for the element with the most dense text and the rest of the body."""
    indices, titles = np.flatnonzero(candidate_mask).tolist(), _find_titles(
        lines, candidate_mask
    )
    for semantic_tag in ("main", "article"):
        tag_indices = [
            idx for idx in indices if getattr(lines[idx].block, semantic_tag)
        ]
        # Teasers are also marked up as articles with titles, so only trust a semantic tag that
        # covers a fifth of the dense text, or half of it if there is a title outside.
        has_outside_title = not set(indices).difference(tag_indices).isdisjoint(titles)
        if (
            tag_indices
            and (2 if has_outside_title else 5) * weights[tag_indices].sum()
            >= weights[indices].sum()
        ):
            indices = tag_indices

    containers = {
        idx: lines[idx].block.article or lines[idx].block.box for idx in indices
    }
    title_set = set(titles)
    lead_indices = [idx for prev_idx, idx in pairwise(indices) if prev_idx in title_set]
    # The first line of a short article is sparse only because its neighbours are.
    weights = weights.copy()
    weights[lead_indices] = [len(lines[idx].text) for idx in lead_indices]
    group_weights = _sum_weights_by_group(containers, weights)
    for group_key in {_container_group_key(containers[idx]) for idx in lead_indices}:
        group_weights[group_key] *= TITLE_BONUS
    best_key = max(group_weights, key=group_weights.get)
    members = {
        idx: container
        for idx, container in containers.items()
        if _container_group_key(container) == best_key
    }
    if not next(iter(members.values())).name:
        members = {
            idx: container for idx, container in members.items() if weights[idx]
        } or members
    start = min(min(members), *(container.first_line for container in members.values()))
    end = max(max(members) + 1, *(container.end_line for container in members.values()))
    region: Sequence[int] = range(start, end)
    container = members[min(members)]
    if not container.article:
        # Ignore teaser titles, which do not belong to the adjacent text.
        titles = _find_titles(
            lines, candidate_mask & [not line.block.article for line in lines]
        )
    titles = [idx for idx in titles if idx < end]
    if titles and titles[-1] < start:
        region = _extend_to_title(lines, titles[-1], range(start, end), container)
    elif titles and not container.article:
        title_idx = next(idx for idx in titles if idx >= start)
        if (
            title_idx - start > 1
            and sum(map(menu_links, lines[start:title_idx])) >= MIN_MENU_LINKS
        ):
            text_range = range(min(title_idx, *members), max(members) + 1)
            region = _find_body_in_wrapper(lines, weights, text_range, end)
    content_indices = {idx for idx in region if candidate_mask[idx]}
    if not container.article:
        sibling_groups = _group_sibling_lines(lines, indices, container)
        has_title = not content_indices.isdisjoint(titles)
        content_indices.update(
            _find_remaining_body_lines(
                lines, sibling_groups, content_indices, prose_mask, has_title
            )
        )
    return sorted(content_indices)


def _group_sibling_lines(
    lines: Sequence[Line], indices: list[int], container: Element
) -> list[tuple[Element | None, list[int]]]:
    """Group the lines of the parent of ``container`` by child container.

    Runs of lines directly inside the parent have ``None`` as their container.
    """
    parent = container.outer_box
    num_lines = container.end_line - container.first_line
    while parent and parent.end_line - parent.first_line == num_lines:
        parent = parent.outer_box
    groups: list[tuple[Element | None, list[int]]] = []
    child = None
    for idx in filter(parent.holds, indices) if parent else ():
        if not (child and child.holds(idx)):
            child = None if lines[idx].block.box is parent else lines[idx].block.box
            while child and child.outer_box is not parent:
                child = child.outer_box
        if not groups or groups[-1][0] is not child:
            groups.append((child, []))
        if not lines[idx].block.article:
            groups[-1][1].append(idx)
    return groups


def _find_remaining_body_lines(
    lines: Sequence[Line],
    sibling_groups: list[tuple[Element | None, list[int]]],
    region: set[int],
    prose_mask: np.ndarray,
    has_title: bool,
) -> list[int]:
    """Return line indices in and between the groups with prose, excluding link containers.

    If the region has a title, a single paragraph outside it is treated as a notice or blurb.
    """
    link_sums = LinePrefixSums(map(menu_links, lines))
    text_groups = [
        group
        for container, group in sibling_groups
        if not (container and _is_link_container(container, link_sums))
    ]
    prose_indices: list[int] = []
    for group in text_groups:
        paragraphs = [
            i
            for i in group
            if i not in region and lines[i].block.tag not in HEADING_TAGS
        ]
        if prose_mask[paragraphs].any() and (len(paragraphs) > 1 or not has_title):
            prose_indices += group
    if not prose_indices:
        return []
    first = min(*region, prose_indices[0])
    last = max(*region, prose_indices[-1])
    return [idx for group in text_groups for idx in group if first <= idx <= last]


def _is_link_container(container: Element, link_sums: LinePrefixSums) -> bool:
    return link_sums.inside(container) >= max(
        MIN_MENU_LINKS, (container.end_line - container.first_line) / 2
    )


def _find_body_in_wrapper(
    lines: Sequence[Line], weights: np.ndarray, text_range: range, end: int
) -> range:
    """Return the line range of an article placed directly in the page wrapper, after the menu.

    The range continues through sections and tables. The next div is included only if it outweighs
    the preceding text, which is then just the lead.
    """
    stop = next(
        (i for i in range(text_range.stop, end) if lines[i].block.box.tag == "div"), end
    )
    if stop < end:
        div_end = lines[stop].block.box.end_line
        if weights[stop:div_end].sum() > weights[text_range.start : stop].sum():
            return range(text_range.start, div_end)
    return range(text_range.start, stop)


def _extend_to_title(
    lines: Sequence[Line], title_idx: int, body: range, container: Element
) -> Sequence[int]:
    """Extend the body to the preceding title, including the lead and other body sections.

    A container that starts with the title belongs to the article and is included in full. One with
    more content before the title is a page wrapper, so the article ends with the child that
    contains the body.
    """
    title_container = lines[title_idx].block.box
    while (
        not title_container.holds(body.start)
        and title_container.end_line - title_container.first_line <= HEAD_LINES
    ):
        title_container = title_container.outer_box
    if container.article or not title_container.holds(body.start):
        return [title_idx, *body] if body.start - title_idx <= HEAD_LINES else body
    if (
        title_container.tag not in ("", "body")
        and title_idx - title_container.first_line <= 1
    ):
        container = title_container
    while (
        container.first_line > title_idx and container.outer_box.first_line > title_idx
    ):
        container = container.outer_box
    return range(title_idx, max(container.end_line, body.stop))


def _drop_inline_boilerplate(
    lines: Sequence[Line],
    region: list[int],
    weights: np.ndarray,
    raw_dense_mask: np.ndarray,
) -> list[int]:
    """Drop unmarked boilerplate from a region: labels, link containers and orphaned headings."""
    containers = {idx: lines[idx].block.box for idx in region}
    group_weights = _sum_weights_by_group(containers, weights)
    body_key = max(group_weights, key=group_weights.get)
    last_body_idx = max(
        idx
        for idx, container in containers.items()
        if _container_group_key(container) == body_key
    )
    link_sums = LinePrefixSums(map(menu_links, lines))

    def is_boilerplate(idx: int, container: Element) -> bool:
        line = lines[idx]
        num_lines = container.end_line - container.first_line
        if (
            container.tag != "div"
            or _container_group_key(container) == body_key
            or container.holds(last_body_idx)
        ):
            return False
        if line.block.tag == "h1":
            return False
        if _is_link_container(container, link_sums):
            return True
        if line.link_chars and len(line.text) <= MAX_BYLINE_CHARS:
            return line.block is container or num_lines == 1
        return line.block is container and not raw_dense_mask[idx]

    content_indices = [
        idx
        for idx, container in containers.items()
        if not is_boilerplate(idx, container)
    ]
    # Remove trailing headings whose content was dropped.
    while (
        len(content_indices) > 1
        and lines[content_indices[-1]].block.tag in HEADING_TAGS
    ):
        if not containers[content_indices[-1]].holds(content_indices[-1] + 1):
            break
        content_indices.pop()
    return content_indices


def _sum_weights_by_group(
    containers: dict[int, Element], weights: np.ndarray
) -> Counter:
    group_weights: Counter = Counter()
    for idx, container in containers.items():
        group_weights[_container_group_key(container)] += weights[idx]
    return group_weights


def _container_group_key(container: Element) -> tuple | Element:
    """Return a key that groups similarly named sibling sections or single-paragraph divs."""
    if container.tag == "section" or (
        container.tag == "div" and container.end_line - container.first_line < 2
    ):
        return container.outer_box, container.tag, container.name.rstrip("0123456789")
    return container
