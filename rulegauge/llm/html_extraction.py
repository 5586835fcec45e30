"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node is dense if it has many characters per tag and few of them in links. The main content is the
subtree with the highest sum of child densities. The minimum density on the path from that subtree
to the body is the page's threshold. Only nodes that meet it are searched for additional content.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.html_nodes import (
    ARTICLE_CLASSES,
    DECLARED,
    HEADINGS,
    SUSPECTED,
    Node,
    parse_nodes,
)

# Another subtree counts as content if its density sum is at least this fraction of the maximum.
_EXTRA_CONTENT_RATIO = 0.5

# Sibling tags that indicate a subtree is only one section of an article.
_PROSE_TAGS = HEADINGS | {"blockquote", "header", "hgroup", "p", "pre"}

# Tags and classes of elements that may contain an article, regardless of their other classes.
_CONTAINER_CLASSES = ARTICLE_CLASSES | {
    "container",
    "content",
    "form",
    "layout",
    "page",
    "wrapper",
}

_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)",
    re.IGNORECASE,
)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by how rare links are in the node versus its page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


class _PageStats:
    """Per-node text statistics for a page. Boilerplate text is excluded from the counts."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.is_read = self._outside_furniture()
        self.chars = self._totals(
            len(n.text) * keep for n, keep in zip(nodes, self.is_read)
        )
        self.link_chars = self._totals(
            n.link_chars * keep for n, keep in zip(nodes, self.is_read)
        )
        self.links = self._totals(node.links for node in nodes)
        tags = self._totals(bool(node.tag) + node.links for node in nodes)
        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        node_stats = zip(self.chars, tags, self.link_chars, self.links)
        self.density = [composite_density(*stats, link_ratio) for stats in node_stats]

        # Children come after their parents, so a single reverse pass aggregates every subtree.
        self.sums = [0.0] * len(nodes)
        self.densest = list(range(len(nodes)))
        max_sums = [0.0] * len(nodes)
        for i, node in reversed(list(enumerate(nodes))):
            if self.sums[i] >= max_sums[i]:
                self.densest[i], max_sums[i] = i, self.sums[i]
            if i:
                self.sums[node.parent] += self.density[i]
                if max_sums[i] >= max_sums[node.parent]:
                    self.densest[node.parent] = self.densest[i]
                    max_sums[node.parent] = max_sums[i]

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Sum per-node values over each subtree."""
        prefix_sums = [0, *accumulate(values)]
        return [
            prefix_sums[node.end] - prefix_sums[i] for i, node in enumerate(self.nodes)
        ]

    def _outside(self, roots: set[int]) -> list[bool]:
        """Return a mask of the nodes that are outside all of the given subtrees."""
        outside = [True] * len(self.nodes)
        for i, node in enumerate(self.nodes):
            outside[i] = outside[node.parent] and i not in roots
        return outside

    def _comment_sections(self) -> Iterator[int]:
        """Yield the indices of containers that start with a heading such as "3 comments".

        A one-word heading could be an article section, so its container must have a post or form.
        """
        nodes = self.nodes
        posts = self._totals(n.tag in ("article", "form") for n in self.nodes)
        for i, (node, heading, title) in enumerate(zip(nodes, nodes[1:], nodes[2:])):
            has_heading = heading.tag in HEADINGS and (
                heading.parent,
                title.parent,
            ) == (i, i + 1)
            if node.tag in ("div", "section") and has_heading and heading.tag != "h1":
                if _COMMENTS_HEADING.fullmatch(title.text) and (
                    posts[i] or " " in title.text
                ):
                    yield i

    def _outside_furniture(self) -> list[bool]:
        """Return a mask of the nodes that are outside boilerplate.

        Suspected boilerplate is kept if it contains `main`, or a headline and most of the text
        outside known boilerplate. A headline is an `h1`. For likely article containers, the page's
        highest-level heading also qualifies.
        """
        nodes = self.nodes
        boilerplate = {i for i, node in enumerate(nodes) if node.furniture == DECLARED}
        boilerplate.update(self._comment_sections())
        is_candidate = self._outside(boilerplate)
        chars = self._totals(
            len(node.text) * keep for node, keep in zip(nodes, is_candidate)
        )
        mains, headlines = (
            self._totals(n.tag == tag for n in nodes) for tag in ("main", "h1")
        )
        headings = (
            (n.tag, i) for i, n in enumerate(nodes) if n.tag in HEADINGS and chars[i]
        )
        _, top_heading = min(headings, default=("", -1))
        for i, node in enumerate(nodes):
            if node.furniture == SUSPECTED and not mains[i]:
                is_container = not _CONTAINER_CLASSES.isdisjoint(
                    [node.tag, *node.classes.split()]
                )
                has_headline = headlines[i] or (
                    is_container and i < top_heading < node.end
                )
                if not (has_headline and 2 * chars[i] > chars[0]):
                    boilerplate.add(i)
        return self._outside(boilerplate)

    def _children(self, index: int) -> Iterator[int]:
        child = index + 1
        while child < self.nodes[index].end:
            if self.chars[child]:
                yield child
            child = self.nodes[child].end

    def _core(self) -> int:
        """Return the densest subtree, searching within its article if it only wraps a short one."""
        root = self.densest[0]
        subtree = range(root, self.nodes[root].end)
        articles = [
            i for i in subtree if self.nodes[i].tag == "article" and self.chars[i]
        ]
        has_prose_child = any(
            self.nodes[i].tag in _PROSE_TAGS for i in self._children(root)
        )
        return (
            self.densest[articles[0]]
            if len(articles) == 1 and not has_prose_child
            else root
        )

    def _plain_chars(self, index: int) -> int:
        return self.chars[index] - self.link_chars[index]

    def _with_its_kin(self, index: int) -> list[int]:
        """Return the range of siblings spanning a node and its prose or same-type siblings."""
        node = self.nodes[index]
        node_type = (
            (node.tag, node.classes) if node.classes or node.tag == "section" else None
        )
        siblings = {n: self.nodes[n] for n in self._children(node.parent)}
        related = [
            n
            for n, other in siblings.items()
            if n == index
            or other.tag in _PROSE_TAGS
            or (other.tag, other.classes) == node_type
        ]
        return [n for n in siblings if related[0] <= n <= related[-1]]

    def _content_roots(self, path: list[int], threshold: float) -> Iterator[int]:
        """Yield the roots of the full article around the densest subtree and any extra content."""
        articles = [i for i in path if self.nodes[i].tag == "article"]
        yield (root := articles[0] if articles else path[0])
        while root and self.nodes[root].tag not in ("article", "main"):
            section, parent = self._with_its_kin(root), self.nodes[root].parent
            yield from (i for i in section if i != root)
            if sum(map(self._plain_chars, section)) < self._plain_chars(parent):
                break
            root = parent

        stack = [0]
        while stack:
            i = stack.pop()
            candidate = self.densest[i]
            if self.density[i] >= threshold and i != root:
                stack += self._children(i)
                is_peer = not articles or self.nodes[candidate].tag == "article"
                if (
                    is_peer
                    and self.sums[candidate]
                    >= _EXTRA_CONTENT_RATIO * self.sums[path[0]]
                ):
                    if len(list(self._children(candidate))) > 1:
                        yield candidate

    def main_blocks(self) -> Iterator[str]:
        """Yield the content's text blocks, skipping link lists at or below the threshold."""
        path = [self._core()]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        threshold = min(self.density[i] for i in path)
        roots = set(self._content_roots(path, threshold))
        keep = [False] * len(self.nodes)
        for i, node in enumerate(self.nodes):
            is_link_list = (
                self.links[i] > 1 and 3 * self.link_chars[i] > 2 * self.chars[i]
            )
            is_noise = (
                is_link_list
                and node.tag not in ("", "p")
                and self.density[i] <= threshold
            )
            keep[i] = (
                (i in roots or keep[node.parent]) and self.is_read[i] and not is_noise
            )
            if keep[i] and node.text:
                yield node.text


def main_text(html: str | None) -> str:
    """Extract the article text from a single page."""
    return "\n\n".join(_PageStats(parse_nodes(html or "")).main_blocks())


def _extract_main_text_batch(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's article text.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order with a blank line. Density ties go to the first, outermost
    subtree. No shuffle is required.

    Null or empty pages, and pages without an article, produce an empty string. There is no limit on
    page length or nesting depth. If a page is truncated inside a tag, the partial tag is dropped.
    All rows and other columns are preserved, including duplicates and nulls, except that an
    existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text", F.pandas_udf(_extract_main_text_batch, "string")("html")
    ).drop("html")
