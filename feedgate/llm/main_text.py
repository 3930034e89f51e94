"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, adjusted for its link ratio. The node with the highest sum of child
densities is taken as the core of the article. The minimum density on the path from the body to that node
is the threshold for selecting other nodes. The selection is then expanded to the enclosing ``article``
element, where the threshold still applies.

Only hidden elements and non-content tags, such as scripts and menus, are pruned before scoring.
A class or id never removes a block directly. It only down-weights the density used for selection.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre dt figcaption caption summary".split())
CONTAINER_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl fieldset figure footer form header hgroup "
    "li main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
POST_TAGS = frozenset("article div li section".split())
# Content elements that naturally have low text density.
STRUCTURAL_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure ol pre table ul".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Words that only describe position or structure, as in "ad-slot". Any other word may change a label's meaning.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form global icons inner item left link "
    "links list main page panel posts primary right secondary section signup site slot text thread top unit wrap "
    "wrapper".split()
)
COMMENT_WORDS = frozenset("comment comments replies".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# For an unclosed section, match only the opening delimiter so that no following tag or text is consumed.
MARKED_SECTION = re.compile(r"<!\[(?:CDATA\[(?:(?!<!\[).)*?\]\]>|[^<>]*>)?", re.DOTALL)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the maximum code point.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of the best node's density sum that another node needs to be selected, unless their markup matches.
MIN_SHARE_OF_BEST = 0.3
MIN_SHARE_OF_THREAD = 0.05
MAX_LINK_SHARE = 0.5
MAX_BYLINE_CHARS = 60
MAX_NOTICE_CHARS = 400
# Density multipliers for labels that explicitly mark boilerplate and labels that only suggest it.
DECLARED, HINTED = 0.02, 0.5


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from ``html`` as blank-line-separated blocks, and its length ``n_chars``.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is parsed in
    full at any depth or length. All rows are kept, empty input is allowed, and existing output columns are overwritten.
    """
    extract_udf = F.arrow_udf(
        lambda pages: pa.array(
            [extract_article_text(page.as_py() or "") for page in pages], pa.string()
        ),
        "string",
    )
    return pages_df.withColumn("text", extract_udf("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@dataclass(eq=False)
class Node:
    """An element, or a block of ``text`` with its inline markup. Counts include all descendants.

    ``weight`` comes from the node's own labels, and ``trust`` is the product of the weights on its path from the root.
    """

    tag: str
    parent: Node | None = None
    classes: str = ""
    text: str = ""
    children: list[Node] = field(default_factory=list)
    excluded: bool = False
    weight: float = 1.0
    trust: float = 1.0
    holds_article: bool = False
    in_article: bool = False
    is_discussion: bool = False
    chars: float = 0
    tags: float = 0
    link_chars: float = 0
    link_tags: float = 0
    listed_chars: float = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: Node | None = None
    first_block: Node | None = None

    def walk(self, should_visit=lambda node: True) -> Iterator[Node]:
        """Yield this node and its descendants in document order, skipping subtrees that fail ``should_visit``."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(filter(should_visit, reversed(node.children)))

    def path(self) -> Iterator[Node]:
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def is_thread(self) -> bool:
        """Whether most children are containers with links, as is typical of comments and teasers."""
        n_linked = sum(
            child.tag in CONTAINER_TAGS and child.link_tags > 0
            for child in self.children
        )
        return n_linked >= 3 and 2 * n_linked > len(self.children)

    @property
    def is_post(self) -> bool:
        """Whether this container starts with a linked byline, as opposed to just having links in its prose."""
        byline = self.first_block
        if (
            self.tag not in POST_TAGS
            or not byline
            or byline.parent.tag in HEADING_TAGS | {"td", "th"}
        ):
            return False
        return (
            byline.link_tags > 0
            and byline.chars <= MAX_BYLINE_CHARS
            and byline.chars < self.chars
        )

    @property
    def is_titled(self) -> bool:
        return any(child.tag == "h1" for child in self.children)

    @property
    def is_marked(self) -> bool:
        """Whether the markup identifies this node as article content."""
        return self.in_article or self.is_titled

    @property
    def is_link_list(self) -> bool:
        """Whether most characters are ``listed_chars``, i.e. link text that is not part of a sentence."""
        return self.listed_chars > MAX_LINK_SHARE * self.chars and (
            self.link_tags > 1 or self.tag in ("ul", "ol")
        )

    @property
    def is_prose(self) -> bool:
        return (
            bool(self.text)
            and self.parent.tag not in HEADING_TAGS
            and not self.is_link_list
        )


def extract_article_text(html: str) -> str:
    body = _TreeBuilder().parse(html)
    nodes = _prune_and_score_nodes(body)
    best = _find_best_node(nodes)
    if best.is_link_list:
        # Many menus combined can outscore a short article.
        best = _find_best_node(
            [node for node in nodes if node.is_marked and node.chars > node.link_chars]
            or nodes
        )
    if best.trust <= DECLARED:
        # A long sidebar can outscore the article even after down-weighting.
        trusted = (node for node in nodes if node.is_marked and node.trust > DECLARED)
        best = _find_best_node(list(filter(_has_paragraph, trusted)) or nodes)
    is_notice_only = (
        best.trust <= DECLARED and sum(bool(node.text) for node in nodes) == 1
    )
    if not best.chars or best.is_link_list or is_notice_only:
        return ""
    threshold = min(node.density for node in best.path())
    dense_nodes = _select_dense_nodes(body, best, threshold)
    selected = dense_nodes | _find_article_nodes(nodes, best, dense_nodes)
    roots = [
        node
        for node in body.walk(lambda node: node.parent not in selected)
        if node in selected
    ]
    return "\n\n".join(
        block.text
        for block in _select_content_blocks(roots, best, dense_nodes, threshold)
    )


def composite_density(node: Node, body: Node) -> float:
    chars = max(node.chars, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    # Assume at least one link character, or the logarithm's base would be 1 on a page without links.
    body_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    base = math.log(
        chars / plain_chars * node.link_chars + body_link_ratio * chars + math.e
    )
    return (
        node.chars
        / tags
        * math.log(max(chars / link_chars * tags / link_tags, 1), max(base, 2))
    )


def _prune_and_score_nodes(body: Node) -> list[Node]:
    """Prune excluded nodes, then compute counts and weighted densities for the rest."""
    for node in reversed(list(body.walk())):
        node.holds_article |= any(child.holds_article for child in node.children)
        node.children = [child for child in node.children if not child.excluded]
        # Don't down-weight the article's ancestors: a page wrapper may be a form or have any class.
        node.weight = 1.0 if node.holds_article else node.weight
    nodes = list(body.walk())
    for notice in _find_notices_outside_headline(nodes):
        notice.weight = DECLARED
    for node in nodes[1:]:
        node.trust = node.parent.trust * node.weight
    for node in reversed(nodes):
        for child in node.children:
            node.chars += child.weight * child.chars
            node.tags += child.weight * (child.tags + bool(child.tag))
            node.link_chars += child.weight * child.link_chars
            node.link_tags += child.weight * child.link_tags
            node.listed_chars += child.weight * child.listed_chars
    for node in reversed(nodes):
        node.density = node.trust * composite_density(node, body)
        node.density_sum = sum(
            child.density for child in node.children if node.tag not in PARAGRAPH_TAGS
        )
        node.densest = max(
            [node, *(child.densest for child in node.children)],
            key=lambda n: n.density_sum,
        )
        node.first_block = (
            node
            if node.text
            else next((n.first_block for n in node.children if n.chars), None)
        )
        node.is_discussion = node.link_tags >= 3 and _is_discussion(node)
    return nodes


def _has_paragraph(node: Node) -> bool:
    blocks = (
        child.first_block
        for child in node.children
        if child.tag in ("", "p") and child.weight > DECLARED
    )
    return node.tag not in HEADING_TAGS and any(
        block and block.is_prose for block in blocks
    )


def _find_notices_outside_headline(nodes: list[Node]) -> Iterator[Node]:
    """Yield isolated, short, text-only divs outside the container of the page's headline and paragraphs."""

    def is_short_text_div(node: Node) -> bool:
        return (
            node.tag == "div"
            and len(node.children) == 1
            and 0 < len(node.children[0].text) <= MAX_NOTICE_CHARS
        )

    content = next(
        (
            node
            for node in nodes
            if node.is_titled and any(n.tag == "p" for n in node.children)
        ),
        None,
    )
    for ancestor in (
        content.parent.path()
        if content and content.parent and not content.in_article
        else ()
    ):
        for is_match, group in itertools.groupby(ancestor.children, is_short_text_div):
            if is_match and len(divs := list(group)) == 1:
                yield from divs


def _find_trailing_posts(parent: Node, best_path: set[Node]) -> list[Node]:
    """Return any posts that follow the article text, however few, along with the heading that introduces them."""

    def contains_only_posts(container: Node) -> bool:
        top_level_posts = (
            node
            for node in container.walk(lambda node: not node.parent.is_post)
            if node.is_post
        )
        post_chars = sum(
            post.chars for post in top_level_posts if post.first_block.listed_chars
        )
        return post_chars > 0 and container.chars - post_chars <= MAX_BYLINE_CHARS

    stack = [
        child
        for child in parent.children
        if child in best_path or child.chars and child.weight > DECLARED
    ]
    trailing = []
    while (
        stack
        and stack[-1] not in best_path
        and (stack[-1].is_link_list or contains_only_posts(stack[-1]))
    ):
        trailing.append(stack.pop())
    if trailing and stack and stack[-1].tag in HEADING_TAGS - {"h1"}:
        trailing.append(stack.pop())
    return trailing


def _is_discussion(node: Node) -> bool:
    """Return whether a node is a thread of posts with little other text, such as a heading and a short note."""
    if node.is_titled:
        return False
    posts = [child for child in node.children if child.is_post or child.is_discussion]
    non_post_chars = node.chars - sum(post.chars for post in posts)
    return (
        len(posts) >= 3 or any(post.is_discussion for post in posts)
    ) and non_post_chars <= 2 * MAX_BYLINE_CHARS


def _find_best_node(nodes: list[Node]) -> Node:
    """Return the node with the highest density sum, preferring a dense enough article node over a comment thread."""
    best = max(
        nodes, key=lambda node: (node.density_sum, bool(node.children), node.in_article)
    )
    if not best.is_thread:
        return best
    candidates = [node for node in nodes if node.is_titled]
    if best.is_discussion:
        outside_thread = nodes[0].walk(lambda node: node is not best)
        candidates += [
            node
            for node in outside_thread
            if node.in_article and not node.is_discussion
        ]
    candidate = max(candidates, key=lambda node: node.density_sum, default=best)
    return (
        candidate
        if candidate.density_sum >= MIN_SHARE_OF_THREAD * best.density_sum
        else best
    )


def _select_dense_nodes(body: Node, best: Node, threshold: float) -> set[Node]:
    """Select ``best``, the siblings that continue it, and other subtrees that meet the density threshold."""
    best_path = set(best.path())
    selected = {best}
    for node in body.walk(
        lambda node: node.density >= threshold
        and (node in best_path or not node.is_thread)
    ):
        root = node.densest
        if (
            root not in best_path
            and not root.is_thread
            and root.density_sum >= MIN_SHARE_OF_BEST * best.density_sum
        ):
            selected.add(root)
    if best.parent:
        selected.update(
            sibling
            for sibling in best.parent.children
            if _is_continuation(sibling, best)
        )
    return selected


def _find_article_nodes(
    nodes: list[Node], best: Node, dense_nodes: set[Node]
) -> set[Node]:
    """Return the ``article`` enclosing ``best``, plus the headline's article if no selected node has a headline."""

    def find_enclosing_article(start: Node) -> Node:
        return next((node for node in start.path() if node.tag == "article"), start)

    articles = {find_enclosing_article(best)}
    titled_nodes = [node for node in nodes if node.in_article and node.is_titled]
    if titled_nodes and not any(
        node.tag == "h1" for root in dense_nodes | articles for node in root.walk()
    ):
        articles.add(
            find_enclosing_article(max(titled_nodes, key=lambda node: node.density_sum))
        )
    return articles


def _select_content_blocks(
    roots: list[Node], best: Node, dense_nodes: set[Node], threshold: float
) -> list[Node]:
    """Return the text blocks under ``roots``, excluding link lists, notices and comments.

    Falls back to a looser filter if only headings would remain.
    """
    best_path = set(best.path())
    retained = best_path | dense_nodes
    notices = {
        child
        for node in best_path
        for child in _find_low_density_containers(node, retained, best, threshold)
    }
    boilerplate = {notice for notice in notices if notice.link_tags}
    for node in best_path:
        posts = [
            child for child in node.children if child.is_post and child not in retained
        ]
        if len(posts) >= 3 and not node.is_discussion:
            boilerplate.update(posts)
        if not node.is_discussion:
            boilerplate.update(_find_trailing_posts(node, best_path))

    best_has_paragraph = _has_paragraph(best)

    def is_excluded_by_weight(node: Node) -> bool:
        is_low_density = node.densest.density_sum < MIN_SHARE_OF_BEST * best.density_sum
        return node.weight <= DECLARED and (
            is_low_density or best_has_paragraph and node.trust < best.trust
        )

    def collect_blocks(should_skip) -> list[Node]:
        def should_visit(node: Node) -> bool:
            return node in best_path or not (
                node.is_link_list or is_excluded_by_weight(node) or should_skip(node)
            )

        return [
            node
            for root in filter(should_visit, roots)
            for node in root.walk(should_visit)
            if node.text
        ]

    blocks = collect_blocks(
        lambda node: node in boilerplate
        or node.is_discussion
        and node not in dense_nodes
    )
    # Trim only the ends: between content blocks, a low-density container without links is a lead or short paragraph.
    low_density_nodes = {node for notice in notices for node in notice.walk()}
    content_indices = [
        i for i, block in enumerate(blocks) if block not in low_density_nodes
    ]
    if all(blocks[i].parent.tag in HEADING_TAGS for i in content_indices):
        return collect_blocks(lambda node: False)
    return blocks[content_indices[0] : content_indices[-1] + 1]


def _find_low_density_containers(
    parent: Node, retained: set[Node], best: Node, threshold: float
) -> list[Node]:
    """Return child containers that fall below the threshold and have no structural tags.

    Density sums are aggregated by class, since an article may wrap each paragraph in its own container.
    """
    containers = [
        child
        for child in parent.children
        if child.tag in ("article", "div") and child not in retained
    ]
    density_by_class = Counter()
    for container in containers:
        density_by_class[container.classes] += (
            0 if container.is_discussion else container.densest.density_sum
        )
    return [
        container
        for container in containers
        if container.density < threshold
        and density_by_class[container.classes] < MIN_SHARE_OF_BEST * best.density_sum
        and not any(node.tag in STRUCTURAL_TAGS for node in container.walk())
    ]


def _is_continuation(sibling: Node, node: Node) -> bool:
    """Return whether ``sibling`` is another section of ``node``, its headline, or a paragraph in the same wrapper."""
    is_similar = (sibling.tag, sibling.classes) == (node.tag, node.classes) and (
        node.classes or node.tag == "section"
    )
    is_wrapped_paragraph = sibling.tag in PARAGRAPH_TAGS and node.parent.tag != "body"
    return (
        bool(is_similar or is_wrapped_paragraph or sibling.tag == "h1")
        and not sibling.is_link_list
    )


def _label_weight(tag: str, attributes: dict[str, str]) -> float:
    """Return ``DECLARED`` for labels like "ad-slot", ``HINTED`` for "share-price" or "has-sidebar", otherwise 1."""
    weight = 1.0
    for attribute in ("class", "id", "role"):
        for label in attributes.get(attribute, "").split():
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
            if words & BOILERPLATE_WORDS:
                # A section's id is often derived from its title, which can contain any word.
                is_title = (tag, attribute) == (
                    "section",
                    "id",
                ) and not words & COMMENT_WORDS
                weight = min(
                    weight,
                    (
                        HINTED
                        if is_title or words - BOILERPLATE_WORDS - LAYOUT_WORDS
                        else DECLARED
                    ),
                )
    return weight


def _is_sentence(text: str) -> bool:
    return text.rstrip().endswith((".", "!", "?", "。")) and any(map(str.isalpha, text))


class _TreeBuilder(HTMLParser):
    """Builds a tree of block elements. Inline elements are merged into text blocks, where only links count as tags."""

    def __init__(self):
        super().__init__()
        self.block = self.body = Node("body")
        self.open: list[tuple[str, Node | None, bool]] = []
        self.open_counts = Counter()
        self.hidden = 0
        self.pieces = []
        self.unlinked = []
        self.run = Node("")

    def parse(self, html: str) -> Node:
        self.feed(LONG_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._end_text()
        return self.body

    def parse_html_declaration(self, i):
        """Skip marked sections as if they were comments. The standard parser raises on unknown ones."""
        section = MARKED_SECTION.match(self.rawdata, i)
        return section.end() if section else super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            if tag == "hr":
                self._end_text()
            self.pieces.append(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        weight = _label_weight(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            self._open_block(tag, attributes, weight, is_hidden)
            return
        if tag == "a":
            self.handle_endtag("a")
            self.run.link_tags += not self.hidden
            self.run.tags += not self.hidden
        # Inline elements have no density to down-weight, so inline boilerplate is hidden instead.
        self._push(
            tag, None, weight <= DECLARED or is_hidden or tag in BOILERPLATE_TAGS
        )

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self._end_text()
        while self.open_counts[tag]:
            if self._pop() == tag:
                break

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)
            if self.open_counts["a"]:
                self.run.link_chars += len(data.strip())
            else:
                self.unlinked.append(data)

    def _open_block(
        self, tag: str, attributes: dict[str, str], weight: float, excluded: bool
    ) -> None:
        self._end_text()
        while (
            self.block.tag in PARAGRAPH_TAGS
            or self.block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self.block
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        is_page_header = not parent.in_article and tag == "header"
        if (
            tag == "form"
            or not parent.in_article
            and "header" in (attributes.get("id"), attributes.get("class"))
        ):
            weight = DECLARED
        self.block = Node(
            tag,
            parent,
            attributes.get("class", ""),
            excluded=excluded
            or bool(self.hidden)
            or tag in BOILERPLATE_TAGS - {"form"}
            or is_page_header,
            weight=weight,
            holds_article=tag in ("main", "h1")
            or is_article
            and not parent.in_article
            and weight > DECLARED,
            in_article=is_article or parent.in_article,
        )
        parent.children.append(self.block)
        self._push(tag, self.block, False)

    def _push(self, tag: str, block: Node | None, is_hidden: bool) -> None:
        self.open.append((tag, block, is_hidden))
        self.open_counts[tag] += 1
        self.hidden += is_hidden

    def _pop(self) -> str:
        tag, block, is_hidden = self.open.pop()
        if block:
            self._end_text()
            self.block = block.parent
        self.open_counts[tag] -= 1
        self.hidden -= is_hidden
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            node = self.run
            node.parent, node.in_article, node.text, node.chars = (
                self.block,
                self.block.in_article,
                text,
                len(text),
            )
            node.listed_chars = node.link_chars and node.link_chars * (
                not _is_sentence("".join(self.unlinked))
            )
            self.block.children.append(node)
        self.pieces, self.unlinked, self.run = [], [], Node("")
