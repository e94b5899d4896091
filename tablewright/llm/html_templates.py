"""Infer a host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence vector (count per page) across a host come from the same part of its
template. Nesting these classes separates static text and repeating records from the *slots* that
hold page-specific text. The slot containing most of that text is the article.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import xor
from typing import NamedTuple

from tablewright.llm.html_pages import HEADING_TAGS, PROSE_TAGS, Block, Element, Page

# Length limit for the short field (a name or date) that identifies a record such as a user comment.
_MAX_FIELD_CHARS = 40
# Pages with a lower fraction of unique text are duplicates and cannot be used to infer a template.
_MIN_UNIQUE_TEXT_RATIO = 0.2
# A slot is rotating boilerplate if this fraction of its text recurs and, when the articles are also
# duplicated, it recurs this many times as often as they do.
_STOCK_SHARE, _STOCK_REPEATS = 0.9, 2
_MENU_LINK_DENSITY = 0.7
# Fraction of the text an element needs to be an article candidate, with and without the title.
_TITLED_SHARE, _UNTITLED_SHARE = 0.1, 0.5


class Token(NamedTuple):
    """Token statistics, summed over a host's pages. Text tokens have no ``tag``.

    ``page_chars`` is the total text length of the pages containing the token. For text directly
    inside an element, ``stock`` counts recurring characters, ``repeated`` counts them excluding
    each text's first page, and ``overlap`` counts them once per other page with the same text.
    ``n_nested`` is the page count of the element's most frequent child element.
    """

    token: int
    parent: int
    tag: str | None
    vector: int
    n_pages: int
    n_times: int
    position: int
    chars: int
    page_chars: int
    stock: int
    repeated: float
    overlap: float
    n_nested: int


class Template(NamedTuple):
    """Each class's tokens in document order, boilerplate tokens, and mean text length per slot."""

    classes: list[list[int]] = []
    boilerplate: list[int] = []
    slots: list[tuple[int, float]] = []


def fingerprint_layout(page: Page) -> int:
    """Hash the set of elements on a page, ignoring their counts and text."""
    return reduce(xor, {element.token for element in page.elements})


def tokenize_page(page: Page) -> Iterable[list]:
    """Return each token with its parent, tag, count, first position and content character count."""
    non_content = _find_non_content_elements(page)
    rows = {}
    for elem in page.elements:
        parent = elem.parent.token if elem.parent else -1
        rows.setdefault(
            elem.token, [elem.token, parent, elem.tag, 0, elem.position, 0]
        )[3] += 1
    for token, parent, position, text, link_chars in page.blocks:
        row = rows.setdefault(token, [token, parent.token, None, 0, position, 0])
        row[3] += 1
        if parent not in non_content:
            row[5] += len(text) - link_chars
            rows[parent.token][5] += len(text) - link_chars
    return rows.values()


def infer_template(recurring_tokens: list[Token]) -> Template:
    """Group a layout's recurring tokens into nested classes and separate boilerplate from slots."""
    children = defaultdict(list)
    for node in sorted(recurring_tokens, key=lambda node: (node.position, node.token)):
        children[node.parent].append(node)
    tokens = list(children[-1])
    for node in tokens:
        tokens += children[node.token]
    elements = [node for node in tokens if node.tag]
    classes = [
        members
        for members in _build_equivalence_classes(tokens)
        if not _is_on_duplicate_pages(members[0], elements, children)
    ]
    if not classes:
        return Template()

    boilerplate = {
        node.token for members in classes for node in members if not node.tag
    }
    class_tokens = {node.token for members in classes for node in members}
    boilerplate |= class_tokens & _find_boilerplate_slots(elements, children)

    weights = _content_chars_by_token(tokens, boilerplate)
    records = {members[0].token for members in classes if _is_record(members, children)}
    weights_without_records = _content_chars_by_token(tokens, boilerplate | records)
    if weights_without_records[0] >= _TITLED_SHARE * weights[0]:
        boilerplate, weights = boilerplate | records, weights_without_records
    return Template(
        [[node.token for node in members] for members in classes],
        sorted(boilerplate),
        [(node.token, weights[node.token]) for node in elements],
    )


def extract_article_text(page: Page, template: Template = Template()) -> str:
    """Join the article's text blocks. Without a template, rely on the page structure alone."""
    first_positions = {
        node.token: node.position for node in reversed([*page.elements, *page.blocks])
    }
    boilerplate = set(template.boilerplate)
    for members in template.classes:
        positions = [
            first_positions[token] for token in members if token in first_positions
        ]
        # A class does not apply to this page if its tokens appear in a different order.
        if positions != sorted(positions):
            boilerplate.difference_update(members)
    non_content = _find_non_content_elements(page, boilerplate)
    blocks = [
        b
        for b in page.blocks
        if b.parent not in non_content and b.token not in boilerplate
    ]
    trailing_lists = _find_trailing_lists(page, blocks, boilerplate)
    blocks = [block for block in blocks if block.parent not in trailing_lists]
    article = _with_descendants(
        page, _find_article_elements(page, blocks, dict(template.slots))
    )
    return " ".join(block.text for block in blocks if block.parent in article)


def _build_equivalence_classes(tokens: list[Token]) -> list[list[Token]]:
    """Group tokens by occurrence vector and enclosing class. Parents must precede their children.

    A token is assigned to the enclosing class with the same vector, or else to a class nested in
    its parent's. Recurring text with no markup of its own is treated as duplicated article content
    and excluded, along with any other tokens that share its vector.
    """
    class_paths, classes = {-1: ()}, defaultdict(list)
    for node in tokens:
        path = class_paths[node.parent]
        path = (
            path[: path.index(node.vector) + 1]
            if node.vector in path
            else (*path, node.vector)
        )
        class_paths[node.token] = path
        classes[path].append(node)
    excluded_vectors = {
        path[-1]
        for path, members in classes.items()
        if not any(node.tag for node in members)
    }
    valid_classes = [
        members for path, members in classes.items() if path[-1] not in excluded_vectors
    ]
    return [
        sorted(members, key=lambda node: node.position) for members in valid_classes
    ]


def _is_on_duplicate_pages(
    root: Token, elements: list[Token], children: dict[int, list[Token]]
) -> bool:
    """Return whether the pages containing a class are, on average, near-duplicates."""
    shared_chars = 0.0
    for element in elements:
        static_texts = [
            c
            for c in children[element.token]
            if not c.tag and c.n_pages >= root.n_pages
        ]
        pairwise_overlap = _mean_shared_chars(
            element, max(element.n_pages, root.n_pages)
        )
        shared_chars += max(
            pairwise_overlap, sum(text.chars / text.n_pages for text in static_texts)
        )
    return shared_chars >= (1 - _MIN_UNIQUE_TEXT_RATIO) * root.page_chars / root.n_pages


def _find_boilerplate_slots(
    elements: list[Token], children: dict[int, list[Token]]
) -> set[int]:
    """Find slots that contain only rotating boilerplate, as opposed to duplicated articles."""
    main_slot = max(
        elements, key=lambda e: e.chars / e.n_pages - _mean_shared_chars(e, e.n_pages)
    )
    article = min(
        [main_slot, *(e for e in elements if e.tag == "h1" and e.chars)],
        key=_mean_page_frequency,
    )
    is_article_duplicated = (
        article.stock >= (1 - _MIN_UNIQUE_TEXT_RATIO) * article.chars
    )

    def is_boilerplate(slot: Token) -> bool:
        # A page's only wrapper may contain the article directly when its usual children are absent.
        is_wrapper = (
            2 * slot.n_nested > slot.n_pages and slot.n_times < 2 * slot.n_pages
        )
        if (
            slot.tag in PROSE_TAGS
            or is_wrapper
            or any(child.tag for child in children[slot.token])
        ):
            return False
        repeats_more_than_articles = not is_article_duplicated or _mean_page_frequency(
            slot
        ) >= _STOCK_REPEATS * _mean_page_frequency(article)
        return slot.stock > _STOCK_SHARE * slot.chars and repeats_more_than_articles

    return {element.token for element in elements if is_boilerplate(element)}


def _mean_shared_chars(element: Token, n_pages: int) -> float:
    """Return the mean character overlap of an element's direct text between two of ``n_pages``."""
    return element.overlap / max(1, n_pages * (n_pages - 1))


def _mean_page_frequency(element: Token) -> float:
    """Return the mean number of pages on which a text directly inside the element appears."""
    return element.chars / max(1, element.chars - element.repeated)


def _is_record(members: list[Token], children: dict[int, list[Token]]) -> bool:
    """Return whether a class repeats within pages, with a short field, other text and no title."""
    root = members[0]
    fields = [node for node in members if node.tag and node.chars]
    if root.n_times == root.n_pages or root.tag not in (
        "article",
        "div",
        "li",
        "section",
    ):
        return False
    subtree = [root]
    for node in subtree:
        subtree += [child for child in children[node.token] if child.tag]
    if sum(node.chars > 0 for node in subtree) < 2 or any(
        node.tag == "h1" for node in subtree
    ):
        return False
    return any(
        node in subtree
        and node.tag not in HEADING_TAGS
        and node.chars < _MAX_FIELD_CHARS * node.n_times
        for node in fields
    )


def _content_chars_by_token(tokens: list[Token], boilerplate: set[int]) -> Counter:
    """Return the non-boilerplate characters per page in each element's subtree, keyed by token."""
    weights = Counter()
    n_pages = {node.token: node.n_pages for node in tokens if node.tag}
    for node in reversed(tokens):
        if node.tag:
            subtree_chars = weights[node.token] + node.chars / node.n_pages
            weights[node.token] = 0 if node.token in boilerplate else subtree_chars
            weights[node.parent] += weights[node.token]
        elif node.token in boilerplate:
            weights[node.parent] -= node.chars / n_pages[node.parent]
    return weights


def _sum_subtrees(page: Page, values: Iterable[tuple[Element, int]]) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(page.elements):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _find_non_content_elements(
    page: Page, boilerplate: set[int] = frozenset()
) -> set[Element]:
    """Find elements in boilerplate, in link lists, or marked as non-content by the markup."""
    chars = _sum_subtrees(page, ((b.parent, len(b.text)) for b in page.blocks))
    link_chars = _sum_subtrees(
        page, ((b.parent, b.link_chars) for b in page.blocks if b.link_chars)
    )
    titles = _sum_subtrees(
        page, ((e, 1) for e in page.elements if e.tag in ("h1", "main"))
    )
    prose_blocks = [
        b for b in page.blocks if b.parent.tag == "p" and 2 * b.link_chars < len(b.text)
    ]
    paragraphs = _sum_subtrees(page, ((b.parent, 1) for b in prose_blocks))

    def is_non_content(element: Element) -> bool:
        if element.token in boilerplate:
            return True
        if (
            element in titles
            and element in paragraphs
            and element.tag not in ("header", "nav")
        ):
            # This may be an article wrapper named after its sidebar, or a form wrapping the page.
            return element.is_furniture and 2 * chars[element] < chars[None]
        is_list = (
            element.tag in ("ul", "ol", "div", "section") and element not in paragraphs
        )
        is_menu = is_list and link_chars[element] > _MENU_LINK_DENSITY * chars[element]
        return element.is_furniture or is_menu

    return _with_descendants(page, set(filter(is_non_content, page.elements)))


def _find_trailing_lists(
    page: Page, blocks: list[Block], boilerplate: set[int]
) -> set[Element]:
    """Find lists after the start of the article that have a boilerplate heading or a form."""
    headings = [
        b.parent
        for b in page.blocks
        if b.token in boilerplate and b.parent.tag in HEADING_TAGS
    ]
    candidates = {
        elem.parent for elem in headings + [e for e in page.elements if e.tag == "form"]
    }
    title_pos = max(
        (block.position for block in blocks if block.parent.tag == "h1"), default=-1
    )
    body = [
        b for b in blocks if b.position > title_pos and b.parent.tag not in HEADING_TAGS
    ]
    prose_containers = {
        b.parent.parent if b.parent.tag in PROSE_TAGS else b.parent for b in body
    }
    trailing = {
        e
        for e in candidates - prose_containers
        if body and e.position > body[0].position
    }
    return _with_descendants(page, trailing)


def _find_article_elements(
    page: Page, blocks: list[Block], mean_chars: dict[int, float]
) -> set[Element]:
    """Descend to the slot containing the article, keeping any titles skipped along the way."""
    chars = _sum_subtrees(
        page, ((b.parent, len(b.text) - b.link_chars) for b in blocks)
    )
    titles = _sum_subtrees(
        page, ((b.parent, 1) for b in blocks if b.parent.tag == "h1")
    )
    body = _sum_subtrees(
        page, ((b.parent, 1) for b in blocks if b.parent.tag not in HEADING_TAGS)
    )
    semantic_tags = _sum_subtrees(
        page, ((e, 1) for e in page.elements if e.tag in ("article", "main"))
    )
    slot, skipped_titles = page.elements[0], set()
    while slot.tag != "article":
        children = [child for child in slot.children if child in chars]
        token_counts = Counter(child.token for child in children)
        unique_children = {
            child for child in children if token_counts[child.token] == 1
        }
        weights = {
            c: mean_chars.get(c.token, chars[c]) if c in unique_children else chars[c]
            for c in children
        }
        total = (
            sum(weights.values())
            + chars[slot]
            - sum(chars[child] for child in children)
        )
        titled = [child for child in children if child in titles and child in body]
        has_lead = slot in titles and any(
            c.tag in PROSE_TAGS and c in body for c in children
        )

        def score(child: Element) -> tuple:
            share = weights[child] / max(1, total)
            return (
                child in titles and child in semantic_tags,
                (titled == [child] or child in semantic_tags)
                and share >= _TITLED_SHARE,
                child in unique_children and share > _UNTITLED_SHARE and not has_lead,
            )

        candidates = [
            child
            for child in children
            if child.tag not in PROSE_TAGS and any(score(child))
        ]
        if not candidates:
            break
        slot = max(candidates, key=lambda child: (score(child), chars[child]))
        if slot not in titles and slot not in semantic_tags:
            skipped_titles.update(
                child for child in children if child in titles and child not in body
            )
    return {slot, *skipped_titles}
