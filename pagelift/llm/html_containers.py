"""Score a page's containers as main-content candidates and extract the text of any of them.

Class names and ids are only hints. Boilerplate inside the selected container is removed, but an ancestor's name never
disqualifies an article: it lowers the article's score, and the host-level vote decides. An ambiguous name does not
remove an article's body either. Such an element, an *insert*, is kept unless the host repeats it across articles.
"""

import re
from collections import Counter
from collections.abc import Callable, Container, Mapping

import xxhash

from pagelift.llm.html_outline import CONTAINERS, HEADINGS, Element, Outline

# Tags, roles and class or id tokens that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments cookie cookies disqus"
    " footer gdpr login masthead modal nav navbar newsletter pager pagination popup promo sidebar signup sponsored"
    " subscribe toolbar topbar widget".split()
)
# These can also be topics, as in ``side-effects``. Inside content they only count in names made of ``_SITE_WORDS``.
_WEAK_BOILERPLATE_WORDS = (_COMMENT_WORDS - _STRONG_BOILERPLATE_WORDS) | frozenset(
    "alert aside banner consent copyright crumbs disclaimer foot header legal menu navigation notice recommended"
    " related search share sharing side social sponsor".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
# Tokens that mark the article itself, and tokens that may also mark one of its ancestors.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# A name made up only of these tokens describes a structural role, even if it matches a heading.
_SITE_WORDS = (_BOILERPLATE_WORDS | _CONTENT_WORDS) | frozenset(
    "area articles bar block bottom box button buttons container form icon icons inner item items left link links list"
    " our page panel posts right site stories this to tools top us wrap wrapper".split()
)
# Strong tokens that also appear in names of topics and text boxes, such as ``cookie-recipe`` or ``builder-widget``.
_TOPIC_WORDS = frozenset("ad ads adv cookie cookies gdpr login modal widget".split())
# Next to a strong token, these only describe how the boilerplate is displayed.
_LAYOUT_WORDS = _SITE_WORDS | frozenset(
    "card holder inline label message mid middle module placeholder policy section slot space spot text unit".split()
)
# Combined with an article token, as in ``entry-content``, these identify the article body.
_BODY_WORDS = frozenset("body content text".split())
# On these tags, the name ``header`` refers to a text or table header rather than the page header.
_CAPTION_TAGS = HEADINGS | {"caption", "th", "thead", "tr"}
_SUBHEADINGS = HEADINGS - {"h1"}
# Names with one of these prefixes or suffixes describe an element's state or topic rather than its role.
_MODIFIER = re.compile(
    "(?:category|has|is|no|tag|with|without)[-_]|.*[-_](?:closed|disabled|enabled|off|on|open)$"
)
# Headings that start a comment section and almost never an article section.
_COMMENTS_HEADING = re.compile(
    r"""\d+ (?:comments?|repl(?:y|ies)|responses?|thoughts?(?= on))(?: (?:on|to) ["“].*)?:?"""
    r"|leave a (?:comment|reply)|readers?['’]? comments|comments \(\d+\)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Page-specific numbers, as opposed to the 8 in ``col-md-8``.
_SERIAL_NUMBER = re.compile(
    r"[0-9]{3,}|(?:(?<=post-)|(?<=page-)|(?<=node-)|(?<=entry-)|(?<=article-))[0-9]+"
)

# Fraction of a container's weight passed to its parent, so a parent only wins if it has substantially more text.
_WRAPPER_RATIO = 0.6
# The same fraction for repeated sibling containers without headings, such as comments and teasers.
_LISTING_RATIO = 0.15
_ARTICLE_BONUS, _CONTENT_BONUS = 3.0, 1.5
# Score multiplier for an article nested in an element with a boilerplate name.
_AMBIGUOUS_RATIO = 0.25
# Minimum link count and link density for an element to be a menu, unless it is within the article text.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Maximum number of blocks by which an article's title may precede its container.
_MAX_TITLE_DISTANCE = 3
# Boilerplate rarely has this many non-link characters.
_TEXT_CHARS = 160
# An element is treated as the body if it is more than this many times as long as all the remaining text.
_BODY_RATIO = 10


class _Node:
    """An element's classification flags and the aggregated statistics of its subtree."""

    def __init__(
        self,
        element: Element,
        parent: "_Node | None",
        heading: str,
        is_comment_section: bool,
    ):
        get_attr = element.attributes.get
        self.tag = element.tag
        self.parent = parent
        element_id = (
            ""
            if heading and _is_heading_anchor(get_attr("id", ""), heading)
            else get_attr("id", "")
        )
        names = [
            name
            for name in f"{get_attr('class', '')} {element_id}".split()
            if not _MODIFIER.match(name)
        ]
        tokens = _tokenize_names(" ".join(names))
        if self.tag in _CAPTION_TAGS and parent.in_text:
            tokens.discard("header")
        roles = {self.tag, get_attr("role", "").lower(), get_attr("itemprop")}
        label = get_attr("aria-label", "").lower()

        self.is_article = not roles.isdisjoint(("article", "articleBody"))
        self.is_post = self.is_article or not tokens.isdisjoint(_ARTICLE_WORDS)
        self.is_content = "main" in roles or not tokens.isdisjoint(_CONTENT_WORDS)
        self.in_text = (
            self.is_article or self.is_content or bool(parent and parent.in_text)
        )
        self.is_doubted = not tokens.isdisjoint(_WEAK_BOILERPLATE_WORDS)
        if self.is_doubted and parent.in_text:
            structural_tokens = set().union(
                *(
                    parts
                    for parts in map(_tokenize_names, names)
                    if parts <= _SITE_WORDS
                )
            )
            tokens -= _WEAK_BOILERPLATE_WORDS - structural_tokens
        self.is_comment = (
            is_comment_section
            or "comment" in roles
            or not _COMMENT_WORDS.isdisjoint({label, *tokens})
        )
        self.in_post = self.is_post or bool(parent and parent.in_post)
        self.in_main = (
            self.is_article or "main" in roles or bool(parent and parent.in_main)
        )
        if self.tag == "h1" and parent.parent:
            parent.in_text = parent.in_post = True
        # Headings in the header of an article, or of one of its sections, are part of the article.
        in_section = parent and parent.tag == "section" and parent.in_text
        in_article = bool(
            in_section or parent and parent.is_article or tokens & _ARTICLE_WORDS
        )
        self.names = names
        self.hints = tokens & _BOILERPLATE_WORDS
        has_role = not roles.isdisjoint(_BOILERPLATE_ROLES)
        may_be_main_header = (
            self.in_main
            and self.hints <= {"header"}
            and not has_role
            and "site" not in tokens
        )
        self.is_title_block = (in_article or may_be_main_header) and (
            self.tag == "header" or "header" in tokens
        )
        has_boilerplate_markup = self.tag in _BOILERPLATE_TAGS or has_role
        is_explicit = (
            has_boilerplate_markup or label in _BOILERPLATE_WORDS or self.is_comment
        )
        self.is_furniture = (
            is_comment_section
            or not self.is_title_block
            and bool(is_explicit or self.hints)
        )
        self.is_only_named = self.is_furniture and not is_explicit
        self._place_in_title()
        # Tags and roles are conclusive, unlike names. Forms are the exception because they can wrap a whole page.
        self.is_certain = (
            self.is_furniture and has_boilerplate_markup and self.tag != "form"
        )
        self.has_title, self.has_article = (
            self.tag == "h1" or "main" in roles,
            self.is_article,
        )

        # Distinguish siblings of the same kind by position, unless content names mark them as parts of one text.
        segment = self.kind = " ".join(
            [self.tag, *sorted({_SERIAL_NUMBER.sub("", name) for name in names})]
        )
        self.children: dict[str, int] = {}
        if parent and not self.is_content:
            parent.children[segment] = parent.children.get(segment, 0) + 1
            segment += f" {parent.children[segment]}"
        self.path = (
            xxhash.xxh64_intdigest(segment.encode(), parent.path if parent else 0) >> 1
        )

        self.is_titled = self.is_link_list = self.is_link_row = False
        self.has_heading, self.has_loose_title = self.tag in HEADINGS, self.tag == "h1"
        self.all_chars = self.all_blocks = self.chars = self.blocks = self.links = (
            self.link_chars
        ) = 0
        self.weight = 0.0

    def _place_in_title(self) -> None:
        """Mark elements in a title block as bylines, and therefore boilerplate, unless they contain a heading."""
        parent = self.parent
        self.in_title = bool(
            parent
            and (parent.is_title_block or parent.in_title and parent.tag != "hgroup")
        )
        self.is_byline = self.in_title and not (
            self.is_furniture or self.is_title_block or self.tag == "hgroup"
        )
        self.is_furniture |= self.is_byline
        node = self
        while self.tag in HEADINGS and node.is_byline:
            node.is_byline = node.is_furniture = False
            node = node.parent


class Page:
    """A parsed page with ``scores`` per container path. A path is a hash of the tags and classes from the root down.

    ``inserts`` holds the hashes of texts that are kept despite having boilerplate names.
    """

    def __init__(self, html: str):
        outline = Outline.of(html)
        self._nodes: list[_Node] = []
        headings = _find_first_headings(outline)
        comment_sections = _find_comment_sections(outline)
        for index, element in enumerate(outline.elements):
            parent = self._nodes[element.parent] if index else None
            self._nodes.append(
                _Node(
                    element, parent, headings.get(index, ""), index in comment_sections
                )
            )
        self._blocks = [
            (self._nodes[block.element], block.text) for block in outline.blocks
        ]
        for block in outline.blocks:
            node = self._nodes[block.element]
            node.weight = node.all_chars = node.chars = (
                node.chars + len(block.text) - block.link_chars
            )
            node.all_blocks = node.blocks = node.blocks + 1
            node.links, node.link_chars = (
                node.links + block.links,
                node.link_chars + block.link_chars,
            )
            node.is_link_row |= block.links >= _MENU_LINKS and not block.is_prose
        for node in self._nodes[:0:-1]:
            node.parent.all_chars += node.all_chars
            node.parent.all_blocks += node.all_blocks

        dropped = self._dropped(set())
        if not any(
            (node.has_title or node.has_article) and node not in dropped
            for node in self._nodes
        ):
            self._clear_wrappers()
        self._insert_hashes = self._text_hashes(self._clear_misnamed())
        self.inserts = sorted(set(self._insert_hashes.values()))
        self._add_up()

        self.scores: Counter[int] = Counter()
        for node, multiplier in self._candidates().items():
            if (
                multiplier
                and node.blocks
                and (node.tag in CONTAINERS or not node.parent)
            ):
                name_bonus = _CONTENT_BONUS if node.is_content else 1
                bonus = (
                    _ARTICLE_BONUS if node.is_article or node.is_titled else name_bonus
                )
                self.scores[node.path] += (
                    multiplier
                    * bonus
                    * (node.chars if node.is_article else node.weight)
                )

    def best_path(self, odds: Mapping[int, float] | None = None) -> int | None:
        """Return the path with the highest score, weighted by its ``odds`` if any. Ties go to the innermost path."""
        odds = odds or {}
        return max(
            reversed(self.scores),
            key=lambda path: self.scores[path] * odds.get(path, 1),
            default=None,
        )

    def story(self) -> int:
        """Return a hash of the page's titles, which is the same across copies and revisions of an article."""
        return _hash_texts([text for node, text in self._blocks if node.tag == "h1"])

    def text(self, path: int | None, repeated: Container[int] = ()) -> str:
        """Return the text of the containers at ``path`` without boilerplate, including a title just before them.

        An article split across containers of the same kind is returned in full, with the headings and paragraphs
        between them. Link lists are kept unless they precede all other text or the container is the page itself.
        Inserts listed in ``repeated`` are removed unless they make up most of the article.
        """
        at_path = {node for node in self._nodes if node.path == path}
        # If exactly one article has the title, the others at this path are teasers.
        titled = {node for node in at_path if node.tag == "article" and node.is_titled}
        at_path = titled if len(titled) == 1 else at_path
        splits = {
            (part.parent, part.kind)
            for part in map(_find_content_part, at_path)
            if part
        }
        included: set[_Node] = set()
        unwrapped = {parent for parent, _ in splits}
        for node in self._nodes:
            if (
                node in at_path
                or node.parent in included
                or (node.parent, node.kind) in splits
                and not node.is_titled
            ):
                included.add(node)
            elif node.parent in unwrapped and node.tag not in CONTAINERS:
                unwrapped.add(node)
        ancestors: set[_Node | None] = {None}
        for node in at_path:
            while node not in ancestors:
                ancestors.add(node)
                node = node.parent
        dropped, links = self._dropped(ancestors), self._below(
            lambda node: node.is_link_list and node not in ancestors
        )
        repeats = {
            node
            for node, digest in self._insert_hashes.items()
            if digest in repeated and node not in ancestors
        }
        if repeats and 2 * sum(node.chars for node in repeats & included) < sum(
            node.chars for node in at_path
        ):
            dropped |= self._below(lambda node: node in repeats)
        blocks = [(node, text) for node, text in self._blocks if node not in dropped]
        selected = [index for index, (node, _) in enumerate(blocks) if node in included]
        non_link = [index for index in selected if blocks[index][0] not in links]
        selected = (
            selected[selected.index(non_link[0]) :]
            if non_link and self._nodes[0] not in included
            else non_link
        )
        if selected:
            selected = sorted(
                {
                    *selected,
                    *(
                        i
                        for i in range(selected[0], selected[-1])
                        if blocks[i][0] in unwrapped
                    ),
                }
            )
        if selected and all(blocks[index][0].tag != "h1" for index in selected):
            preceding = range(max(selected[0] - _MAX_TITLE_DISTANCE, 0), selected[0])
            selected[:0] = [
                index for index in preceding if blocks[index][0].tag == "h1"
            ][-1:]
        return "\n".join(blocks[index][1] for index in selected)

    def _dropped(self, exempt: set) -> set[_Node]:
        """Return the boilerplate nodes that are not ``exempt``, along with their descendants."""
        return self._below(lambda node: node.is_furniture and node not in exempt)

    def _below(self, predicate: Callable[[_Node], bool]) -> set[_Node]:
        subtree_nodes: set[_Node] = set()
        for node in self._nodes[1:]:
            if node.parent in subtree_nodes or predicate(node):
                subtree_nodes.add(node)
        return subtree_nodes

    def _candidates(self) -> dict[_Node, float]:
        """Return each node's score multiplier. Inside boilerplate it is zero except within nodes marked as articles.

        Comments often use article tags, so a node in a comment section needs a title to qualify.
        """
        excluded = self._below(
            lambda node: node.is_furniture and node.is_certain or node.is_link_list
        )
        comments = self._below(lambda node: node.is_furniture and node.is_comment)
        multipliers = {self._nodes[0]: 1.0}
        for node in self._nodes[1:]:
            is_text = node.is_content and not node.is_furniture and node.blocks > 1
            has_content_hint = node.is_article or node.tag == "main" or is_text
            is_eligible = (
                node.is_titled or has_content_hint and node not in comments
            ) and node not in excluded
            inherited = (
                0
                if node.is_furniture or node.is_link_list
                else multipliers[node.parent]
            )
            multipliers[node] = max(inherited, _AMBIGUOUS_RATIO * is_eligible)
        return multipliers

    def _clear_wrappers(self) -> None:
        """Unflag boilerplate that contains an article and most of the text, such as a form wrapping the whole page."""
        for node in self._nodes[:0:-1]:
            node.has_article &= not node.is_comment
            node.parent.has_title |= node.has_title
            node.parent.has_article |= node.has_article
        for node in self._nodes:
            has_most_text = (
                node.all_blocks > 1 and 2 * node.all_chars > self._nodes[0].all_chars
            )
            node.is_furniture &= not (
                has_most_text and (node.has_title or node.has_article)
            )

    def _clear_misnamed(self) -> set[_Node]:
        """Reclassify boilerplate nodes with ambiguous names as content and return them.

        A node qualifies if it also has an article body name. Otherwise, the elements sharing its name must contain
        enough text, and it must either be in an article with a name that could be a topic, or hold nearly all the text
        of the article or page.
        """
        flagged = {
            node: _get_ambiguous_names(node)
            for node in self._nodes
            if node.is_furniture and node.is_only_named
        }
        char_counts: Counter[str] = Counter()
        for node, names in flagged.items():
            char_counts.update(dict.fromkeys(names, node.all_chars))
        reclassified = {
            node
            for node in flagged
            if node.parent.in_text and any(map(_is_article_body_name, node.names))
        }
        if candidates := [
            node
            for node, names in flagged.items()
            if any(char_counts[n] >= _TEXT_CHARS for n in names)
        ]:
            dropped = self._dropped(set())
            retained = [
                node
                for node in self._nodes
                if node not in dropped and node.tag not in HEADINGS
            ]
            page_chars = sum(n.chars for n in retained)
            post_chars = sum(n.chars for n in retained if n.in_post)
            for node in candidates:
                if node.parent.in_post:
                    is_text = (
                        node.hints <= _TOPIC_WORDS
                        or node.all_chars > _BODY_RATIO * post_chars
                    )
                else:
                    is_text = (
                        not post_chars and node.all_chars > _BODY_RATIO * page_chars
                    )
                if is_text:
                    reclassified.add(node)
        for node in reclassified:
            node.is_furniture = False
        return reclassified

    def _text_hashes(self, nodes: set[_Node]) -> dict[_Node, int]:
        """Hash the full text of each outermost node in ``nodes``."""
        if not nodes:
            return {}
        outermost: dict[_Node, _Node] = {}
        for node in self._nodes:
            if node.parent in outermost or node in nodes:
                outermost[node] = outermost.get(node.parent, node)
        texts_by_node: dict[_Node, list[str]] = {}
        for node, text in self._blocks:
            if node in outermost:
                texts_by_node.setdefault(outermost[node], []).append(text)
        return {node: _hash_texts(texts) for node, texts in texts_by_node.items()}

    def _add_up(self) -> None:
        """Aggregate node statistics bottom-up, excluding boilerplate and menus.

        The innermost container with an ``h1`` and other text is flagged ``is_titled`` and treated like an article.
        """
        for node in self._nodes[:0:-1]:
            is_menu = (
                node.links >= _MENU_LINKS
                and node.link_chars >= _MENU_LINK_SHARE * (node.chars + node.link_chars)
            )
            node.is_furniture |= is_menu and (
                node.is_link_row or node.is_doubted or node.parent.is_doubted
            )
            node.is_titled = (
                node.has_loose_title and node.blocks > 1 and node.tag in CONTAINERS
            )
            node.is_link_list = is_menu and not (node.is_titled or node.is_article)
            if not (node.is_furniture or node.is_link_list):
                parent = node.parent
                is_paragraph = (
                    node.blocks == 1 and not node.is_article and not node.is_content
                )
                wraps = (
                    node.tag in CONTAINERS
                    and node.tag != "section"
                    and not is_paragraph
                )
                is_list_item = (
                    parent.children.get(node.kind, 0) > 1 and not node.has_heading
                )
                parent.weight += node.weight * (
                    1
                    if not wraps
                    else _LISTING_RATIO if is_list_item else _WRAPPER_RATIO
                )
                parent.has_loose_title |= node.has_loose_title and not node.is_titled
                parent.has_heading |= node.has_heading
                parent.chars, parent.blocks = (
                    parent.chars + node.chars,
                    parent.blocks + node.blocks,
                )
                parent.links, parent.link_chars = (
                    parent.links + node.links,
                    parent.link_chars + node.link_chars,
                )


def _find_content_part(node: _Node) -> _Node | None:
    """Return the node, or a wrapper with no other text, if it is one of several parts of a titled or content parent.

    An article is considered complete. So is a container that includes the title, unless its parent has an article name.
    """
    is_titled = False
    while (parent := node.parent) and not node.is_article:
        is_titled |= node.is_titled
        is_content_parent = (
            parent.is_post or not is_titled and (parent.is_titled or parent.is_content)
        )
        if is_content_parent and parent.children.get(node.kind, 0) > 1:
            return node
        if parent.blocks > node.blocks:
            break
        node = parent
    return None


def _find_first_headings(outline: Outline) -> dict[int, str]:
    """Map element indices to heading text: the element's own if it is a heading, else its first child heading's."""
    headings: dict[int, str] = {}
    for block in reversed(outline.blocks):
        if (element := outline.elements[block.element]).tag in HEADINGS:
            headings[block.element] = headings[element.parent] = block.text
    return headings


def _find_comment_sections(outline: Outline) -> set[int]:
    """Return the indices of elements whose first block is a comment section heading."""
    sections, previous = set(), 0
    for block in outline.blocks:
        element = outline.elements[block.element]
        if (
            element.tag in _SUBHEADINGS
            and previous < element.parent
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            sections.add(element.parent)
        previous = block.element
    return sections


def _get_ambiguous_names(node: _Node) -> list[str]:
    """Return the node's boilerplate names if they all contain non-layout tokens or all denote a content wrapper."""
    flagged = {
        name: tokens
        for name in node.names
        if (tokens := _tokenize_names(name)) & node.hints
    }
    is_wrapper = (
        node.in_post and "content" in tokens and tokens & {"wrap", "wrapper"}
        for tokens in flagged.values()
    )
    return (
        list(flagged)
        if all(tokens - _LAYOUT_WORDS for tokens in flagged.values()) or all(is_wrapper)
        else []
    )


def _is_article_body_name(name: str) -> bool:
    tokens = _tokenize_names(name)
    return len(tokens) == 2 and bool(tokens & _ARTICLE_WORDS and tokens & _BODY_WORDS)


def _hash_texts(texts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(texts).encode(errors="surrogatepass")) >> 1


def _is_heading_anchor(name: str, heading: str) -> bool:
    """Return whether an id is just an anchor slug of its heading, such as ``related-work``, rather than a role."""
    tokens = _tokenize_names(name)
    return (
        tokens == _tokenize_names(heading)
        and tokens.isdisjoint(_COMMENT_WORDS)
        and not tokens <= _SITE_WORDS
    )


def _tokenize_names(names: str) -> set[str]:
    return {token.lower() for token in _NAME_WORD.findall(names)}
