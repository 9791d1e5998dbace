"""A lenient, linear-time HTML parser that builds a tree of block elements with text blocks as leaves."""

import html
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

#: Block-level tags, grouped by structural role.
TAG_GROUPS = {
    "box": "html body div center details summary hgroup address",
    "section": "section",
    "article": "article main",
    "landmark": "nav header footer aside form fieldset legend dialog menu",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "inset": "blockquote pre figure figcaption",
}
#: Keywords in tag names, classes, ids and roles, grouped by hint category. Each category is one bit in a mask.
HINT_WORDS = {
    "content": "article main content post entry story prose",
    "header": "header masthead topbar logo brand branding tagline",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    "footer": "footer foot copyright legal colophon contentinfo",
    "sidebar": "aside sidebar side widget widgets rail complementary related recommended popular trending teaser",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer paywall",
    "action": "form newsletter subscribe signup login search share sharing social tags",
    "comments": "comment comments reply replies respond responses discussion feedback",
}
# "Comments" in common languages. On its own, the word can also be a section heading within the article.
_COMMENT_CAPTION_PATTERN = (
    "comments|kommentare|commentaires|comentarios|comentários|commenti|reacties|komentarze|komentar|yorumlar"
    "|bình luận|комментарии|التعليقات|评论|コメント|댓글"
)
#: Common boilerplate captions. A caption at the start of a container is as strong a hint as a class name.
CAPTIONS = {
    "sidebar": r"(related|popular|recent|more) (articles|posts|stories)|most read|you (may|might) also like",
    "advert": r"advertisements?|sponsored( content| links)?",
    "action": r"share this( \w+)?|follow us|(subscribe to our )?newsletter",
    "comments": rf"\d+ ({_COMMENT_CAPTION_PATTERN}|comment|replies|responses)|({_COMMENT_CAPTION_PATTERN}) ?\(\d+\)"
    r"|(reader|user) comments|leave a (comment|reply)",
}
#: Class words and id words are hashed into separate bitmasks of this width.
NAME_BITS = 48
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}

_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINT_BITS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
# Hint words that also match inside compounds such as "mainmenu" and "commentlist".
_COMPOUND_PART = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar|nav$"
)
_CAPTION = re.compile(
    "|".join(f"(?P<{hint}>{pattern}):?" for hint, pattern in CAPTIONS.items()),
    re.IGNORECASE,
)
_BARE_CAPTION = re.compile(f"({_COMMENT_CAPTION_PATTERN}):?", re.IGNORECASE)
# Words describing position or shape. An id that combines a hint with any other kind of word may just name a topic.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left list page right site top wrap wrapper".split()
)
# Blogs add an article's tags and categories as classes, so "tag-advertising" must not count as an advert hint.
_SUBJECT_CLASS = re.compile(r"(?<![\w-])(?:tag|category)-[\w-]+")
_CONTAINER_GROUPS = {_TAG_TO_GROUP[tag] for tag in ("div", "section", "aside", "td")}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Controls never contain these tags, so they implicitly close any unclosed control.
_SECTIONING_TAGS = frozenset("article aside footer header main nav section".split())
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes noembed".split()
}
# Maps a start tag to the open elements it implicitly closes. Every block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SKIPPED_TAG_END = re.compile(rf"</({'|'.join(_SKIPPED_TAGS)})\b", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits: that is already outside the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element or text block. Nodes are stored in preorder, so a subtree spans from its root up to `end`.

    `weak_hints` are hints that may just name a topic, such as the id "binary-search" or the heading "Comments".
    `is_anchor` marks an element whose id repeats its opening heading. `has_lead` marks a text block that starts
    with an inline element and ends in plain text.
    """

    parent: int
    end: int
    tag_group: int
    hints: int
    text: str = ""
    link_chars: int = 0
    n_tags: int = 1
    has_lead: bool = False
    weak_hints: int = 0
    is_anchor: bool = False
    class_bits: int = 0
    id_bits: int = 0


class _Attributes(NamedTuple):
    """Parsed attributes of a start tag.

    `hints` come from the tag, role and classes. `id_is_customary` means the id has only hint and layout words.
    """

    hints: int = 0
    hidden: bool = False
    class_bits: int = 0
    id_bits: int = 0
    id_words: frozenset[str] = frozenset()
    id_hints: int = 0
    id_is_customary: bool = False


class _OpenElement(NamedTuple):
    """A parser stack entry. `node` and `block` are the node index and stack index of the nearest block element."""

    tag: str
    node: int
    block: int
    inline_hints: int = 0
    in_link: bool = False
    hidden: bool = False


def parse(page: str) -> list[Node]:
    """Parse HTML into nodes rooted at index 0, dropping scripts, styles, comments, controls and hidden elements."""
    builder, position = _TreeBuilder(), 0
    last_end_offsets = {
        end_tag[1].lower(): end_tag.start()
        for end_tag in _SKIPPED_TAG_END.finditer(page)
    }
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END:
            builder.open(
                tag,
                attributes,
                tag in _SKIPPED_TAGS and last_end_offsets.get(tag, 0) < position,
            )
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).end()
    builder.add_text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 1, 0, 0)]
        self.stack = [_OpenElement("", 0, 0)]
        self.places = defaultdict(list, {"": [0]})
        self.pieces = []
        self.link_chars = 0
        self.n_tags = 0
        self.common_hints = -1
        self.is_inline = []
        # `named` holds elements with an id but no text yet; `endless` holds stack indices of controls with no end tag.
        self.named, self.endless = [], []

    def add_text(self, text: str) -> None:
        top = self.stack[-1]
        if top.hidden or not text:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        self.pieces.append(text)
        if not text.isspace():
            self.is_inline.append(top.block < len(self.stack) - 1)
            self.link_chars += len(text) * top.in_link
            self.common_hints &= top.inline_hints

    def open(self, tag: str, attributes: str, is_unclosed_control: bool) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_text()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _TAG_TO_GROUP and tag != "a"
        ):
            return
        parsed = _parse_attributes(tag, attributes)
        hints, hidden = parsed.hints, parsed.hidden
        if tag in _TAG_TO_GROUP:
            if self.stack[-1].hidden:
                self._end_open_controls(tag)
            while self.stack[self.stack[-1].block].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop_to(self.stack[-1].block)
            self._end_text()
            top = self.stack[-1]
            self.stack.append(
                _OpenElement(
                    tag,
                    len(self.nodes),
                    len(self.stack),
                    0,
                    top.in_link,
                    top.hidden or hidden,
                )
            )
            node = Node(
                top.node,
                0,
                _TAG_TO_GROUP[tag],
                parsed.hints,
                class_bits=parsed.class_bits,
                id_bits=parsed.id_bits,
            )
            self.nodes.append(node)
            if parsed.id_words:
                self.named.append((node, parsed))
        else:
            top = self.stack[-1]
            if is_unclosed_control:
                self.endless.append(len(self.stack))
            in_link = top.in_link or (tag == "a" and "href" in attributes.lower())
            self.stack.append(
                _OpenElement(
                    tag,
                    top.node,
                    top.block,
                    top.inline_hints | hints,
                    in_link,
                    top.hidden or hidden,
                )
            )
            self.n_tags += 1
        self.places[tag].append(len(self.stack) - 1)

    def close(self, tag: str) -> None:
        stack_indices = self.places[tag]
        # An inline end tag cannot close an element opened outside the current block.
        if stack_indices and (
            tag in _TAG_TO_GROUP or stack_indices[-1] > self.stack[-1].block
        ):
            self._pop_to(stack_indices[-1])
        elif tag == "p":
            self._end_text()

    def finish(self) -> list[Node]:
        self._pop_to(0)
        return self.nodes

    def _end_open_controls(self, block_tag: str) -> None:
        stack_indices = self.endless[:1]
        if block_tag in _SECTIONING_TAGS and not self.places["template"]:
            stack_indices += [
                self.places[tag][0] for tag in _SKIPPED_TAGS if self.places[tag]
            ]
        if stack_indices:
            self._pop_to(min(stack_indices))

    def _pop_to(self, stack_idx: int) -> None:
        while self.endless and self.endless[-1] >= stack_idx:
            self.endless.pop()
        while len(self.stack) > stack_idx:
            top = self.stack[-1]
            if top.block == len(self.stack) - 1:
                self._end_text()
                self.nodes[top.node].end = len(self.nodes)
                if 0 < top.node == len(self.nodes) - 1:
                    self.nodes.pop()
            self.places[self.stack.pop().tag].pop()

    def _end_text(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            parent = self.stack[-1].node
            end = len(self.nodes) + 1
            group = self.nodes[parent].tag_group
            link_chars = min(self.link_chars, len(text))
            has_lead = self.is_inline[0] and not self.is_inline[-1]
            self.nodes.append(
                Node(
                    parent,
                    end,
                    group,
                    self.common_hints,
                    text,
                    link_chars,
                    self.n_tags,
                    has_lead,
                )
            )
            if caption := _CAPTION.fullmatch(text):
                self._captioned_node().hints |= HINT_BITS[caption.lastgroup]
            elif _BARE_CAPTION.fullmatch(text):
                self._captioned_node().weak_hints |= HINT_BITS["comments"]
            if self.named:
                self._judge_ids(text)
        self.pieces, self.link_chars, self.n_tags, self.common_hints, self.is_inline = (
            [],
            0,
            0,
            -1,
            [],
        )

    def _judge_ids(self, first_text: str) -> None:
        """Classify pending id hints as strong or weak.

        An id is weak evidence of an element's role if it repeats a heading or has more than hint and layout words.
        """
        is_heading = self.nodes[-1].tag_group in (
            _TAG_TO_GROUP["h1"],
            _TAG_TO_GROUP["h2"],
        )
        heading_words = set(_split_identifier(first_text)) if is_heading else set()
        for node, parsed in self.named:
            node.is_anchor = parsed.id_words <= heading_words
            if parsed.id_is_customary and not node.is_anchor:
                node.hints |= parsed.id_hints
            else:
                node.weak_hints |= parsed.id_hints
        self.named = []

    def _captioned_node(self) -> Node:
        """Return the innermost container that starts with the latest text block, falling back to the block itself."""
        node_idx = len(self.nodes) - 1
        while node_idx > 1 and self.nodes[node_idx].parent == node_idx - 1:
            node_idx -= 1
            if self.nodes[node_idx].tag_group in _CONTAINER_GROUPS:
                return self.nodes[node_idx]
        return self.nodes[-1]


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> _Attributes:
    """Parse a start tag's attributes. Those on `html` and `body` are ignored because they apply to the whole page."""
    if tag in ("html", "body"):
        return _Attributes()
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    class_words = _split_identifier(
        _SUBJECT_CLASS.sub("", f"{values.get('class', '')} {values.get('role', '')}")
    )
    id_words = _split_identifier(values.get("id", ""))
    return _Attributes(
        hints=_compute_hint_mask([*_split_identifier(tag), *class_words]),
        hidden=tag in _SKIPPED_TAGS
        or "hidden" in values
        or bool(_HIDING_STYLE.search(values.get("style", ""))),
        class_bits=_hash_name_words(class_words),
        id_bits=_hash_name_words(id_words),
        id_words=frozenset(id_words),
        id_hints=_compute_hint_mask(id_words),
        id_is_customary=all(
            word in _LAYOUT_WORDS or _compute_hint_mask([word]) for word in id_words
        ),
    )


def _split_identifier(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]


def _compute_hint_mask(words: list[str]) -> int:
    keywords = (
        match[0] if (match := _COMPOUND_PART.search(word)) else word for word in words
    )
    return sum({_WORD_TO_HINT.get(word, 0) for word in keywords})


def _hash_name_words(words: list[str]) -> int:
    """Hash words into a bitmask. Two hashes per word let the model distinguish far more names than there are bits."""
    return sum(
        {
            1 << (zlib.crc32(word.encode()) >> shift) % NAME_BITS
            for word in words
            for shift in (0, 16)
        }
    )
