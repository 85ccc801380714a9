"""The tree of a web page's blocks and runs of text, with the clues that tell content from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that only style or link the text around them; a line break is white space.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements whose text no reader sees as text.
HIDDEN = frozenset("head title script style noscript template textarea select option button svg iframe object".split())
#: What a head can hold; anything else ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Hidden elements that stand in each other; of the others, the next one ends the last.
NESTED = frozenset("template svg object".split())
#: Hidden elements that only their own end tag ends. The others also end with the element around them.
SEALED = frozenset("title script style noscript template textarea select iframe object".split())
#: Open elements that the start of another one ends.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


@dataclass
class Node:
    """An element, or a run of text between the borders of blocks (tag ``#text``)."""

    parent: int
    tag: str
    names: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    marked: bool = False

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageTree(HTMLParser):
    """``nodes`` in page order, each after its parent. Cut-off and badly nested pages give what can be read."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "#page")]
        self.open = [0]
        self.run: Node | None = None
        self.hidden: list[str] = []  # the open hidden element and the blocks open in it
        self.links = 0
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []  # an unclosed head ends here
        if tag in HIDDEN:
            if tag in self.hidden and tag not in NESTED:
                del self.hidden[self.hidden.index(tag):]
            self.hidden.append(tag)
        elif self.hidden and tag not in VOID and tag not in INLINE:
            self.hidden.append(tag)
        if self.hidden or tag in ("html", "body"):
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.run = None
        if tag in VOID:
            return
        ends = ENDS.get(tag, {"p"})
        while self.nodes[self.open[-1]].tag in ends:
            self.open.pop()
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        names = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()
        self.nodes.append(Node(self.open[-1], tag, re.findall(r"[a-z]+", names), marked="data-content" in given))
        self.open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if not SEALED.isdisjoint(self.hidden) or all(self.nodes[i].tag != tag for i in self.open):
                return
            self.hidden = []
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                del self.open[depth:]
                self.run, self.links = None, 0
                return

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if self.hidden:
            return
        if self.run is None:
            if not data.strip():
                return
            self.run = Node(self.open[-1], "#text")
            self.nodes.append(self.run)
        self.run.parts.append(data)
        self.run.linked += len(data) * (self.links > 0)


def clues(nodes: list[Node]) -> list[list[str]]:
    """What is known of each node by itself: names of an element; size, links and ending of a text."""
    out = []
    for node in nodes:
        if node.tag != "#text":
            out.append([f"tag {node.tag}", *{f"name {name}" for name in node.names}])
            continue
        text = node.text()
        words, size = text.count(" ") + 1, sum(map(len, node.parts))
        out.append([
            f"words {min(words.bit_length(), 7)}", f"linked {4 * node.linked // max(size, 1)}",
            f"in {nodes[node.parent].tag}", "sentence" if text[-1:] in ".!?:;\"”»。" else "no sentence",
        ])
    return out
