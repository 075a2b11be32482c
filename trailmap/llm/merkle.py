"""Document fingerprints as Merkle trees over sections and paragraphs.

A text is cut at blank lines into sections and at line ends into paragraphs; the pieces
keep their line ends, so together they are the text. Each paragraph has a hash, each
section the hash of its paragraphs' hashes, and the root the hash of the sections'. Equal
roots mean equal texts. Where roots differ, the branches show which sections and which
paragraphs do. Below a paragraph stand the hashes of its passages, so that texts in one long
paragraph can be compared in part too. Passages end after words chosen by their own hash, two
words long on average. An edit therefore changes the passages that it touches and no others,
wherever it stands and however long the paragraph is.

Everything is a Column function of Spark's own operations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)"

#: One in this many different words ends a passage.
WORDS_IN_PASSAGE = 2
_CUT = "\x00"


def _passages(paragraph: Column) -> Column:
    """Hashes of a paragraph's passages; white space around words does not count."""

    def marked(word: Column) -> Column:
        ends = F.pmod(F.hash(word), F.lit(WORDS_IN_PASSAGE)) == 0
        return F.when(ends, F.concat(word, F.lit(_CUT))).otherwise(word)

    words = F.transform(F.array_remove(F.split(paragraph, r"\s+"), ""), marked)
    parts = F.split(F.array_join(words, " "), f"{_CUT} ?")
    return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.hash(p))


def merkle_tree(text: Column) -> Column:
    """The tree of a text; null counts as empty.

    A struct of ``root`` (64 hexadecimal digits) and ``sections``, an array of ``hash`` and
    ``paragraphs``, which is an array of ``hash`` and ``passages``, an array of numbers.
    """

    def paragraph(part: Column) -> Column:
        return F.struct(F.xxhash64(part).alias("hash"), _passages(part).alias("passages"))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, PARAGRAPH_END), paragraph)

    def hashed(paragraphs: Column) -> Column:
        return F.struct(F.xxhash64(paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section), hashed)
    return F.transform(F.array(sections), _rooted)[0]


def _rooted(sections: Column) -> Column:
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.hex(s["hash"])), ","), 256)
    return F.struct(root.alias("root"), sections.alias("sections"))


def leaves(tree: Column) -> Column:
    """``root`` and all ``passages`` of a tree: enough to compare it, and smaller to move."""
    found = F.flatten(F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["passages"])))
    return F.struct(tree["root"].alias("root"), F.array_distinct(found).alias("passages"))


def as_text(tree: Column) -> Column:
    """The tree in one line: root, then sections after ``/``, paragraphs after ``;``.

    A paragraph is its passages' hashes of 8 hexadecimal digits each.
    """
    digits = lambda p: F.lpad(F.lower(F.hex(p.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    paragraph = lambda p: F.array_join(F.transform(p["passages"], lambda h: digits(h.cast("long"))), "")
    section = lambda s: F.array_join(F.transform(s["paragraphs"], paragraph), ";")
    return F.concat_ws("/", tree["root"], F.transform(tree["sections"], section))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of distinct passages that two trees have in common.

    Both are given by their ``leaves``.
    """
    common = F.size(F.array_intersect(a["passages"], b["passages"]))
    total = F.size(a["passages"]) + F.size(b["passages"]) - common
    share = F.when(total > 0, common / total).otherwise(0.0)
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(share)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph) in ``a`` whose text ``b`` does not hold, found branch by branch.

    Sections with a hash that ``b`` has too are not searched further.
    """
    known_sections = b["sections"]["hash"]
    known = F.flatten(F.transform(b["sections"], lambda s: s["paragraphs"]["hash"]))

    def search(section: Column, i: Column) -> Column:
        place = lambda p, j: F.when(
            ~F.array_contains(known, p["hash"]), F.struct(i.alias("section"), j.alias("paragraph"))
        )
        found = F.array_compact(F.transform(section["paragraphs"], place))
        return F.when(~F.array_contains(known_sections, section["hash"]), found)

    return F.flatten(F.array_compact(F.transform(a["sections"], search)))
