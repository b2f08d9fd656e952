"""The main text of web pages, by wrappers inferred per host.

Pages of one host share a template. A few of them per host are read as streams of text
slots, each with its place (its chain of containers), and aligned one after the other
into a wrapper, a regular expression without alternatives: what repeats becomes a
repeated group, what only some pages have becomes optional. What every page has, at the
same place and with the same text, is the template's own text.

Places inside menus, headers, footers, sidebars, notices, adverts, forms and comments are
the page's frame, told by element names and by words in class, id and role. Such words
mean nothing on the body, on an article or main part, or where they only say what stands
beside ("with-sidebar"). The text of a page is what fills its article or main part. If
all of these stand in containers marked as frame by words, or there is none, it is the
longer of two: what fills these parts, or what is neither frame nor the template's.

Defined results: NULL or empty html has an empty text; pages without a host share a
wrapper; sampled pages that are mostly alike are copies and tell nothing about their
template; a page with only the template's text outside the frame keeps it; a header inside
an article is left out like any other.
"""

from __future__ import annotations

import difflib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.inputs import carrying, read, stored, without

SAMPLES = 8  # pages per host from which its wrapper is inferred
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|select|iframe)\b"
                 r".*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that hold other blocks; only these make up a slot's place.
CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table figure "
                       "dialog menu details fieldset button".split())
# Elements that end a line of text, besides the containers.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption hr "
                                "address caption summary html head".split())
FRAME = frozenset("nav header footer aside form menu dialog button fieldset".split())
# Words in a class, id or role that mark a part of the frame.
FRAME_WORD = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|"
                        r"notices?|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|"
                        r"header|footer|sidebar|related|share|social|comments?|disqus|replies|respond|"
                        r"login|search)(?:$|[\s_-])", re.I)
# Words that mark a single block, such as a paragraph, as an advert.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo)(?:$|[\s_-])", re.I)
# Words that say what a part of the page stands beside, or lacks.
BESIDE = re.compile(r"(?:^|(?<=[\s_-]))(?:no|with|without|has)[_-]\S*")
MAIN = ("article", "main")


def slots(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The container chain and the text of every block of a page, in order."""
    place: list[str] = []
    advert: tuple[str, ...] = ()  # the current block, if it is an advert
    text: list[str] = []
    at = 0
    page = RAW.sub("", page)

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            yield (*place, *advert), line

    for tag in TAG.finditer(page):
        text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            text.append(" ")
        elif name in BLOCKS:
            yield from block()
            advert = ()
            if not tag[1]:
                marks = " ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(tag[3]))))
                part = f"{name} {marks}".strip().lower()
                if name in CONTAINERS:
                    place.append(part)
                elif ADVERT.search(marks):
                    advert = (part,)
            elif name in CONTAINERS:
                for depth in range(len(place) - 1, -1, -1):
                    if place[depth].partition(" ")[0] == name:
                        del place[depth:]
                        break
    text.append(page[at:])
    yield from block()


def is_main(part: str) -> bool:
    return part.partition(" ")[0] in MAIN or part.endswith(" main")


def in_main(place: tuple[str, ...]) -> bool:
    return any(map(is_main, place))


def is_frame(place: tuple[str, ...]) -> bool:
    for part in place:
        name, _, marks = part.partition(" ")
        if name in FRAME or (name != "body" and not is_main(part) and FRAME_WORD.search(BESIDE.sub(" ", marks))):
            return True
    return False


def in_held_main(place: tuple[str, ...]) -> bool:
    """Whether a place is in an article or main part and outside the frame, if the words
    of the containers that hold this part are left out."""
    above = next((i for i, part in enumerate(place) if is_main(part)), None)
    return above is not None and not is_frame((*(p.partition(" ")[0] for p in place[:above]), *place[above:]))


def fold(stream: list) -> list:
    """``stream`` with runs of equal groups (of up to four tokens) as repeated groups."""
    for width in range(1, 5):
        folded, at = [], 0
        while at < len(stream):
            group, end = stream[at:at + width], at + width
            while len(group) == width and stream[end:end + width] == group:
                end += width
            if end > at + width:
                folded.append(("+", tuple(group)))
                at = end
            else:
                folded.append(stream[at])
                at += 1
        stream = folded
    return stream


def align(wrapper: list, page: list) -> list:
    """The wrapper that also matches ``page``: mismatches become optional groups."""
    result = []
    plain = [t[1][0] if t[0] == "?" and len(t[1]) == 1 else t for t in wrapper]
    for what, a, b, c, d in difflib.SequenceMatcher(None, plain, page, autojunk=False).get_opcodes():
        if what == "equal":
            result += wrapper[a:b]
        else:
            result += [t if t[0] == "?" else ("?", (t,)) for t in wrapper[a:b]]
            result += [("?", (t,)) for t in page[c:d]]
    return result


def required(wrapper: list | tuple) -> Iterator[tuple[tuple[str, ...], str]]:
    """The slots of a wrapper that every page fills."""
    for kind, inner in wrapper:
        if kind == "slot":
            yield inner
        elif kind == "+":
            yield from required(inner)


def infer(pages: list[list[tuple[tuple[str, ...], str]]]) -> list:
    """A wrapper for all ``pages``, given by their slots, aligned one after the other."""
    wrapper: list = []
    for number, page in enumerate(pages):
        stream = fold([("slot", slot) for slot in page])
        wrapper = align(wrapper, stream) if number else stream
    return wrapper


def slot_key(place: tuple[str, ...], line: str) -> bytes:
    return xxhash.xxh3_64_digest("\n".join((*place, line)).encode())


def template_text(pages: list[str]) -> list[bytes]:
    """Keys of the slots outside the frame that hold the template's own text."""
    filled = [[slot for slot in slots(page) if not is_frame(slot[0])] for page in sorted(pages)]
    if len(filled) < 2:
        return []
    fixed = set(required(infer(filled)))
    total = sum(len(line) for page in filled for _, line in page)
    alike = sum(len(line) for page in filled for place, line in page if (place, line) in fixed)
    return sorted(slot_key(*slot) for slot in fixed) if 2 * alike < total else []


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fixed = [template_text(pages) for pages in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fixed, pa.list_(pa.binary()))],
                                         names=["h", "template"])


def main_text(page: str, template: list[bytes]) -> str:
    """The blocks of ``page`` that fill its content slots."""
    filled = list(slots(page))
    framed = {place: is_frame(place) for place, _ in filled}
    outside = [slot for slot in filled if not framed[slot[0]]]
    content = [slot for slot in outside if in_main(slot[0])]
    if not content:
        own = [slot for slot in outside if slot_key(*slot) not in template] if template else outside
        held = [slot for slot in filled if in_held_main(slot[0])]
        content = max(own or outside, held, key=lambda found: sum(len(line) for _, line in found))
    return "\n\n".join(line for _, line in content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of its html instead of the html, and its length."""
    return carrying(pages, ("url", "html"), ("text", "n_chars"), _extract_text)


def _extract_text(pages: DataFrame) -> DataFrame:
    kept = without(pages, "html")
    names = kept.columns
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    order = F.xxhash64("url", "html")
    # One page from each of eight hash ranges, so a large host is never gathered.
    sampled = (pages.where("html IS NOT NULL").groupBy(host.alias("h"), F.pmod(order, F.lit(SAMPLES)).alias("range"))
               .agg(F.min_by("html", order).alias("page")))
    wrappers = stored(sampled.groupBy("h").agg(F.collect_list("page").alias("pages"))
                      .mapInArrow(_wrappers, "h string, template array<binary>"))
    schema = kept.schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            texts = [main_text(page or "", template or []) for page, template in
                     zip(columns["html"].to_pylist(), columns["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [columns[n] for n in names] + [pa.array(texts, pa.string()),
                                               pa.array([len(t) for t in texts], pa.int64())],
                names=[*names, "text", "n_chars"])

    rows = pages.select(*names, "html", host.alias("_host"))
    return (rows.join(wrappers, F.col("_host") == F.col("h"), "left").select(*names, "html", "template")
            .mapInArrow(extract, schema))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
