"""Extract the main article from web pages by inducing the wrapper (template) shared by pages of the same host.

Pages are reduced to *outlines*, in which each text is replaced by its hash and length. Outlines are aligned in
*cohorts*: a host's pages with the same layout, or a size-bounded bucket of them. Wrapper terms are identified by path,
so cohort counts can be aggregated per host. The totals determine which texts are template constants, which slots hold
links, whether an element named like boilerplate actually holds prose, and which element has the most prose on average.
This locates the article even on pages where it is shorter than the surrounding boilerplate.
"""

import marshal
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from carelens.llm.corpus import configure_arrow_batch_size, text_or_empty
from carelens.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADLINE,
    MAIN,
    PARAGRAPH,
    PLAIN,
    SUBHEADING,
    SUSPECT,
    TEXT,
    TEXT_ROLES,
    tokenize_html,
)
from carelens.llm.url_filter import extract_host
from carelens.llm.wrappers import Term
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import repartition_if_small
from carelens.sources.storage import materialize, staged

# A text is a template constant if it appears in its slot on at least this fraction of the pages that fill the slot.
_CONSTANT_SHARE = 0.9
# Score multiplier for an element's prose if the markup declares it as content or it follows the headline.
_DECLARED_WEIGHT = 5

# Measures, in order: pages with a given text in a slot, pages that fill the slot, the slot's linked minus unlinked
# characters, an element's variable and constant prose characters, pages on which the element has content, and a
# suspect element's paragraph characters minus its other characters.
_VALUE, _FILLED, _LINK_EXCESS, _PROSE, _CONSTANT_PROSE, _HOLDERS, _PARAGRAPH_EXCESS = (
    range(7)
)
_ANY_TEXT = 0

_COUNT_KEYS = ["measure", "term", "text"]
_COUNTS_SCHEMA = (
    "cohort bigint, measure bigint, term bigint, text bigint, amount bigint"
)
_OUTLINE_SCHEMA = "struct<layout:bigint,content:bigint,outline:binary>"
_OUTLINE_ARROW_TYPE = pa.struct(
    {"layout": pa.int64(), "content": pa.int64(), "outline": pa.binary()}
)


def extract_main_text(
    pages: DataFrame,
    min_constant_pages: int = 5,
    cohort_pages: int = 256,
    cohort_bytes: int = 16 << 20,
) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url` and `text` with one block per line.

    Text inside the article is dropped as template text only if it appears on at least `min_constant_pages` distinct
    pages and such text is a minority of the host's article content, so duplicates and revisions of one article are not
    mistaken for a template. A subheading is kept or dropped with its section. Each task aligns about `cohort_pages`
    pages or `cohort_bytes` of HTML at a time, but every page is evaluated against host-level counts. A host's only
    page is evaluated on its own structure, and pages without a host are grouped as one host.

    Null or empty HTML yields empty text, malformed markup is repaired, and page length and depth are unlimited. Each
    input row produces one output row, even with a null or duplicate id; other columns are dropped. Empty input returns
    an empty result.
    """
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    configure_arrow_batch_size(pages.sparkSession)
    pages = repartition_if_small(pages, "page_id").withColumn(
        "host", text_or_empty(extract_host("url"))
    )
    pages = pages.withColumn(
        "page_key", unhex(sha2(concat_ws("/", "host", "html"), 256))
    )

    @arrow_udf("binary")
    def pack_texts(html_batch: pa.Array) -> pa.Array:
        zstd_compress = zstandard.ZstdCompressor(level=3).compress
        texts = (
            [node[2] for node in tokenize_html(html.as_py()) if node[0] == TEXT]
            for html in html_batch
        )
        return pa.array(
            [zstd_compress(marshal.dumps(page_texts, 2)) for page_texts in texts],
            pa.binary(),
        )

    @arrow_udf("string")
    def build_article(packed_texts: pa.Array, places: pa.Array) -> pa.Array:
        zstd_decompress = zstandard.ZstdDecompressor().decompress
        texts = (marshal.loads(zstd_decompress(blob.as_py())) for blob in packed_texts)
        return pa.array(list(map(_join_lines, texts, places.to_pylist())), pa.string())

    # Tokenise again to avoid materialising a copy of all texts.
    texts = pages.select(
        "page_id", "url", "page_key", pack_texts("html").alias("texts")
    )
    positions = _find_article_positions(
        pages, min_constant_pages, cohort_pages, cohort_bytes
    )
    return skew_join(texts, positions, "page_key").select(
        "page_id", "url", build_article("texts", "places").alias("text")
    )


@staged
def _find_article_positions(
    pages: DataFrame, min_constant_pages: int, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Return the indices (`places`) of the text blocks that make up the article for each `page_key`."""

    def count_slots(cohort_rows: pa.Table) -> pa.Table:
        return _build_count_table(cohort_rows, Cohort.of(cohort_rows).slot_counts())

    def count_prose(cohort_rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_count_table(
            cohort_rows, Cohort.of(cohort_rows, totals).prose_counts()
        )

    def select_positions(cohort_rows: pa.Table, totals: pa.Table) -> pa.Table:
        positions = pa.array(
            Cohort.of(cohort_rows, totals).article_places(min_constant_pages),
            pa.list_(pa.int32()),
        )
        return (
            cohort_rows.select(["page_key"])
            .sort_by("page_key")
            .append_column("places", positions)
        )

    cohorts = _assign_cohorts(pages, cohort_pages, cohort_bytes).groupBy("cohort")
    slot_totals = _aggregate_host_counts(
        cohorts.applyInArrow(count_slots, _COUNTS_SCHEMA), min_constant_pages
    )
    prose_counts = cohorts.cogroup(slot_totals.groupBy("cohort")).applyInArrow(
        count_prose, _COUNTS_SCHEMA
    )
    totals = slot_totals.unionByName(
        _aggregate_host_counts(prose_counts, min_constant_pages)
    )
    return cohorts.cogroup(totals.groupBy("cohort")).applyInArrow(
        select_positions, "page_key binary, places array<int>"
    )


@staged
def _assign_cohorts(
    pages: DataFrame, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Compute the `outline` and `cohort` of each `page_key`. `is_counted` marks one page per host and content hash."""

    @arrow_udf(_OUTLINE_SCHEMA)
    def parse_outlines(html_batch: pa.Array) -> pa.Array:
        zstd_compress = zstandard.ZstdCompressor(level=3).compress
        rows = []
        for html in html_batch:
            outline = _build_outline(tokenize_html(html.as_py()), _digest)
            content = [block.text for block in Page(outline, Term("page")).content()]
            rows.append(
                (
                    _digest(str(_layout_signature(outline))),
                    _digest(str(content)),
                    zstd_compress(marshal.dumps(outline, 2)),
                )
            )
        return pa.array(rows, _OUTLINE_ARROW_TYPE)

    pages = pages.select(
        "host",
        "page_key",
        octet_length("html").alias("bytes"),
        parse_outlines("html").alias("page"),
    )
    pages = materialize(
        pages.select("host", "page_key", "bytes", "page.*").dropDuplicates(["page_key"])
    )
    num_cohorts = ceil(
        greatest(count("*") / cohort_pages, F.sum("bytes") / cohort_bytes)
    )
    large_layouts = materialize(
        pages.groupBy("host", "layout")
        .agg(num_cohorts.alias("cohorts"))
        .filter(col("cohorts") > 1)
    )
    canonical_pages = pages.groupBy("host", "content").agg(
        F.min("page_key").alias("first")
    )
    bucket = pmod(xxhash64("page_key"), coalesce("cohorts", lit(1)))
    return skew_join(
        join_dimension(pages, large_layouts, ["host", "layout"]),
        canonical_pages,
        ["host", "content"],
    ).select(
        xxhash64("host", "layout", bucket).alias("cohort"),
        "host",
        "page_key",
        "outline",
        (col("page_key") == col("first")).alias("is_counted"),
    )


@staged
def _aggregate_host_counts(counts: DataFrame, min_constant_pages: int) -> DataFrame:
    """Replace each cohort's counts with host-level totals, dropping texts too rare to be template constants."""
    counts = materialize(counts)
    totals = counts.groupBy(*_COUNT_KEYS).agg(F.sum("amount").alias("amount"))
    totals = totals.filter(
        (col("measure") != _VALUE) | (col("amount") >= min(2, min_constant_pages))
    )
    return join_dimension(
        counts.drop("amount"), materialize(totals), _COUNT_KEYS, "inner"
    )


def _build_count_table(cohort_rows: pa.Table, counts: Counter) -> pa.Table:
    key_columns = {
        name: [key[i] for key in counts] for i, name in enumerate(_COUNT_KEYS)
    }
    columns = {
        "cohort": [cohort_rows["cohort"][0].as_py()] * len(counts),
        **key_columns,
        "amount": list(counts.values()),
    }
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _build_outline(
    tokens: list[list], get_text_id: Callable[[str], int | str]
) -> list[list]:
    """Replace each text node in a token stream with `[TEXT, parent, text id, linked characters, total characters]`."""
    return [
        (
            [*node[:2], get_text_id(node[2]), node[3], len(node[2])]
            if node[0] == TEXT
            else node
        )
        for node in tokens
    ]


def _child_indices(outline: list[list]) -> list[list[int]]:
    children = [[] for _ in outline]
    for index in range(1, len(outline)):
        children[outline[index][1]].append(index)
    return children


def _layout_signature(outline: list[list]) -> list[str]:
    """Return the container symbols from the root down to the first level that branches.

    Boilerplate and paragraphs are ignored because they vary between pages with the same layout.
    """
    children, boxes, symbols, ignored_roles = (
        _child_indices(outline),
        [0],
        [],
        (*TEXT_ROLES, FURNITURE),
    )
    while len(boxes) == 1:
        boxes = [
            i
            for i in children[boxes[0]]
            if outline[i][0] != TEXT and outline[i][2] not in ignored_roles
        ]
        symbols += sorted({outline[i][0] for i in boxes})
    return symbols


def _join_lines(texts: list[str], places: list[int]) -> str:
    return "\n".join(texts[i] for i in places)


def _iter_named_terms(term: Term, term_id: int) -> Iterator[tuple[Term, int]]:
    """Yield a term and its descendants with ids hashed from parent id, symbol and rank among same-symbol siblings."""
    stack = [(term, term_id)]
    while stack:
        (term, term_id), ranks = stack.pop(), Counter()
        yield term, term_id
        for child in term.terms:
            ranks[child.symbol] += 1
            stack.append(
                (child, _digest(f"{term_id} {child.symbol} {ranks[child.symbol]}"))
            )


@dataclass(eq=False)
class Box:
    """A container element (not a paragraph or heading) and the range of the page's text blocks that it spans."""

    term: Term
    role: int
    parent: "Box | None"
    first: int
    stop: int = 0
    is_furniture: bool = False
    is_header: bool = False
    declared: "Box | None" = None


class Block(NamedTuple):
    slot: Term
    text: int | str
    linked: int
    length: int
    place: int
    box: Box
    role: int

    @property
    def is_headline(self) -> bool:
        return self.role == HEADLINE


class Page:
    """A page's text blocks and elements, each aligned to its matching wrapper term."""

    def __init__(self, outline: list[list], wrapper: Term) -> None:
        self.blocks: list[Block] = []
        self.boxes: list[Box] = []
        terms = {0: wrapper}
        contexts = {-1: (None, PLAIN)}
        for index, ((symbol, parent, *fields), children) in enumerate(
            zip(outline, _child_indices(outline))
        ):
            box, text_role = contexts[parent]
            if symbol == TEXT:
                self.blocks.append(
                    Block(terms[index], *fields, len(self.blocks), box, text_role)
                )
                box.stop = len(self.blocks)
                continue
            if fields[0] in TEXT_ROLES:
                text_role = max(text_role, fields[0])
            else:
                box = Box(
                    terms[index], fields[0], box, len(self.blocks), len(self.blocks)
                )
                self.boxes.append(box)
            contexts[index] = box, text_role
            terms.update(
                zip(
                    children, terms[index].align([outline[child] for child in children])
                )
            )
        for box in reversed(self.boxes[1:]):
            box.parent.stop = max(box.parent.stop, box.stop)
        self.mark_furniture(lambda _: False)

    def mark_furniture(self, is_confirmed: Callable[[Box], bool]) -> None:
        """Mark boilerplate: `FURNITURE` elements, `SUSPECT` elements that pass `is_confirmed`, and their descendants.

        An element containing all of the page's headlines is exempt if it is an article element, is only suspect, or
        also holds most of the text, like a form wrapping the whole page. A headline in a header may be the site name.
        """
        for box in self.boxes[1:]:
            box.declared = box if box.role in (ARTICLE, MAIN) else box.parent.declared
        cum_headlines = [0, *accumulate(block.is_headline for block in self.blocks)]
        cum_body_headlines = [
            0,
            *accumulate(
                block.is_headline and block.box.role != HEADER for block in self.blocks
            ),
        ]
        cum_chars = [0, *accumulate(block.length for block in self.blocks)]
        cum_link_chars = [0, *accumulate(block.linked for block in self.blocks)]

        def is_mislabelled(box: Box) -> bool:
            def sum_in_box(prefix_sums: list[int]) -> int:
                return prefix_sums[box.stop] - prefix_sums[box.first]

            has_most_text = (
                2 * sum_in_box(cum_chars) - sum_in_box(cum_link_chars) > cum_chars[-1]
            )
            may_be_article = (
                has_most_text
                or box.role == SUSPECT
                or box.term.symbol.startswith("article")
            )
            return (
                may_be_article
                and sum_in_box(cum_headlines) > 0
                and sum_in_box(cum_body_headlines) == cum_body_headlines[-1]
            )

        for box in self.boxes[1:]:
            is_flagged = (
                box.role == FURNITURE or box.role == SUSPECT and is_confirmed(box)
            )
            box.is_furniture = (
                box.parent.is_furniture or is_flagged and not is_mislabelled(box)
            )
            box.is_header = (
                box.parent.is_header or box.role == HEADER and not is_mislabelled(box)
            )

    def content(self, start: int = 0, stop: int | None = None) -> list[Block]:
        """Return the non-boilerplate blocks in a range. Headers contribute only their headlines."""
        blocks = self.blocks[start:stop]
        return [
            block
            for block in blocks
            if not block.box.is_furniture
            and (block.is_headline or not block.box.is_header)
        ]

    def paragraph_excess(self) -> Counter:
        """Score each suspect element: the most unlinked paragraph characters in one box, minus all other characters.

        The score is positive for an article section or a container around an article, but not for links, text outside
        paragraphs, or a list of user comments that each have their own box.
        """
        suspects = [box for box in self.boxes if box.role == SUSPECT]
        prose_chars = Counter()
        if not suspects:
            return prose_chars
        cum_chars = [0, *accumulate(block.length for block in self.blocks)]
        for block in self.blocks:
            prose_chars[block.box] += (block.length - block.linked) * (
                block.role in (PARAGRAPH, SUBHEADING)
            )
        for box in reversed(self.boxes[1:]):
            prose_chars[box.parent] = max(
                prose_chars[box.parent], prose_chars[box] * (box.role != FURNITURE)
            )
        return Counter(
            {
                box: 2 * prose_chars[box] - cum_chars[box.stop] + cum_chars[box.first]
                for box in suspects
            }
        )


class Cohort:
    """A group of pages from one host and their wrapper. Pages are evaluated against the host-level `totals`."""

    def __init__(self, outlines: list[list], host: str = "") -> None:
        self.wrapper = Term("page")
        self.pages = [Page(outline, self.wrapper) for outline in outlines]
        self.counted = self.pages
        self.totals = Counter()
        self._names = dict(_iter_named_terms(self.wrapper, _digest(host)))

    @staticmethod
    def of(cohort_rows: pa.Table, totals: pa.Table | None = None) -> "Cohort":
        """Build a cohort from its rows, aligning pages in key order so that the wrapper is deterministic."""
        cohort_rows, zstd_decompress = (
            cohort_rows.sort_by("page_key"),
            zstandard.ZstdDecompressor().decompress,
        )
        outlines = [
            marshal.loads(zstd_decompress(outline))
            for outline in cohort_rows["outline"].to_pylist()
        ]
        cohort = Cohort(outlines, cohort_rows["host"][0].as_py())
        cohort.counted = list(
            compress(cohort.pages, cohort_rows["is_counted"].to_pylist())
        )
        if totals:
            keys = zip(*totals.select(_COUNT_KEYS).to_pydict().values())
            cohort.add_totals(dict(zip(keys, totals["amount"].to_pylist())))
        return cohort

    def add_totals(self, totals: dict[tuple, int]) -> None:
        self.totals.update(totals)
        for page in self.pages:
            if any(box.role == SUSPECT for box in page.boxes):
                self._judge_suspects(page)

    def _judge_suspects(self, page: Page) -> None:
        """Mark suspect elements that lack prose across the host as boilerplate, unless no paragraph would remain."""
        page.mark_furniture(lambda box: self._total(_PARAGRAPH_EXCESS, box.term) < 0)
        if not any(
            block.role == PARAGRAPH and not block.linked for block in page.content()
        ):
            page.mark_furniture(lambda _: False)

    def slot_counts(self) -> Counter:
        counts = Counter()
        for page in self.counted:
            counts.update(
                {(_FILLED, self._names[block.slot], _ANY_TEXT) for block in page.blocks}
            )
            for slot, text, link_chars, length in {block[:4] for block in page.blocks}:
                counts[_VALUE, self._names[slot], text] += 1
                counts[_LINK_EXCESS, self._names[slot], _ANY_TEXT] += (
                    2 * link_chars - length
                )
            for box, excess in page.paragraph_excess().items():
                counts[_PARAGRAPH_EXCESS, self._names[box.term], _ANY_TEXT] += excess
        return counts

    def prose_counts(self) -> Counter:
        """Count each element's own unlinked characters. Requires the slot counts in `totals` to identify constants."""
        counts = Counter()
        for page in self.counted:
            content = page.content()
            counts.update(
                (_HOLDERS, self._names[box.term], _ANY_TEXT)
                for box in {block.box for block in content}
            )
            for block in content:
                measure = (
                    _CONSTANT_PROSE if self._is_constant(block, min_pages=2) else _PROSE
                )
                counts[measure, self._names[block.box.term], _ANY_TEXT] += (
                    block.length - block.linked
                )
        return counts

    def article_places(self, min_constant_pages: int) -> list[list[int]]:
        return [
            self._kept(page.content(*self._article_range(page)), min_constant_pages)
            for page in self.pages
        ]

    def _kept(self, blocks: list[Block], min_constant_pages: int) -> list[int]:
        terms = {block.box.term for block in blocks}
        is_mostly_variable = (
            sum(
                self._total(_PROSE, term) - self._total(_CONSTANT_PROSE, term)
                for term in terms
            )
            > 0
        )
        positions, section_labels = [], set()
        for block in reversed(blocks):
            is_link = (
                2 * block.linked > block.length
                and self._total(_LINK_EXCESS, block.slot) > 0
            )
            is_template = is_mostly_variable and self._is_constant(
                block, min_constant_pages
            )
            label = (
                "template"
                if is_template
                else "link" if is_link and not block.is_headline else "prose"
            )
            if block.role == SUBHEADING and section_labels:
                label = "prose" if "prose" in section_labels else "template"
            if label == "prose":
                positions.append(block.place)
            section_labels = (
                set() if block.role == SUBHEADING else section_labels | {label}
            )
        return positions[::-1]

    def _total(self, measure: int, term: Term, text: int | str = _ANY_TEXT) -> int:
        return self.totals.get((measure, self._names[term], text), 0)

    def _is_constant(self, block: Block, min_pages: int) -> bool:
        page_count = self._total(_VALUE, block.slot, block.text)
        return page_count >= min_pages and page_count >= _CONSTANT_SHARE * self._total(
            _FILLED, block.slot
        )

    def _article_range(self, page: Page) -> tuple[int, int]:
        headlines = [
            i
            for i, block in enumerate(page.blocks)
            if block.is_headline
            and not block.box.is_furniture
            and not self._is_site_name(block)
        ]
        after_headline = (
            {block.box for block in page.content(headlines[0] + 1)[:1]}
            if headlines
            else ()
        )

        def score_box(box: Box) -> float:
            weight = _DECLARED_WEIGHT ** (bool(box.declared) + (box in after_headline))
            in_article = bool(box.declared) and box.declared.role == ARTICLE
            prose_chars = self._total(_PROSE, box.term) + in_article * self._total(
                _CONSTANT_PROSE, box.term
            )
            return weight * (1 + prose_chars) / max(1, self._total(_HOLDERS, box.term))

        body = max(
            dict.fromkeys(block.box for block in page.content()),
            key=score_box,
            default=None,
        )
        if body is None:
            return 0, 0
        if body.declared and body.declared.role == ARTICLE:
            body = body.declared
        siblings = [
            box
            for box in page.boxes
            if box.parent is body.parent and box.term is body.term
        ]
        start, stop = (
            (body.first, body.stop)
            if body.role == ARTICLE
            else (siblings[0].first, siblings[-1].stop)
        )
        return min(start, max((i for i in headlines if i < stop), default=start)), stop

    def _is_site_name(self, headline: Block) -> bool:
        return (
            headline.box.is_header
            and not headline.box.declared
            or self._is_constant(headline, min_pages=2)
        )
