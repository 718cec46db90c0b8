"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina 2003).

Tokens generated by the same part of a template have matching counts on every page. Spark therefore
groups a host's tokens into equivalence classes by occurrence vector, using only a digest of the vector
that can be aggregated page by page. On each page, the valid classes (ordered, and nested within one
slot of the outer classes) form the template, and the text in its slots is data.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    bool_or,
    col,
    collect_list,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    url_host,
    sanitize_text,
)
from tillhouse.llm.html_pages import HEADING_TAGS, TextBlock, Element, Page, hash_token
from tillhouse.llm.tasks import slice_batches
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize, staged

# Minimum number and fraction of a host's pages that an equivalence class must appear on to be frequent.
MIN_PAGES = 3
MIN_SHARE = 0.2
# A field is part of the article if its mean text weight is at least this fraction of the largest similar field's.
MIN_FIELD_SHARE = 0.25
# Sentinel token emitted once per page, used to count the pages of each host.
_ANY_PAGE = -1


def infer_templates(
    pages_df: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer the `template` of each `host`: its frequent classes that contain markup or appear on all its pages.

    Classes are ordered from outermost to innermost. Each lists its tokens in page order, with the mean
    text `weight` of each token's container. Regardless of host size, a template has at most
    1 / `min_share` times as many tokens as the host's average page. Pages without a host are ignored.
    """
    host_pages_df = pages_df.select(
        url_host("url").alias("host"),
        xxhash64("url", "html").alias("page"),
        sanitize_text("html").alias("text"),
    ).filter(col("host") != "")
    occurrences_df = host_pages_df.mapInArrow(
        _count_tokens,
        "host string, page long, token long, count long, place long, tag boolean, weight long",
    )
    occurrence_hash = xxhash64("page", "count")
    token_stats_df = occurrences_df.groupBy("host", "token").agg(
        F.count("*").alias("pages"),
        F.sum("count").alias("occurrences"),
        struct(
            bit_xor(occurrence_hash).alias("xor"),
            F.sum(shiftright(occurrence_hash, 40)).alias("sum"),
        ).alias("vector"),
        F.sum("place").alias("place"),
        F.max("tag").alias("tag"),
        avg("weight").alias("weight"),
    )
    with staged(token_stats_df.filter(col("pages") >= min_pages)) as frequent_tokens_df:
        page_counts_df = frequent_tokens_df.filter(col("token") == _ANY_PAGE).select(
            "host", col("pages").alias("host_pages")
        )
        is_structural = bool_or(col("tag") | (col("pages") == col("host_pages")))
        classes_df = (
            lookup(
                frequent_tokens_df.filter(col("token") != _ANY_PAGE),
                page_counts_df,
                ["host"],
            )
            .filter(col("pages") >= min_share * col("host_pages"))
            .groupBy("host", "pages", "occurrences", "vector")
            .agg(
                is_structural.alias("structural"),
                collect_list(struct("place", "token", "weight")).alias("tokens"),
            )
            .filter("structural")
        )
        class_sort_key = struct(
            -col("pages"), "occurrences", sort_array("tokens").alias("tokens")
        )
        template = sort_array(collect_list(class_sort_key))["tokens"]
        return materialize(classes_df.groupBy("host").agg(template.alias("template")))


def extract_main_text(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from each page's full `html`, its blocks joined by a space.

    Character references are decoded and whitespace is collapsed. Static template text is removed,
    along with the slots for menus, headers, footers, sidebars, notices, ads, forms and comments.
    A page without a template (e.g. with a null `url`, or on a host with few pages) is treated as a
    single slot. Text shared only by duplicate pages is not treated as template text.

    Null or empty HTML, or a page without an article, yields an empty string. Duplicate rows are
    preserved, empty input gives empty output, and an existing `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract(html: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(Page(page_html.as_py()), template.as_py() or [])
            for page_html, template in zip(html, templates)
        )
        return pa.array(texts, pa.string())

    passthrough_df = pages_df.drop("html")
    joined_df = lookup(
        pages_df.select(
            *alias_passthrough_columns(passthrough_df),
            "html",
            url_host("url").alias("host"),
        ),
        templates_df,
        ["host"],
    )
    return restore_passthrough_columns(
        joined_df,
        passthrough_df,
        html=col("html"),
        text=extract(sanitize_text("html"), "template"),
    )


def extract_page_text(page: Page, template: list[list[dict]]) -> str:
    """Return the text in the template slots within the page's article region."""
    template_positions = _find_template_positions(page, template)
    # Keep a static paragraph as part of the article if its container also has variable ones.
    slot_keys = {
        (block.element.box, block.element.token)
        for block in page.blocks
        if block.place not in template_positions
    }
    slots = [
        block
        for block in page.blocks
        if (block.element.box, block.element.token) in slot_keys
    ]

    if not (region := _find_semantic_region(page, slots)):
        slots = [
            block
            for block in slots
            if block.weight or block.element.name in HEADING_TAGS
        ]
        weights = {
            member["token"]: member["weight"]
            for token_class in template
            for member in token_class
        }
        region = _find_region_by_text_weight(page, slots, weights) if slots else None
    return " ".join(
        block.text for block in slots if region.start < block.place < region.end
    )


def _content_token(page: Page) -> int:
    """Hash all of a page's text into one token. It only joins a class whose pages are duplicates."""
    return hash_token(" ".join(block.text for block in page.blocks), 1)


def _positional_tokens(page: Page) -> dict[Element, int]:
    """Map containers that share a token to synthetic negative tokens encoding "i-th of n".

    These have no position in the page, and enter the template only if n is the same on all pages of
    a layout. In that case the containers are distinct fields rather than list items.
    """
    containers_by_token = defaultdict(list)
    for element in page.elements:
        if element.box is element:
            containers_by_token[element.token].append(element)
    return {
        container: -hash_token(f"{i} of {len(containers)}", token)
        for token, containers in containers_by_token.items()
        for i, container in enumerate(containers)
        if len(containers) > 1
    }


def _container_weights(
    blocks: Iterable[TextBlock], positional_tokens: dict[Element, int]
) -> Counter:
    weights = Counter()
    for block in blocks:
        weights[block.element.box.token] += block.weight
        if block.element.box in positional_tokens:
            weights[positional_tokens[block.element.box]] += block.weight
    return weights


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = []
        for page_index, html in enumerate(batch["text"].to_pylist()):
            page = Page(html)
            positional_tokens = _positional_tokens(page)
            weights = _container_weights(page.blocks, positional_tokens)
            counts = Counter(
                [
                    *page.tokens,
                    *positional_tokens.values(),
                    _content_token(page),
                    _ANY_PAGE,
                ]
            )
            for position, (token, count) in enumerate(counts.items()):
                rows.append(
                    (
                        page_index,
                        token,
                        count,
                        position,
                        token in page.tags,
                        weights.get(token, 0),
                    )
                )
        page_indices, *token_columns = map(pa.array, zip(*rows))
        page_columns = batch.select(["host", "page"]).take(page_indices).columns
        yield pa.record_batch(
            [*page_columns, *token_columns],
            ["host", "page", "token", "count", "place", "tag", "weight"],
        )


def _find_template_positions(page: Page, template: list[list[dict]]) -> set[int]:
    """Return the positions of the page's tokens that belong to valid equivalence classes."""
    positions_by_token = defaultdict(list)
    for position, token in enumerate(page.tokens):
        positions_by_token[token].append(position)
    content_token = _content_token(page)
    template_positions = []
    for token_class in template:
        tokens = [member["token"] for member in token_class if member["token"] >= 0]
        class_positions = sorted(
            position for token in tokens for position in positions_by_token[token]
        )
        if not class_positions or content_token in tokens:
            continue
        is_ordered = [
            page.tokens[position] for position in class_positions
        ] == tokens * (len(class_positions) // len(tokens))
        spans = zip(
            class_positions[:: len(tokens)],
            class_positions[len(tokens) - 1 :: len(tokens)],
        )
        is_nested = all(
            bisect_left(template_positions, first)
            == bisect_left(template_positions, last)
            for first, last in spans
        )
        if is_ordered and is_nested:
            template_positions = sorted(template_positions + class_positions)
    return set(template_positions)


def _find_semantic_region(page: Page, slots: list[TextBlock]) -> Element | None:
    """Return the `<article>`, or else the `<main>`, if any. Among several, prefer one with an `<h1>`, then the longest."""
    titled_regions = {
        block.element.article for block in slots if block.element.name == "h1"
    }
    text_lengths = Counter()
    for block in slots:
        text_lengths[block.element.article] += len(block.text)
    candidates = (
        element
        for element in page.elements
        if element.article is element and not element.furniture
    )
    return max(
        candidates,
        key=lambda element: (
            element.name == "article",
            element in titled_regions,
            text_lengths[element],
        ),
        default=None,
    )


def _find_region_by_text_weight(
    page: Page, slots: list[TextBlock], host_weights: dict[int, float]
) -> Element:
    """Find the article region of a page without semantic markup.

    Start from the containers with the most text, using host-level weights where the template has them,
    then expand to the enclosing template slot and any heading above it.
    """
    page_weights = _container_weights(slots, {})
    top_token = max(
        page_weights, key=lambda token: host_weights.get(token, page_weights[token])
    )
    text_elements = [
        block.element for block in slots if block.element.box.token == top_token
    ]
    # Among containers that share a token, prefer paragraphs to bare text and drop low-weight fields.
    containers = [
        element.box for element in text_elements if element is not element.box
    ] or text_elements
    positional_tokens = _positional_tokens(page)
    mean_weights = [
        host_weights.get(positional_tokens.get(container), 0)
        for container in containers
    ]
    min_weight = MIN_FIELD_SHARE * max(mean_weights)
    containers = [
        container
        for container, weight in zip(containers, mean_weights)
        if weight >= min_weight
    ]
    region = containers[0]
    while region.parent and (
        region.end < containers[-1].end
        or host_weights
        and region.token not in host_weights
    ):
        region = region.parent
    parent = region.parent or region
    sibling_blocks = (
        b
        for b in slots
        if parent.start < b.place < region.start or region.end < b.place < parent.end
    )
    return (
        parent
        if all(block.element.name in HEADING_TAGS for block in sibling_blocks)
        else region
    )
