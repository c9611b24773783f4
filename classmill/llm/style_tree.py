"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node is the element at a given DOM path.
Boilerplate repeats the same layout and text across pages, while main content varies. Each node is
scored by the entropy of its layouts and texts, and low-importance branches are pruned.

The tree is a table with one row per node, built by two-level aggregation, and each page joins only
to its own nodes. No task ever holds a whole host in memory, regardless of its page count.
"""

import re
from collections import Counter

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    inline,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from classmill import storage
from classmill.llm.arrays import map_slices
from classmill.llm.expressions import coalesce_to_empty
from classmill.llm.html_outline import CONTAINER_TAGS, Outline, parse_outline
from classmill.llm.page_pruning import SiteNode, select_main_text

_BLOCKS_SCHEMA = "array<struct<text long, n_chars long>>"
_ELEMENTS_SCHEMA = f"array<struct<path long, style long, n_chars long, link_chars long, blocks {_BLOCKS_SCHEMA}>>"
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)"
# Match page-specific numbers (`post-123`), but not digits that distinguish classes (`c1`, `c2`).
_NUMBER_PATTERN = re.compile("(?<=[-_])[0-9]+|[0-9]{3,}")


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row, with one block per line in page order.

    Branches scoring below `threshold` times the main content's importance are pruned.

    Null or empty pages produce empty text, and long or deeply nested pages are never truncated. Null
    keys and URLs pass through; a page without a host is treated as its own site. Duplicate rows each
    produce a result and each count as a page. Ties between branches go to the first. Empty input
    returns no rows, and other columns are ignored.
    """
    pages = pages.select(
        pages[key].alias("page_id"),
        pages[url].alias("url"),
        coalesce_to_empty(pages[html]).alias("html"),
    )
    host = lower(regexp_extract(coalesce_to_empty(pages.url), _HOST_PATTERN, 1))
    pages = pages.withColumn("page", unhex(md5(concat_ws("/", host, "html"))))
    pages = pages.withColumn(
        "site", when(host != "", xxhash64(host)).otherwise(xxhash64("page"))
    )

    with storage.scratch_folder(pages.sparkSession, "style-tree") as folder:
        parsed_pages = pages.select(
            "page", "site", _extract_elements(pages.html).alias("elements")
        )
        parsed_pages = storage.store(parsed_pages, f"{folder}/pages")
        elements = parsed_pages.select(
            "page", "site", posexplode("elements").alias("at", "element")
        )
        elements = elements.select(
            "page", "at", xxhash64("site", "element.path").alias("node"), "element.*"
        )
        tree = storage.store(_merge(elements), f"{folder}/tree")
        sorted_nodes = sort_array(collect_set(struct("at", "figures")))
        page_stats = (
            elements.select("page", "at", "node").join(tree, "node").groupBy("page")
        )
        page_stats = storage.store(
            page_stats.agg(flatten(sorted_nodes.figures).alias("figures"))
        )

    # Pages are compressed before the join, which nearly halves the only large shuffle.
    @arrow_udf("string")
    def prune_pages(compressed_html: pa.Array, node_stats: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = []
        for page, stats in zip(
            compressed_html, node_stats.to_numpy(zero_copy_only=False), strict=True
        ):
            site_nodes = [
                SiteNode(*node)
                for node in stats.reshape(-1, len(SiteNode._fields)).tolist()
            ]
            texts.append(
                select_main_text(
                    _parse_page(decompress(page.as_py())), site_nodes, threshold
                )
            )
        return pa.array(texts, pa.string())

    compressed = pages.select(
        "page_id",
        "url",
        "page",
        map_slices("binary", _compress)(pages.html).alias("packed"),
    )
    return compressed.join(page_stats, "page").select(
        "page_id", "url", prune_pages("packed", "figures").alias("text")
    )


def _compress(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(
            zstandard.ZstdCompressor().compress,
            pages.cast(pa.large_binary()).to_pylist(),
        ),
        pa.binary(),
    )


def _extract_elements(html: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_ELEMENTS_SCHEMA))

    def parse_and_hash(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _hash_elements(_parse_page(page))
                for page in pages.cast(pa.large_binary()).to_pylist()
            ],
            arrow_type,
        )

    return map_slices(_ELEMENTS_SCHEMA, parse_and_hash)(html)


def _parse_page(page: bytes) -> Outline:
    return parse_outline(page.decode("utf-8-sig", errors="replace"))


def _hash_elements(outline: Outline) -> list[dict]:
    """Hash each element's DOM path, layout and direct text, ignoring numbers.

    Sibling containers with the same signature are distinguished by position; such paragraphs share one node.
    """
    nodes = [
        {"path": 0, "layout": [], "n_chars": 0, "link_chars": 0, "texts": {}}
        for _ in outline.elements
    ]
    sibling_counts = Counter()
    for node, (parent, tag, names) in zip(nodes[1:], outline.elements[1:], strict=True):
        signature = f"{tag} {_NUMBER_PATTERN.sub('', names)}"
        sibling_counts[parent, signature] += tag in CONTAINER_TAGS
        node["path"] = _hash(
            f"{nodes[parent]['path']} {sibling_counts[parent, signature]} {signature}".encode()
        )
        nodes[parent]["layout"].append(signature)
    for element, tag, text, link_chars in outline.blocks:
        node = nodes[element]
        node["layout"].append(tag)
        node["texts"][_hash(text.encode().translate(None, b"0123456789"))] = len(text)
        node["n_chars"] += len(text)
        node["link_chars"] += 0 if tag == "h1" else link_chars
    return [
        node
        | {
            "style": _hash("/".join(node["layout"]).encode()),
            "blocks": list(node["texts"].items()),
        }
        for node in nodes
    ]


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1


def _merge(elements: DataFrame) -> DataFrame:
    """Aggregate elements into per-host style trees: one row per `node`, with its `SiteNode` fields in `figures`.

    A block that appears once on each of `n` pages has entropy `log n`.
    """
    n = col("n")
    styles = elements.groupBy("node", "style").agg(
        count("*").alias("n"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("link_chars").alias("link_chars"),
    )
    style_stats = styles.groupBy("node").agg(
        F.sum(n).alias("n_pages"),
        count("*").alias("n_styles"),
        (log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)).alias("style_entropy"),
        (F.sum("n_chars") / F.sum(n)).alias("mean_chars"),
        try_divide(F.sum("link_chars"), F.sum("n_chars")).alias("link_share"),
    )
    blocks = elements.select("node", inline("blocks")).groupBy("node", "text")
    blocks = blocks.agg(count("*").alias("n"), F.sum("n_chars").alias("n_chars"))
    text_stats = blocks.groupBy("node").agg(
        (F.sum(col("n_chars") * log(n)) / F.sum("n_chars")).alias("text_entropy")
    )
    node_stats = array(
        *(F.round(zeroifnull(name).cast("double"), 6) for name in SiteNode._fields)
    )
    return style_stats.join(text_stats, "node", "left").select(
        "node", node_stats.alias("figures")
    )
