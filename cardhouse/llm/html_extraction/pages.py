"""Distributed comparison of pages with neighbouring URLs. Only line hashes are sorted and compared, never the HTML."""

from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import apply_decisions, with_struct_fields
from cardhouse.llm.common.steps import stored_step
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.html_extraction.differencing import Witnesses, find_template_lines
from cardhouse.llm.html_extraction.text_lines import parse_page
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import get_shuffle_partitions

# Captures the host and the path (including the query) of a URL with or without a scheme.
URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
PAGES_PER_BLOCK = 64
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
ROW_NUMBER_BITS = 33


def extract_main_text(
    pages: DataFrame, witnesses: Witnesses = Witnesses()
) -> DataFrame:
    """Add the main `text` and the removed template line count `n_shared` to pages (`page_id`, `url`, `html`).

    The text has one line per block, excluding boilerplate identified from the markup and lines
    shared with the nearest neighbouring pages.

    Null or empty HTML produces empty text. A page with a null URL or no other pages on its host has no
    neighbours, so no template lines are removed. URL ties are broken by id. Repeated rows get the same text,
    and duplicate pages never count as template matches for each other. Pages are never truncated, other
    columns pass through unless an output column overwrites them, and empty input produces an empty result.
    """
    main_text_udf = make_text_udf(
        pages.sparkSession,
        "text string, n_shared long",
        partial(map, _extract_main_text),
    )
    template_lines = _find_template_lines(pages, witnesses)
    return apply_decisions(
        pages,
        template_lines,
        lambda decision: main_text_udf("html", decision["shared"]),
        _key(),
    )


def _key() -> Column:
    return F.struct("page_id", F.xxhash64("url", "html").alias("content_hash"))


@stored_step
def _find_template_lines(pages: DataFrame, witnesses: Witnesses) -> DataFrame:
    spark = pages.sparkSession
    features_udf = make_text_udf(
        spark,
        "story long, lines array<long>, is_prose array<boolean>",
        partial(map, _extract_page_features),
    )
    host = F.lower(F.regexp_extract("url", URL_PATTERN, 1))
    path = F.regexp_extract("url", URL_PATTERN, 2)
    pages_with_host = pages.select(
        host.alias("host"), path.alias("path"), _key().alias("row"), "html"
    ).where("host != ''")
    page_features = materialize(
        with_struct_fields(pages_with_host, features_udf("html"))
        .drop("html")
        .distinct()
    )

    def compare_with_neighbours(
        path: str, position: int, is_prose: list[bool], neighbours: list[dict]
    ) -> list[list[int]]:
        page = neighbours.pop(
            [other["position"] for other in neighbours].index(position)
        )
        template_lines = find_template_lines(
            {**page, "path": path, "is_prose": is_prose}, neighbours, witnesses
        )
        return [template_lines] if template_lines else []

    template_lines_udf = make_text_udf(
        spark, "array<array<int>>", partial(map, compare_with_neighbours)
    )
    page_windows = _with_neighbours(_with_url_position(page_features), witnesses.reach)
    return page_windows.select(
        "row",
        F.explode(template_lines_udf("path", "position", "is_prose", "around")).alias(
            "shared"
        ),
    )


def _with_url_position(pages: DataFrame) -> DataFrame:
    """Add a global `position` ordered by host and path. A large host can span multiple range partitions."""
    sort_cols = "host", "path", "row"
    sorted_pages = pages.repartitionByRange(
        get_shuffle_partitions(pages), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    row_number = F.monotonically_increasing_id() % (1 << ROW_NUMBER_BITS)
    numbered = materialize(
        sorted_pages.withColumns(
            {"range": F.spark_partition_id(), "position": row_number}
        )
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    partition_offsets = F.broadcast(
        numbered.groupBy("range").count().select("range", offset.alias("before"))
    )
    return numbered.join(partition_offsets, "range").withColumn(
        "position", F.expr("before + position")
    )


def _with_neighbours(pages: DataFrame, radius: int) -> DataFrame:
    """Collect each page and its same-host neighbours into `around`. Blocks overlap so that no neighbour is missed."""

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / PAGES_PER_BLOCK)

    neighbour_window = (
        Window.partitionBy("block", "host")
        .orderBy("position")
        .rowsBetween(-radius, radius)
    )
    page_blocks = pages.withColumn(
        "block", F.explode(F.sequence(get_block_id(-radius), get_block_id(radius)))
    )
    neighbours = F.collect_list(F.struct("position", "path", "story", "lines")).over(
        neighbour_window
    )
    return page_blocks.withColumn("around", neighbours).where(
        F.col("block") == get_block_id(0)
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_page_features(
    html: str | None,
) -> tuple[int | None, list[int], list[bool]]:
    """Return the article hash (of the headline and longest line), the line hashes and the prose flags."""
    page = parse_page(html)
    article_hash = (
        _hash(page.headline + max(page.lines, key=len, default=""))
        if page.headline
        else None
    )
    return article_hash, [_hash(line) for line in page.lines], page.is_prose


def _extract_main_text(html: str | None, shared: list[int] | None) -> tuple[str, int]:
    template_lines = set(shared or ())
    return "\n".join(
        line
        for index, line in enumerate(parse_page(html).lines)
        if index not in template_lines
    ), len(template_lines)
