"""Extracting the main text of web pages by deducing each site's template.

After Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", SIGMOD 2003. Tokens
that one part of a template prints occur equally often on every page of the site, so they share an
occurrence vector. Such equivalence classes, if they are ordered and nested, form the template, and
what stands between their tokens is the pages' own text.

An occurrence vector is kept as its product with random numbers of the pages, which is a plain sum.
So every step is an aggregate or works page by page, and no task gathers the pages of a site.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlake.llm.arrays import iter_chunk_slices, chunks
from chatterlake.llm.frames import unpack_row_struct, pack_row_struct, enclosed, store
from chatterlake.llm.html_tokens import END, START, PageOutline, read_page
from chatterlake.llm.page_slots import (
    LEFT_OUT,
    OPENS_ARTICLE,
    Page,
    place_nested_classes,
)
from chatterlake.operators.keyed import last_per_key
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import discard

MIN_SHARE = 0.05
MIN_PAGES = 3

# A class is valid if it is placed alike on this share of its pages; a few broken ones do no harm.
_MIN_AGREEMENT = 0.8

_OUTLINE_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "flags": pa.list_(pa.int16()),
        "sizes": pa.list_(pa.int32()),
        "linked": pa.list_(pa.int32()),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "class_id": pa.int64(),
        "parent_class_id": pa.int64(),
        "slot": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "roles": pa.list_(pa.int8()),
    }
)


def infer_templates(
    pages: DataFrame,
    host: Column,
    *,
    html: str = "html",
    min_share: float = MIN_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The template of every ``host``, from all its pages, as one row per token.

    A row has the ``site`` (a hash of the host), the ``token``, its ``class_id`` and its ``place``
    in that class. The class is nested in ``parent_class_id``, after the token ``slot``. The
    ``role`` is what most pages say that the token does, if anything.

    A class needs markup, and the support of ``min_share`` of a site's pages and of ``min_pages``.
    So a template has at most the tokens of an average page divided by ``min_share``. The pages
    without a host form one site, and a repeated row is one more page.
    """
    sources = pages.select(
        _site_key(host).alias("site"), F.col(html).cast("string").alias("html")
    )
    outlines, _ = store(
        sources.mapInArrow(_parse_outlines, from_arrow_schema(_OUTLINE_SCHEMA)),
        "outlines",
    )
    classes = _find_equivalence_classes(outlines, min_share, min_pages)
    surveyed = _with_site_tokens(
        outlines, classes, "class_id", "inner", F.col("tokens")
    )
    placements = surveyed.mapInArrow(
        _compute_placements, from_arrow_schema(_PLACEMENT_SCHEMA)
    )
    templates, _ = store(_filter_valid_classes(placements, classes), "templates")
    discard(outlines)
    return templates


def extract_main_text(
    pages: DataFrame,
    host: Column,
    *,
    html: str = "html",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Every row with its page's article as ``text``, which replaces a column of that name.

    The article is what fills the slots below its box in the site's template, with its title and
    any lead or further sections that stand beside the box under that title. Fixed text, boxes of
    links, and whatever the markup declares to be a menu, header, footer, sidebar, notice, advert,
    form or comment are left out. Character references are decoded, white space in a block becomes
    one space, and blocks are joined by an empty line. No page is cut short.

    ``templates`` of an earlier crawl may be given; else they are deduced from ``pages``. A page
    that fits no template is judged alone, by the same rules. Null or empty html, or a page without
    an article, gives an empty text. Copies of a page keep their text, and no pages give no rows.
    The pages are not shuffled unless the templates together are too large to broadcast.
    """
    if templates is None:
        templates = infer_templates(pages, host, html=html)
    markup = enclosed(html).cast("string")
    rows = pack_row_struct(pages, site=_site_key(host))
    page = F.col("row").cast("string")
    rows = _with_site_tokens(
        rows, templates.dropna(subset="role"), "role", "left", page
    )
    # Otherwise the page is parsed again for every later use of its text.
    main_text = F.arrow_udf(_extract_main_text_batch, "string").asNondeterministic()
    rows = rows.withColumn("text", main_text("site", markup, "known", "meanings"))
    return unpack_row_struct(rows, {"text": F.col("text")})


def _site_key(host: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.coalesce(host.cast("string"), F.lit(""))), 2
    )


def _find_equivalence_classes(
    outlines: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """The frequent tokens with their ``n_pages``, and their ``class_id`` if it has markup."""
    page = F.xxhash64("tokens")
    # The two halves of a page's hash; sums of these are exact for any number of pages.
    lanes = {"high": F.shiftright(page, 32), "low": page.bitwiseAND(0xFFFFFFFF)}
    ordered = F.sort_array(F.arrays_zip("tokens", "flags")).alias("ordered")
    occurrences = F.transform(
        "ordered",
        lambda each, at: F.struct(
            each["tokens"].alias("token"),
            (each["flags"].bitwiseAND(START | END) != 0).alias("is_markup"),
            (~each["tokens"].eqNullSafe(F.get("ordered", at - 1)["tokens"])).alias(
                "is_first"
            ),
        ),
    )
    vector = F.xxhash64(
        "site", *[F.sum(F.col(lane).cast("decimal(10, 0)")) for lane in lanes]
    )
    repeated, size = store(
        outlines.withColumns(lanes)
        .select("site", *lanes, ordered)
        .select("site", *lanes, F.inline(occurrences))
        .groupBy("site", "token", "is_markup")
        .agg(vector.alias("vector"), F.count_if("is_first").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages),
        "repeated-tokens",
    )
    totals = outlines.groupBy("site").agg(F.count("*").alias("site_pages"))
    frequent = lookup(
        repeated, totals, ["site"], spread_by="token", max_per_key=size.rows
    )
    frequent = frequent.where(F.col("n_pages") >= min_share * F.col("site_pages"))
    class_id = F.expr(
        "IF(any(is_markup) OVER (PARTITION BY vector), vector, NULL) AS class_id"
    )
    return store(frequent.select("site", "token", "n_pages", class_id), "classes")[0]


def _with_site_tokens(
    pages: DataFrame, tokens: DataFrame, meaning: str, how: str, spread_by: Column
) -> DataFrame:
    """Give each page its site's tokens as ``known``, and their ``meaning`` as ``meanings``."""
    listed = tokens.groupBy("site").agg(
        F.collect_list(F.struct("token", meaning)).alias("all")
    )
    sites, size = store(
        listed.selectExpr("site", "all.token AS known", f"all.{meaning} AS meanings"),
        "site-tokens",
        bytes=F.sum(64 + 16 * F.size("known")),
    )
    return lookup(
        pages,
        sites,
        ["site"],
        how,
        spread_by=spread_by,
        dimension_bytes=size.bytes or 0,
    )


def _filter_valid_classes(placements: DataFrame, classes: DataFrame) -> DataFrame:
    """The tokens of the classes whose pages agree on their order and their place in the nesting."""
    layout = F.xxhash64("slot", "tokens").alias("layout")
    each = F.posexplode(F.arrays_zip("tokens", "roles")).alias("place", "each")
    n_pages = F.count("*")
    majorities = [
        F.when(2 * F.count_if(F.col("each.roles") == role) > n_pages, role)
        for role in (OPENS_ARTICLE, LEFT_OUT)
    ]
    nesting = ["site", "class_id", "parent_class_id", "slot"]
    variants = (
        placements.select("*", layout)
        .select(*nesting, "layout", each)
        .groupBy(*nesting, "layout", "place", F.col("each.tokens").alias("token"))
        .agg(n_pages.alias("n_alike"), F.coalesce(*majorities).alias("role"))
    )
    usual = last_per_key(variants, ["site", "token"], F.struct("n_alike", "layout"))
    supported = usual.join(classes.drop("class_id"), ["site", "token"])
    valid = supported.where(F.col("n_alike") >= _MIN_AGREEMENT * F.col("n_pages"))
    return valid.select(*nesting, "place", "token", "role")


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "html"):
        sites = batch["site"].to_pylist()
        outlines = [
            outline for outline, _ in map(read_page, batch["html"].to_pylist(), sites)
        ]
        yield pa.record_batch([sites, *zip(*outlines)], schema=_OUTLINE_SCHEMA)


def _compute_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        tables = _build_site_lookups(batch["site"], batch["known"], batch["meanings"])
        members = {
            site: {
                token: class_id
                for token, class_id in table.items()
                if class_id is not None
            }
            for site, table in tables.items()
        }
        columns = (
            batch[name].to_numpy(zero_copy_only=False) for name in PageOutline._fields
        )
        for site, *parts in zip(batch["site"].to_pylist(), *columns):
            outline, classes = (
                PageOutline(*(part.tolist() for part in parts)),
                members[site],
            )
            placed = place_nested_classes(outline.tokens, classes)
            fixed = {
                token for placement in placed.values() for token in placement.tokens
            }
            roles = Page(outline).roles(tables[site], fixed)
            rows.extend(
                (
                    site,
                    class_id,
                    classes.get(slot),
                    slot,
                    tokens,
                    list(map(roles.get, tokens)),
                )
                for class_id, (tokens, slot) in placed.items()
            )
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PLACEMENT_SCHEMA)


def _extract_main_text_batch(
    sites: pa.Array, html: pa.Array, known: pa.Array, roles: pa.Array
) -> pa.Array:
    tables = _build_site_lookups(sites, known, roles)
    found = []
    for rows in iter_chunk_slices(html):
        for site, markup in zip(sites[rows].to_pylist(), html[rows].to_pylist()):
            outline, texts = read_page(markup, site)
            blocks = Page(outline).article_blocks(tables[site])
            found.append("\n\n".join(texts[at] for at in blocks))
    return pa.array(found, pa.string())


def _build_site_lookups(
    sites: pa.Array, known: pa.Array, meanings: pa.Array
) -> dict[int, dict]:
    """What each site's known tokens mean, unpacked once however many pages the site has."""
    rows = {site: row for row, site in enumerate(sites.to_pylist())}
    return {
        site: dict(zip(known[row].as_py() or (), meanings[row].as_py() or ()))
        for site, row in rows.items()
    }
