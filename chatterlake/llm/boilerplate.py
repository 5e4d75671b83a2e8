"""Remove boilerplate lines that repeat across a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.frames import (
    unpack_row_struct,
    pack_row_struct,
    enclosed,
    null_safe_key,
    store,
)
from chatterlake.operators.lookup import lookup

MAX_RATIO = 0.05

_PADDING = " \t\x0b\x0c\r"


def remove_boilerplate(
    pages: DataFrame, host: Column, *, text: str = "text", max_ratio: float = MAX_RATIO
) -> DataFrame:
    """Drop every line that appears on more than ``max_ratio`` of the pages of its ``host``.

    A line that appears on only one page is always kept. Identical texts count as one page, so
    duplicates of an article do not make it boilerplate. ``host`` is any expression over the pages,
    such as ``link_host(F.col("url"))``.

    Returns every row with ``text`` cleaned, and adds or overwrites ``n_lines`` and
    ``n_lines_removed``. Lines are split on line feeds and compared after trimming ASCII
    whitespace. Blank lines are kept, and each line counts at most once per page. A null text stays
    null and has no lines, but counts toward its host's page total. Pages with a null host are
    treated as one site. Texts are never truncated, and empty input produces empty output.

    Only line hashes are aggregated, so the texts are not shuffled unless the combined boilerplate
    of all sites is too large to broadcast.
    """
    df = pack_row_struct(pages, site=null_safe_key(host.cast("string")))
    df = df.withColumn("lines", F.split(enclosed(text), "\n"))
    boilerplate, metrics = store(
        _find_boilerplate_by_site(
            df.withColumn("page", F.xxhash64(enclosed(text))), max_ratio
        ),
        "boilerplate",
        bytes=F.sum(_site_bytes() + 8 * F.size("common")),
    )
    salt_key = F.col("row").cast("string")
    df = lookup(
        df,
        boilerplate,
        ["site"],
        "left",
        spread_by=salt_key,
        dimension_bytes=metrics.bytes or 0,
    )
    df = df.withColumn("keys", F.transform("lines", _line_key))

    matched_keys = F.sort_array(
        F.coalesce(F.array_intersect("keys", "common"), F.array())
    )
    df = df.select("row", "lines", "keys", matched_keys.alias("found"))
    filtered_lines = F.filter(
        "lines", lambda _, i: ~_is_in_sorted_array(F.col("keys")[i], F.col("found"))
    )
    # F.shuffle is nondeterministic, which blocks predicate pushdown that would repeat the search.
    has_boilerplate = F.size(F.shuffle("found")) > 0
    df = df.withColumn(
        "kept", F.when(has_boilerplate, filtered_lines).otherwise(F.col("lines"))
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint")
    n_removed = n_lines - F.coalesce(F.array_size("kept"), F.lit(0))
    cleaned = F.when(n_removed > 0, F.array_join("kept", "\n")).otherwise(
        enclosed(text)
    )
    return unpack_row_struct(
        df, {text: cleaned, "n_lines": n_lines, "n_lines_removed": n_removed}
    )


def _find_boilerplate_by_site(pages: DataFrame, max_ratio: float) -> DataFrame:
    """Return each site's boilerplate line hashes in the ``common`` column.

    The array length is bounded by the site's average lines per page divided by ``max_ratio``, so
    it does not grow with the number of pages.
    """
    non_blank_lines = F.filter(
        "lines", lambda line: F.btrim(line, F.lit(_PADDING)) != ""
    )
    keys = F.array_distinct(F.transform(non_blank_lines, _line_key))
    # Append a null sentinel key to every page, so its count is the site's total page count.
    repeated, metrics = store(
        pages.select(
            "site", "page", F.explode(F.array_append(keys, F.lit(None).cast("bigint")))
        )
        .groupBy("site", F.col("col").alias("key"))
        .agg(F.count_distinct("page").alias("n_pages"))
        .filter("n_pages > 1"),
        "repeated-lines",
        site_bytes=F.sum(F.when(F.isnull("key"), _site_bytes())),
    )
    site_totals = repeated.filter(F.isnull("key")).selectExpr(
        "site", "n_pages AS site_pages"
    )
    line_counts = repeated.dropna(subset="key")
    return (
        lookup(
            line_counts,
            site_totals,
            ["site"],
            spread_by="key",
            dimension_bytes=metrics.site_bytes or 0,
        )
        .filter(F.col("n_pages") / F.col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(F.collect_list("key").alias("common"))
    )


def _site_bytes() -> Column:
    return 64 + F.coalesce(F.octet_length("site.value"), F.lit(0))


def _line_key(line: Column) -> Column:
    return F.xxhash64("site", F.btrim(line, F.lit(_PADDING)))


def _is_in_sorted_array(key: Column, sorted_keys: Column) -> Column:
    """Test membership by binary search; ``array_contains`` per line is quadratic on long pages."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_keys, next_index) <= key, next_index).otherwise(
            index
        )

    bits = F.sequence(F.ceil(F.log2(F.size(sorted_keys))).cast("int"), F.lit(0))
    return F.get(sorted_keys, F.aggregate(bits, F.lit(0), search_step)) == key
