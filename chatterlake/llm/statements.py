"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(DISTINCT [text]) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT page, source, text, site_pages, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM pages
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), common AS (
    SELECT source, bare FROM trimmed WHERE bare <> '' GROUP BY source, bare
    HAVING count(DISTINCT text) > 1 AND count(DISTINCT text) / max(site_pages) > 0.05
), cleaned AS (
    SELECT page, count(*) AS n_lines, count(common.bare) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.bare IS NULL), '')
               AS text
    FROM trimmed LEFT JOIN common
      ON common.source IS NOT DISTINCT FROM trimmed.source AND common.bare = trimmed.bare
    GROUP BY page
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_removed, 0) AS n_lines_removed
FROM pages LEFT JOIN cleaned USING (page)
"""
